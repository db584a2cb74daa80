"""Column names and table schemas shared by all jobs.

Column names are in Portuguese, matching the source feeds: ``preco`` price, ``preco_m2`` price per square metre,
``bairro`` neighbourhood, ``finalidade`` offer type, ``quartos`` bedrooms, ``suites`` en-suite rooms,
``banheiros`` bathrooms, ``vagas`` parking spaces, ``ano`` year, ``mes`` month, ``unidade`` unit,
``anuncio_id`` ad ID, ``coletado_em`` collection timestamp.
"""

from collections.abc import Collection, Iterable

AD_ID_COL = "anuncio_id"
COLLECTED_AT_COL = "coletado_em"
TARGET_COL = "preco_m2"
ROOM_MEASURES = ("quartos", "suites", "banheiros", "vagas")
MEASURES = (TARGET_COL, *ROOM_MEASURES)
NUMERIC_FIELDS = ("preco", "area_m2", *ROOM_MEASURES, "ano", "mes")

# Listing columns required to build a panel.
PANEL_INPUT_COLUMNS = ("finalidade", "bairro", *NUMERIC_FIELDS)

# Candidate columns for a panel's series ID, in priority order.
ID_SOURCE_COLUMNS = ("id", "bairro", "ID", "unidade")
UNKNOWN_ID = -1

SALE_OFFER = "Venda"
RENT_OFFER = "Aluguel"

# Model names used in reports and model specs.
TREE_MODEL_NAME = "HGB"
LINEAR_MODEL_NAME = "ElasticNet"
ENSEMBLE_MODEL_NAME = "Ensemble"

LISTING_SCHEMA = (
    "anuncio_id bigint, coletado_em timestamp_ntz, finalidade string, bairro string, "
    + "".join(f"{name} string, " for name in NUMERIC_FIELDS)
    + "endereco struct<rua: string, numero: bigint, geo: struct<lat: double, lon: double>>, "
    "tags array<string>, descricao string"
)
PANEL_SCHEMA = "date date, id bigint, " + ", ".join(
    f"{name} double" for name in MEASURES
)
UPDATE_SCHEMA = f"update_no bigint, {PANEL_SCHEMA}"
SCORE_SCHEMA = "run_id bigint, id bigint, date date, y_true double, y_pred_hgb double, y_pred_enet double"
FILE_SCHEMA = "file_id bigint, path string, body string"


class InputError(ValueError):
    """Raised when the input does not meet a job's requirements."""


def require_columns(
    columns: Collection[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise ``InputError`` listing any required columns missing from the dataset. Matching is case-sensitive."""
    missing_cols = [name for name in required if name not in columns]
    if missing_cols:
        raise InputError(
            f"Missing column in {dataset_name}: {', '.join(map(repr, missing_cols))}"
        )


def existing_columns(names: Iterable[str], columns: Collection[str]) -> list[str]:
    """Return the ``names`` present in ``columns``, preserving the order of ``names``."""
    return [name for name in names if name in columns]
