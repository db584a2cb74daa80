"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    "_key _number _row _found _rejected key row node size rate copies origin draw good kept piece length ids "
    "fingerprint component_id n_words stratum shard pseudonyms sequence_id n_tokens perplexity"
).split()

SYLLABLES = "ba ce di fo gu la me ni po ru sa té".split()
WORDS = [first + second for first in SYLLABLES for second in ["", *SYLLABLES]]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random sentences with a Zipf-like word distribution."""
    rng = random.Random(seed)
    words = rng.choices(
        WORDS, [1 / rank for rank in range(2, len(WORDS) + 2)], k=n_words
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_row(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "xx",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_ROWS = [
    make_document_row(9001, None),
    make_document_row(9002, ""),
    make_document_row(9003, " \t\r\n\v\f "),
    make_document_row(9004, "Solo"),
    make_document_row(9005, "Two  words", None, None),
    make_document_row(9006, "ÉTÉ été fin 😀 İ\u0085x y\x1fz <|endoftext|> it's 3.5%"),
    make_document_row(9007, generate_text(7, 30_000)),
    make_document_row(9008, "x" * 20_000),
    make_document_row(9009, generate_text(9, 60)),
    make_document_row(9009, generate_text(9, 60)),
    make_document_row(9009, generate_text(10, 60)),
    make_document_row(None, generate_text(11, 60), None),
    make_document_row(None, generate_text(9, 60)),
    make_document_row(-5, generate_text(12, 60), "xx", None),
    (None, None, None, None, None),
]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with the operators' own column names."""
    extra_cols = dict.fromkeys([*COLLIDING_COLUMN_NAMES, "odd.name"], F.lit("extra"))
    return (
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)
        .coalesce(3)
        .withColumns(extra_cols)
    )


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, LABELS_SCHEMA)
