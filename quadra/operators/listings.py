"""Cleaning of raw property listings: type casting and deriving the price per square metre and the month."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.functions.dates import month_start
from quadra.functions.names import column
from quadra.functions.numbers import ratio, to_number
from quadra.functions.text import matches_label
from quadra.operators.categories import build_sorted_dictionary, with_ids
from quadra.operators.filters import where_computed
from quadra.schema import (
    NUMERIC_FIELDS,
    SALE_OFFER,
    TARGET_COL,
    InputError,
    existing_columns,
    require_columns,
)


def validate_listing_columns(columns: Collection[str]) -> None:
    """Raise ``InputError`` if a column required to build a panel is missing."""
    require_columns(
        columns, ("preco", "area_m2", "bairro", "finalidade"), "the listings"
    )
    if not _has_year_and_month(columns) and "date" not in columns:
        raise InputError(
            "Missing column in the listings: 'ano' and 'mes', or else 'date'"
        )


def coerce_numeric(df: DataFrame, columns: Iterable[str] = NUMERIC_FIELDS) -> DataFrame:
    """Cast the given columns, where present, to double. Invalid and non-finite values become null."""
    dtypes = {field.name: field.dataType for field in df.schema}
    return df.withColumns(
        {
            name: to_number(column(name), dtypes[name])
            for name in existing_columns(columns, dtypes)
        }
    )


def with_unit_price(df: DataFrame) -> DataFrame:
    """Add the price per square metre. Negative prices and outliers are not filtered out."""
    return df.withColumn(TARGET_COL, ratio(F.col("preco"), F.col("area_m2")))


def with_month(df: DataFrame, month_end: bool = False) -> DataFrame:
    """Set ``date`` to the first or last day of the month in ``ano`` and ``mes``. No-op if either column is missing."""
    if not _has_year_and_month(df.columns):
        return df
    first_day = month_start(F.col("ano"), F.col("mes"))
    return df.withColumn("date", F.last_day(first_day) if month_end else first_day)


def prepare_listings(listings_df: DataFrame, month_end: bool = False) -> DataFrame:
    """Validate the columns, cast numeric fields, and add ``preco_m2`` and ``date``. No rows are dropped."""
    validate_listing_columns(listings_df.columns)
    return with_month(with_unit_price(coerce_numeric(listings_df)), month_end)


def is_offer(offer: str, offer_col: str = "finalidade") -> Column:
    """Return whether a listing has this offer type, ignoring case and surrounding whitespace. Null never matches."""
    return matches_label(column(offer_col), offer)


def filter_offer(
    listings_df: DataFrame, offer: str = SALE_OFFER, offer_col: str = "finalidade"
) -> DataFrame:
    """Filter the listings to one offer type."""
    require_columns(listings_df.columns, [offer_col], "the listings")
    return listings_df.filter(is_offer(offer, offer_col))


def filter_panel_listings(listings_df: DataFrame, offer: str = SALE_OFFER) -> DataFrame:
    """Return the prepared listings eligible for the offer's panel: those with a non-null ``date``."""
    return where_computed(
        prepare_listings(filter_offer(listings_df, offer)), F.col("date").isNotNull()
    )


def clean_listings(
    listings_df: DataFrame, offer: str = SALE_OFFER, month_end: bool = False
) -> DataFrame:
    """Return the prepared listings of one offer type, with neighbourhood ids consistent across all offer types."""
    return with_ids(
        prepare_listings(filter_offer(listings_df, offer), month_end),
        build_sorted_dictionary(listings_df),
    )


def _has_year_and_month(columns: Collection[str]) -> bool:
    return "ano" in columns and "mes" in columns
