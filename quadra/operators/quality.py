"""Data quality checks for raw listings. The panel job does not report any of these issues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadra.functions.dates import month_key
from quadra.functions.numbers import parse_number
from quadra.functions.text import normalize_label
from quadra.operators.filters import where_computed
from quadra.operators.listings import prepare_listings
from quadra.schema import NUMERIC_FIELDS, TARGET_COL, existing_columns, require_columns


def find_invalid_listings(listings: DataFrame) -> DataFrame:
    """Return the raw listings that fail an offer, location, date, price or area check, listed in ``problems``."""
    require_columns(listings.columns, ("ano", "mes"), "the listings")
    checks = {
        "no_offer": F.coalesce(normalize_label(F.col("finalidade")), F.lit("")) == "",
        "no_bairro": F.col("bairro").isNull(),
        "default_year": F.col("ano").isNull(),
        "default_month": F.col("mes").isNull(),
        "bad_month": F.col("date").isNull(),
        "no_price": F.col("preco").isNull(),
        "no_area": F.coalesce("area_m2", F.lit(0.0)) == 0,
        "not_positive": F.col(TARGET_COL) <= 0,
    }
    failed_checks = F.concat_ws(
        " ", *[F.when(condition, name) for name, condition in checks.items()]
    )
    prepared_df = prepare_listings(listings.withColumn("_raw", F.struct("*")))
    invalid_df = where_computed(
        prepared_df.select("_raw.*", failed_checks.alias("problems")),
        F.col("problems") != "",
    )
    return invalid_df.withColumn("problems", F.split("problems", " "))


def profile_numeric_fields(
    listings: DataFrame, collected_col: str = "coletado_em"
) -> DataFrame:
    """Count each numeric field's null, unparseable, negative, zero and positive values per collection month."""
    fields = existing_columns(NUMERIC_FIELDS, listings.columns)
    month = F.trunc(F.col(collected_col).try_cast("date"), "month")
    raw_value = F.col("text")
    parsed_value = F.col("number")
    counts = (
        listings.select(
            month.alias("collected"), *[F.col(name).cast("string") for name in fields]
        )
        .unpivot("collected", fields, "field", "text")
        .withColumn("number", parse_number(raw_value))
        .groupBy("collected", "field")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(raw_value.isNull()).alias("n_null"),
            (F.count(raw_value) - F.count(parsed_value)).alias("n_unreadable"),
            F.count_if(parsed_value < 0).alias("n_negative"),
            F.count_if(parsed_value == 0).alias("n_zero"),
            F.count_if(parsed_value > 0).alias("n_positive"),
            F.min(parsed_value).alias("lowest"),
            F.max(parsed_value).alias("highest"),
        )
    )
    return counts.withColumn(
        "collected", F.coalesce(month_key("collected"), F.lit("unknown"))
    )
