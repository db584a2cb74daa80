"""Queries that flatten, clean and validate raw listings and assign neighbourhood ids."""

from pyspark.sql import DataFrame, SparkSession

from quadra.operators import aliases, flatten, listings
from quadra.operators.categories import build_sorted_dictionary
from quadra.operators.quality import profile_numeric_fields, find_invalid_listings
from quadra.runtime import new_run_dir
from quadra.schema import NUMERIC_FIELDS, TARGET_COL
from quadra.sources.tables import load_table, write_table


def flatten_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten listings to one column per leaf field. Paths use dots in the written table, underscores in the result."""
    flat_df = write_table(
        flatten.flatten_records(load_table(spark, sf_dir, "listings")),
        new_run_dir(spark, "flat"),
    )
    return flat_df.toDF(*[name.replace(".", "_") for name in flat_df.columns])


def clean_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return typed sale listings with price per square metre, month and neighbourhood id."""
    cleaned_df = listings.clean_listings(load_table(spark, sf_dir, "listings"))
    columns = ["anuncio_id", "bairro", *NUMERIC_FIELDS, TARGET_COL, "date", "id"]
    return write_table(cleaned_df.select(columns), new_run_dir(spark, "clean-listings"))


def listing_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return listings with a missing or invalid offer type, date, neighbourhood, price or area, with reason codes."""
    invalid_df = find_invalid_listings(load_table(spark, sf_dir, "listings"))
    columns = [
        "anuncio_id",
        "finalidade",
        "bairro",
        "preco",
        "area_m2",
        "ano",
        "mes",
        "problems",
    ]
    return write_table(
        invalid_df.select(columns), new_run_dir(spark, "listing-quarantine")
    )


def listing_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null, unparseable and implausible values per collection month and numeric field."""
    return profile_numeric_fields(load_table(spark, sf_dir, "listings"))


def sorted_category_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the dictionary that maps neighbourhood names to panel ids."""
    dictionary_df = build_sorted_dictionary(load_table(spark, sf_dir, "listings"))
    return write_table(
        dictionary_df.withColumnRenamed("n_rows", "n_listings"),
        new_run_dir(spark, "dictionary"),
    )


def neighbourhood_aliases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map spelling variants that split a neighbourhood into several series to a canonical name and id."""
    aliases_df = aliases.build_neighbourhood_aliases(
        load_table(spark, sf_dir, "listings")
    )
    return write_table(aliases_df, new_run_dir(spark, "aliases"))
