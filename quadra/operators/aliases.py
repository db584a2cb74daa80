"""Canonicalization of neighbourhood names that differ only in accents, case, whitespace or Unicode form."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.functions.text import WHITESPACE_CHARS
from quadra.operators.categories import build_sorted_dictionary
from quadra.operators.skew import lookup_join
from quadra.runtime import materialize
from quadra.schema import UNKNOWN_ID


def build_neighbourhood_aliases(listings_df: DataFrame) -> DataFrame:
    """Map each name and its id to the ``canonical`` spelling of its group: the one with the most listings.

    Ties go to the first in code point order. Null and blank names form a group without a canonical name.
    Names are deduplicated first, so only distinct values pass through the Python UDF.
    """
    names_df = build_sorted_dictionary(listings_df).withColumnRenamed(
        "n_rows", "n_listings"
    )
    names_df = materialize(
        names_df.withColumn("name_key", normalize_name(F.col("bairro")))
    )
    has_name = F.col("name_key") != ""
    most_frequent = F.min(F.struct(-F.col("n_listings"), "id", "bairro"))
    groups_df = names_df.groupBy("name_key").agg(
        F.when(has_name, most_frequent["bairro"]).alias("canonical"),
        F.when(has_name, most_frequent["id"])
        .otherwise(UNKNOWN_ID)
        .alias("canonical_id"),
        F.count("*").alias("n_spellings"),
        F.sum("n_listings").alias("n_group_listings"),
    )
    aliases_df = lookup_join(names_df, materialize(groups_df), ["name_key"])
    aliases_df = aliases_df.withColumn("name_key", F.when(has_name, F.col("name_key")))
    return aliases_df.select("id", "bairro", "n_listings", *groups_df.columns)


def normalize_name(name: Column) -> Column:
    """Apply NFKD, strip accents, lowercase, and collapse and trim whitespace. Null becomes an empty string."""

    @F.arrow_udf("string")
    def strip_accents(names: pa.Array) -> pa.Array:
        decomposed = (
            unicodedata.normalize("NFKD", text or "") for text in names.to_pylist()
        )
        stripped = [
            "".join(char for char in text if unicodedata.category(char) != "Mn")
            for text in decomposed
        ]
        return pa.array(stripped, pa.string())

    return F.trim(
        F.regexp_replace(F.lower(strip_accents(name)), f"[{WHITESPACE_CHARS}]+", " ")
    )
