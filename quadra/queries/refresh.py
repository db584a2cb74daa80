"""Queries that apply an incremental load to stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.plans.refresh import (
    StoredDictionary,
    StoredFeatures,
    StoredListingPanel,
    StoredPanel,
)
from quadra.runtime import new_run_dir
from quadra.sources.tables import load_table

SECOND_LOAD_START = "2024-07-01"


def panel_incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge newly collected listings, including late arrivals, into the stored sale panel."""
    panel = StoredListingPanel(spark, new_run_dir(spark, "listing-panel"))
    for load_label, listings_df in _split_listing_loads(spark, sf_dir).items():
        panel.add(listings_df, load_label)
    return panel.read()


def stable_category_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append new names to the stored neighbourhood dictionary and map its ids to those of a full rebuild."""
    dictionary = StoredDictionary(spark, new_run_dir(spark, "stable-dictionary"))
    for load_label, listings_df in _split_listing_loads(spark, sf_dir).items():
        dictionary.add(listings_df, load_label)
    return dictionary.read()


def panel_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert restated and new rows into the stored panel, keeping the latest update for each key."""
    panel = StoredPanel(spark, new_run_dir(spark, "stored-panel"))
    panel.initialize(load_table(spark, sf_dir, "price_panel"))
    panel.apply(load_table(spark, sf_dir, "panel_updates"), "updates")
    return panel.read()


def feature_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute the rows affected by panel updates and return the refreshed feature table."""
    feature_table = StoredFeatures(spark, new_run_dir(spark, "stored-features"))
    feature_table.initialize(load_table(spark, sf_dir, "price_panel"))
    feature_table.apply(load_table(spark, sf_dir, "panel_updates"), "updates")
    return feature_table.read()


def _split_listing_loads(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    listings_df = load_table(spark, sf_dir, "listings")
    collected_at = F.col("coletado_em")
    cutoff = F.lit(SECOND_LOAD_START).cast("timestamp_ntz")
    return {
        "first": listings_df.filter(collected_at.isNull() | (collected_at < cutoff)),
        "second": listings_df.filter(collected_at >= cutoff),
    }
