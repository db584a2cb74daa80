"""Checks on how well the panel represents the market: duplicate ads, late data, property mix and price spikes."""

from pyspark.sql import DataFrame, SparkSession

from quadra.models import hedonic
from quadra.operators import series, sightings
from quadra.queries.inputs import price_panel
from quadra.sources.tables import load_table


def deduplicated_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sale panel with listings deduplicated so that each ad counts once per month."""
    return sightings.build_deduplicated_panel(load_table(spark, sf_dir, "listings"))


def asking_price_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the monthly count and size of asking price cuts and increases on active ads."""
    return sightings.asking_price_changes(load_table(spark, sf_dir, "listings"))


def collection_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each sale panel month's completeness by collection delay, and price revisions from late listings."""
    return sightings.collection_delays(load_table(spark, sf_dir, "listings"))


def attribute_premiums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate sale price premiums for size, rooms and parking, controlling for month and neighbourhood."""
    return hedonic.estimate_attribute_premiums(load_table(spark, sf_dir, "listings"))


def market_price_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a chained monthly market index that is unaffected by neighbourhoods entering or leaving the panel."""
    return series.market_price_index(price_panel(spark, sf_dir))


def price_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return panel rows whose price spikes or dips for a single observation, for review before training."""
    return series.detect_price_spikes(price_panel(spark, sf_dir))
