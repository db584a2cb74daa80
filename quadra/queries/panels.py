"""Queries that aggregate raw listings into monthly panels and market summaries."""

from pyspark.sql import DataFrame, SparkSession

from quadra.operators.market import (
    market_coverage,
    price_quartiles,
    yearly_price_spread,
)
from quadra.operators.panel import offer_panels, period_rollup, rental_yields
from quadra.plans.panel_job import DEFAULT_PANEL, run_panel_job
from quadra.runtime import new_run_dir
from quadra.schema import RENT_OFFER
from quadra.sources.tables import load_table, table_path, overwrite_label_partitions


def monthly_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the sale panel of mean price per square metre and room counts to CSV, and read it back."""
    return _publish_panel(spark, sf_dir, "listings")


def monthly_panel_from_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sale panel from the listings in all well-formed JSON input files."""
    return _publish_panel(spark, sf_dir, "listing_files", full_layout=True)


def rent_panel_month_end(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the rent panel with month-end dates."""
    return _publish_panel(spark, sf_dir, "listings", offer=RENT_OFFER, month_end=True)


def dated_feed_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sale panel from a feed with fewer measures and its own dates, which are not aligned to month end."""
    return _publish_panel(spark, sf_dir, "dated_listings", month_end=True)


def panel_all_offers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the panels for all offer types in a single scan and write one partition per offer type."""
    panels_df = offer_panels(load_table(spark, sf_dir, "listings")).drop("bairro")
    return overwrite_label_partitions(
        panels_df, new_run_dir(spark, "offer-panels"), "offer"
    )


def rent_yield_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the gross annual rental yield per month and neighbourhood."""
    return rental_yields(load_table(spark, sf_dir, "listings"))


def median_price_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean, exact quartiles and outlier count of sale prices per month and neighbourhood."""
    return price_quartiles(load_table(spark, sf_dir, "listings"))


def panel_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up sale means by quarter, year and all time, per neighbourhood and for the whole market."""
    return period_rollup(load_table(spark, sf_dir, "listings"))


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate sale price quantiles by year, per neighbourhood and for the whole market."""
    return yearly_price_spread(load_table(spark, sf_dir, "listings"))


def approx_market_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate distinct counts of ads and neighbourhoods for each month of the sale panel."""
    return market_coverage(load_table(spark, sf_dir, "listings"))


def _publish_panel(
    spark: SparkSession, sf_dir: str, table: str, **options
) -> DataFrame:
    output_path = f"{new_run_dir(spark, 'panel')}/{DEFAULT_PANEL}"
    return run_panel_job(spark, table_path(sf_dir, table), output_path, **options).rows
