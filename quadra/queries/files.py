"""Queries that parse, profile and validate JSON and CSV input files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quadra.runtime import new_run_dir, run_concurrently
from quadra.sources.csv_panels import PanelScan, check_panel_files
from quadra.sources.json_census import profile_json_fields
from quadra.sources.json_listings import ListingScan, check_listing_files
from quadra.sources.tables import load_table, write_quarantine


def json_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the JSON input files into typed listings. Malformed files are quarantined."""
    scan = ListingScan(load_table(spark, sf_dir, "listing_files"))
    _write_quarantine_tables(spark, files=scan.malformed_files())
    return scan.listings().drop("date")


def json_field_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the frequency and types of each flattened field in the JSON input files."""
    return profile_json_fields(load_table(spark, sf_dir, "listing_files"))


def listing_file_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each JSON file for the panel job and report the reason for any rejection."""
    return check_listing_files(load_table(spark, sf_dir, "listing_files"))


def csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the CSV panel files into one typed table. Overlong records are quarantined."""
    scan = PanelScan(load_table(spark, sf_dir, "panel_files"))
    _write_quarantine_tables(spark, records=scan.overlong_records())
    return scan.rows()


def panel_file_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each CSV panel for training and report the source columns for its id and target."""
    return check_panel_files(load_table(spark, sf_dir, "panel_files"))


def normalize_panel_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract date, id and target from CSV panels of any schema. Invalid files and records are quarantined."""
    scan = PanelScan(load_table(spark, sf_dir, "panel_files"))
    _write_quarantine_tables(
        spark,
        files=scan.refused_files(),
        records=scan.overlong_records(),
        dates=scan.misdated_rows(),
    )
    return scan.normalized_rows()


def _write_quarantine_tables(spark: SparkSession, **tables: DataFrame) -> None:
    run_dir = new_run_dir(spark, "quarantine")
    run_concurrently(
        spark,
        [
            partial(write_quarantine, df, f"{run_dir}/{name}")
            for name, df in tables.items()
        ],
    )
