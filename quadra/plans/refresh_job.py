"""Incremental refresh jobs: update a published panel from a new load without reprocessing earlier loads."""

from pyspark.sql import SparkSession

from quadra.plans.panel_job import DEFAULT_PANEL, PublishedPanel, publish_panel
from quadra.plans.refresh import StoredListingPanel, StoredPanel
from quadra.schema import MEASURES, SALE_OFFER, InputError, require_columns
from quadra.sources.filesystem import exists, read_text, write_text
from quadra.sources.inputs import read_listings
from quadra.sources.tables import quarantine_path


def run_listing_load(
    spark: SparkSession,
    input_path: str,
    table: str,
    label: str,
    output: str = DEFAULT_PANEL,
    *,
    offer: str = SALE_OFFER,
    input_format: str | None = None,
) -> PublishedPanel:
    """Merge listings from any month into the totals stored at ``table`` and publish the cumulative panel.

    A ``label`` that was already loaded is skipped, so the job is safe to rerun after an interruption.
    Each table holds a single offer type, set by its first load.
    """
    _register_table_offer(spark, table, offer.strip().lower())
    panel = StoredListingPanel(spark, table, offer)
    if not panel.table.has_load(label):
        panel.add(
            read_listings(spark, input_path, quarantine_path(output), input_format),
            label,
        )
    return publish_panel(panel.read().select("date", "id", *MEASURES), output)


def run_update_load(
    spark: SparkSession,
    input_path: str,
    table: str,
    label: str,
    output: str = DEFAULT_PANEL,
    *,
    initial_panel: str | None = None,
) -> PublishedPanel:
    """Upsert a Parquet table of updates into the panel stored at ``table`` and publish the result.

    For each series and date, the row with the highest ``update_no`` wins. ``initial_panel`` is the path of
    a Parquet panel that seeds the table. It is loaded only once, and any update takes precedence over its rows.
    """
    updates_df = spark.read.parquet(input_path)
    require_columns(updates_df.columns, ["update_no"], "the updates")
    panel = StoredPanel(spark, table)
    if initial_panel:
        panel.initialize(spark.read.parquet(initial_panel))
    panel.apply(updates_df, label)
    return publish_panel(panel.read().select("date", "id", *MEASURES), output)


def _register_table_offer(spark: SparkSession, table: str, offer: str) -> None:
    marker_path = f"{table}/_offer"
    if not exists(spark, marker_path):
        write_text(spark, marker_path, offer)
    elif (stored_offer := read_text(spark, marker_path)) != offer:
        raise InputError(
            f"The table at {table} holds the offer {stored_offer!r}, not {offer!r}"
        )
