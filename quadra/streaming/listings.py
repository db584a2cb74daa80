"""Streaming ingestion of listings. No watermark is set because late-arriving listings must never be dropped."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quadra.functions.text import normalize_label
from quadra.operators.listings import prepare_listings
from quadra.plans.refresh import StoredListingPanel
from quadra.runtime import materialize
from quadra.schema import MEASURES, PANEL_INPUT_COLUMNS
from quadra.sources.deliveries import (
    read_json_files,
    list_skipped_files,
    stream_file_paths,
)
from quadra.sources.json_listings import ListingScan
from quadra.sources.stored import AppendTable
from quadra.streaming.batches import start_foreach_batch


def start_panel_stream(
    listings: DataFrame, panel: StoredListingPanel, interval: str | None = None
) -> StreamingQuery:
    """Add each micro-batch of raw listings to the stored panel."""
    # Select columns up front because Spark cannot push column pruning through foreachBatch.
    return start_foreach_batch(
        listings.select(*PANEL_INPUT_COLUMNS), panel.add, panel.table.path, interval
    )


class FileIngest:
    """Ingests JSON files into a cleaned listings table and quarantines malformed files."""

    def __init__(self, spark: SparkSession, output: str):
        measures_ddl = ", ".join(f"{name} double" for name in MEASURES)
        keys_ddl = "file_id bigint, pos int, anuncio_id bigint, offer string, bairro string, date date"
        self.output = output
        self.listings = AppendTable(
            spark, f"{output}/listings", f"{keys_ddl}, {measures_ddl}"
        )
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine", "file_id bigint, path string"
        )

    def start(self, files: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start ingesting a stream in which each row contains one source file."""
        return start_foreach_batch(files, self.apply, self.output, interval)

    def follow(
        self,
        landing_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Ingest files as they arrive under ``landing_dir``. Files that Spark skips are also quarantined."""

        def process_batch(batch_df: DataFrame, label: str) -> None:
            # Safe to collect: Spark already holds the batch's file list in memory. Escape paths, as readers glob them.
            if paths := [
                re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
                for (path,) in batch_df.collect()
            ]:
                self.apply(read_json_files(batch_df.sparkSession, paths), label)
            self._quarantine_skipped(landing_dir)

        self._quarantine_skipped(landing_dir)
        path_stream = stream_file_paths(
            self.listings.spark, landing_dir, files_per_batch
        )
        return start_foreach_batch(path_stream, process_batch, self.output, interval)

    def apply(self, files: DataFrame, label: str) -> None:
        """Ingest one batch of files. If interrupted between the two appends, a retry writes only the second table."""
        scan = ListingScan(files)
        cleaned_df = prepare_listings(scan.listings()).withColumn(
            "offer", normalize_label(F.col("finalidade"))
        )
        self.quarantine.append(scan.malformed_files().hint("rebalance"), label)
        self.listings.append(cleaned_df, label)

    def _quarantine_skipped(self, landing_dir: str) -> None:
        skipped_df = list_skipped_files(self.quarantine.spark, landing_dir)
        newly_skipped_df = materialize(
            skipped_df.join(self.quarantine.read(), "file_id", "left_anti")
        )
        if not newly_skipped_df.isEmpty():
            self.quarantine.append(
                newly_skipped_df, f"skipped-{self.quarantine.n_loads()}"
            )
