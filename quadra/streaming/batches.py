"""Helpers for starting ``foreachBatch`` queries and replaying tables as streams."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quadra.sources.filesystem import exists, write_text
from quadra.sources.tables import overwrite_writer


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output_dir: str,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch(df, label)`` per micro-batch, every ``interval`` or until available data is consumed.

    Checkpoints are stored under ``output_dir``. On restart, Spark replays the unfinished batch with the same
    rows and label. Incremental tables skip committed labels, which gives exactly-once semantics.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(mode)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
        )
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .start()
    )


def replay_table(
    spark: SparkSession,
    path: str,
    schema: str,
    landing_dir: str,
    batches: int = 3,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Replay a Parquet table's ``columns`` in roughly ``batches`` micro-batches to backfill a streaming job.

    Micro-batches consist of whole files, so a table with too few is first split into smaller files in
    ``landing_dir``. The copy is made only once, so a restarted stream sees the same files.
    """
    df = spark.read.schema(schema).parquet(path).select(*columns)
    if len(df.inputFiles()) < max(batches, 2):
        if not exists(spark, f"{landing_dir}/_copied"):
            overwrite_writer(df, landing_dir).option(
                "maxRecordsPerFile", _rows_per_file(df, batches)
            ).parquet(landing_dir)
            write_text(spark, f"{landing_dir}/_copied", path)
        path = landing_dir
        df = spark.read.schema(schema).parquet(landing_dir)
    files_per_batch = max(math.ceil(len(df.inputFiles()) / batches), 1)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
        .select(*columns)
    )


def _rows_per_file(df: DataFrame, batches: int) -> int:
    """Return the rows per file that give each batch one file per input partition, preserving read parallelism."""
    return math.ceil(df.count() / (batches * max(df.rdd.getNumPartitions(), 1)))
