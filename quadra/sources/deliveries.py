"""Read source files as rows of ``file_id``, ``path`` and ``body``.

Rows come from a directory of files or from a table of file contents, which scales better to
millions of small files. The JSON and CSV readers support both.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.sources.filesystem import count_files, walk_files
from quadra.sources.json_framing import split_large_files
from quadra.sources.tables import create_small_dataframe

MAX_WHOLE_FILE_BYTES_KEY = "spark.quadra.maxWholeFileBytes"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def list_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Recursively list the ``path``, ``modificationTime`` and ``length`` of each file that Spark would read."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).drop("content")


def read_json_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Recursively read JSON files as one row per file, excluding those reported by ``list_skipped_files``.

    Files over the size limit are split into multiple rows, each a chunk of records starting at ``first_pos``.
    """
    max_bytes = int(spark.conf.get(MAX_WHOLE_FILE_BYTES_KEY, str(8 * 2**20)))
    raw_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    small_files = raw_df.filter(F.col("_metadata.file_size") <= max_bytes).select(
        *_file_identity_columns(), F.col("value").alias("body")
    )
    if list_files(spark, path).filter(F.col("length") > max_bytes).isEmpty():
        return small_files
    chunks = split_large_files(spark, path, max_bytes).withColumn(
        "file_id", F.xxhash64("path")
    )
    return small_files.withColumn("first_pos", F.lit(0)).unionByName(chunks)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines as one row per non-blank line, treating each line as a separate file."""
    lines = spark.read.text(path, recursiveFileLookup=True).filter(
        F.col("value").rlike(r"\S")
    )
    return lines.select(
        F.xxhash64("value").alias("file_id"),
        _file_identity_columns()[1],
        F.col("value").alias("body"),
    )


def list_skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_id`` and ``path`` of files that Spark skips (empty, or prefixed with ``_`` or ``.``)."""
    readable_files = list_files(spark, path).select(*_file_identity_columns())
    all_paths = []
    if readable_files.count() < count_files(spark, path):
        all_paths = [
            (uri,) for uri in walk_files(spark, path) if not uri.endswith("/_SUCCESS")
        ]
    files = create_small_dataframe(spark, all_paths, "path string").select(
        F.xxhash64("path").alias("file_id"), "path"
    )
    return files.join(readable_files, "file_id", "left_anti")


def stream_file_paths(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame with the ``path`` of each file arriving under ``landing_dir``."""
    options = {
        "recursiveFileLookup": True,
        **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}),
    }
    return spark.readStream.load(
        landing_dir, "binaryFile", BINARY_FILE_SCHEMA, **options
    ).select("path")


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition files across all cores if the scan has too few partitions. Large scans are not shuffled."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if "first_pos" in files.columns or files.rdd.getNumPartitions() > parallelism:
        return files
    return files.repartition(parallelism, "file_id")


def _file_identity_columns() -> list[Column]:
    path = F.col("_metadata.file_path")
    return [F.xxhash64(path).alias("file_id"), path.alias("path")]
