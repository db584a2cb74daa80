"""Parquet and CSV table I/O. A table is a directory of part files, and writes overwrite existing data."""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from quadra.runtime import new_run_dir
from quadra.schema import InputError
from quadra.sources.filesystem import list_names

# Escape quotes by doubling them for compatibility with other tools. Spark defaults to a backslash.
CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}

# Name prefixes of the files and directories left by a completed or interrupted Spark write.
SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?part-|\.?_SUCCESS|_temporary|__magic|\.spark-staging-"
)


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the named table under ``base_dir``."""
    return f"{base_dir}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``InputError`` if ``path`` contains non-Spark files, to prevent data loss from a mistyped path."""
    unexpected = [
        name for name in list_names(spark, path) if not SPARK_OUTPUT_PATTERN.match(name)
    ]
    if unexpected:
        raise InputError(
            f"Refusing to replace {path}: {unexpected[0]!r} is not part of a table written by Spark"
        )


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` contains only Spark output."""
    require_safe_overwrite(df.sparkSession, path)
    return df.write.mode("overwrite")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table."""
    overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory, enabling column pruning and predicate pushdown."""
    return write_table(df, new_run_dir(df.sparkSession, name))


def quarantine_path(output_path: str) -> str:
    """Return the quarantine path for a job that writes a single table."""
    return f"{output_path.rstrip('/')}.quarantine"


def write_quarantine(df: DataFrame, path: str) -> DataFrame:
    """Write quarantined rows. They are usually sparse across partitions, so rebalance to avoid small files."""
    return write_table(df.hint("rebalance"), path)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and return the written table. For sorted input, part file names follow the sort order."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    overwrite_writer(df, path).options(
        **CSV_OPTIONS, **whitespace_options, lineSep="\n"
    ).csv(path)
    reader = df.sparkSession.read.schema(df.schema).options(**CSV_OPTIONS)
    if any(isinstance(field.dataType, StringType) for field in df.schema):
        # Strings may contain newlines, and empty strings must remain distinct from nulls.
        reader = reader.options(multiLine=True, lineSep="\n", nullValue="\0")
    return reader.csv(path)


def overwrite_label_partitions(df: DataFrame, path: str, label_col: str) -> DataFrame:
    """Write one Parquet partition per value of ``label_col`` and return the full table.

    Uses dynamic partition overwrite, so partitions not present in ``df`` are preserved.
    """
    (
        df.withColumn("folder", sanitize_partition_label(F.col(label_col)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("folder")
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).drop("folder")


def sanitize_partition_label(label: Column) -> Column:
    """Return a path-safe partition value: the label if it is already a valid slug, otherwise its slug plus a hash."""
    slug = F.substring(F.regexp_replace(label, "[^a-z]+", "_"), 1, 40)
    digest = F.substring(F.sha2(label, 256), 1, 32)
    return F.when(label == slug, label).otherwise(F.concat_ws("-", slug, digest))
