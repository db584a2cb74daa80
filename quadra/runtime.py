"""Spark session utilities for shared storage, size limits and concurrent actions."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_GROUP_ROWS_KEY = "spark.quadra.maxGroupRows"
MAX_BROADCAST_BYTES_KEY = "spark.quadra.maxBroadcastBytes"


def session_builder(name: str = "quadra") -> SparkSession.Builder:
    """Return a session builder with the recommended configuration. All of these settings are optional."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Capturing the Python call site of every expression slows query planning for wide tables.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum group size one task may sort or hold in memory. Larger groups are split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "100000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(32 * 2**20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all machines can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="quadra-")
    shared_dir = shared_dir.rstrip("/")
    if not checkpoint_dir or urlparse(shared_dir).path not in checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_run_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path for this run under the shared directory."""
    return f"{get_shared_dir(spark)}/quadra/{name}-{uuid.uuid4().hex}"


def new_mounted_run_dir(spark: SparkSession, name: str) -> str | None:
    """Like ``new_run_dir``, but return a local path, or None if the shared directory is not locally mounted."""
    get_shared_dir(spark)
    scheme, _, path = spark.sparkContext.getCheckpointDir().partition(":")
    return f"{path}/{name}-{uuid.uuid4().hex}" if scheme == "file" else None


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
