"""Incrementally loaded Parquet tables. Only one writer at a time is supported.

Each load writes its rows to a new directory, which is committed by a numbered manifest in ``_loads``.
An interrupted load therefore leaves the previous state readable. Each load's label is its idempotency key.
Loads periodically compact similarly sized directories so that the directory count grows logarithmically.
Data written by earlier loads is never modified or deleted.
"""

import uuid
from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadra.operators.skew import broadcast_if_small
from quadra.runtime import get_max_broadcast_bytes
from quadra.sources.filesystem import exists, read_json, get_size_bytes, write_json
from quadra.sources.tables import create_small_dataframe

Transform = Callable[[DataFrame], DataFrame]

# Minimum number of recent directories to compact. The oldest must be at most twice the total size of the rest.
FOLDERS_PER_MERGE = 8


class _IncrementalTable:
    # Directories of at least this many bytes are excluded from compaction.
    final_bytes = float("inf")

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._n_known = 0

    def n_loads(self) -> int:
        """Count committed loads by probing manifests from the last known one, avoiding a directory listing."""
        step = 1
        while step:
            if exists(self.spark, self._receipt(self._n_known + step - 1)):
                self._n_known, step = self._n_known + step, 2 * step
            else:
                step //= 2
        return self._n_known

    def has_load(self, label: str) -> bool:
        """Return whether a load with this label has been committed."""
        if not exists(self.spark, self._claim(label)):
            return False
        manifest_path = self._receipt(read_json(self.spark, self._claim(label)))
        return (
            exists(self.spark, manifest_path)
            and read_json(self.spark, manifest_path)["label"] == label
        )

    def superseded_folders(self) -> list[str]:
        """Return the directories superseded by compaction, which a retention job can delete."""
        manifests = [
            read_json(self.spark, self._receipt(load_no))
            for load_no in range(self.n_loads())
        ]
        committed_dirs = {
            directory for manifest in manifests for directory in manifest["folders"]
        }
        return [
            f"{self.path}/{directory}"
            for directory in sorted(committed_dirs - set(self._folders()))
        ]

    def _load(self, df: DataFrame, label: str, combine: Transform) -> None:
        if self.has_load(label):
            return
        load_no = self.n_loads()
        dir_sizes = self._folders()
        load_dir = f"load-{load_no:08d}-{uuid.uuid4().hex[:8]}"
        dirs_to_compact = self._due_for_merge(dir_sizes)
        df = df.select(self.columns)
        df = combine(
            self._read(dirs_to_compact).unionByName(df) if dirs_to_compact else df
        )
        df.select(self.columns).write.parquet(f"{self.path}/{load_dir}")

        retained_dirs = {
            directory: size
            for directory, size in dir_sizes.items()
            if directory not in dirs_to_compact
        }
        manifest = {
            "label": label,
            "folders": {
                **retained_dirs,
                load_dir: get_size_bytes(self.spark, f"{self.path}/{load_dir}"),
            },
        }
        write_json(self.spark, self._claim(label), load_no)
        write_json(self.spark, self._receipt(load_no), manifest)

    def _due_for_merge(self, dir_sizes: dict[str, int]) -> list[str]:
        candidates, total_size = [], 0
        for directory, size in reversed(dir_sizes.items()):
            if size >= self.final_bytes or (
                len(candidates) >= FOLDERS_PER_MERGE - 1 and size > 2 * total_size
            ):
                break
            candidates = [directory, *candidates]
            total_size = total_size + size
        return candidates if len(candidates) >= FOLDERS_PER_MERGE else []

    def _folders(self) -> dict[str, int]:
        """Return the active data directories and their sizes in bytes, oldest first."""
        load_count = self.n_loads()
        return (
            read_json(self.spark, self._receipt(load_count - 1))["folders"]
            if load_count
            else {}
        )

    def _read(self, directories: Sequence[str]) -> DataFrame:
        if not directories:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{directory}" for directory in directories]
        )

    def _receipt(self, load_no: int) -> str:
        return f"{self.path}/_loads/{load_no:08d}.json"

    def _claim(self, label: str) -> str:
        """Return the path of the file that records the last load number attempted for ``label``."""
        return f"{self.path}/_labels/{quote(label, safe='')}.json"


class AppendTable(_IncrementalTable):
    """An append-only table."""

    final_bytes = 2**30

    def read(self) -> DataFrame:
        """Return the rows from all committed loads."""
        return self._read(list(self._folders()))

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df`` unless a load with this label has already been committed."""
        self._load(df, label, lambda df: df)


class MergeTable(_IncrementalTable):
    """A merge-on-read table whose current state is ``combine`` applied to the rows from all loads.

    ``combine`` must process each ``keys`` group independently and support partial aggregation: the result must
    be the same if some rows were already combined, as with sum and max.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Transform,
    ):
        super().__init__(spark, path, schema)
        self.keys, self.combine = keys, combine

    def merge(self, changes: DataFrame, label: str) -> None:
        """Merge ``changes`` unless a load with this label has already been committed."""
        self._load(changes, label, self.combine)

    def read(self) -> DataFrame:
        """Return the merged rows. If deltas are small relative to the base, unaffected rows are not shuffled."""
        dir_sizes = self._folders()
        if len(dir_sizes) < 2:
            return self._read(list(dir_sizes))
        (base_dir, *delta_dirs), (base_size, *delta_sizes) = (
            dir_sizes,
            dir_sizes.values(),
        )
        if sum(delta_sizes) > min(base_size / 4, get_max_broadcast_bytes(self.spark)):
            return self._combine_all(base_dir, delta_dirs)

        base_df = self._read([base_dir])
        delta_df = self._read(delta_dirs)
        key_hash = F.xxhash64(*self.keys)
        changed_hashes = broadcast_if_small(delta_df.select(key_hash.alias("_touched")))
        affected_df, unaffected_df = (
            base_df.join(changed_hashes, key_hash == F.col("_touched"), how)
            for how in ("left_semi", "left_anti")
        )
        return unaffected_df.unionByName(
            self._combine_affected(affected_df, delta_dirs)
        )

    def read_uncombined(self) -> DataFrame:
        """Return the unmerged rows so that callers can filter to a few keys before combining."""
        return self._read(list(self._folders()))

    def _combine_all(self, base_dir: str, delta_dirs: Sequence[str]) -> DataFrame:
        return self.combine(self._read([base_dir, *delta_dirs])).select(self.columns)

    def _combine_affected(
        self, affected_df: DataFrame, delta_dirs: Sequence[str]
    ) -> DataFrame:
        return self.combine(affected_df.unionByName(self._read(delta_dirs)))


class UpsertTable(MergeTable):
    """A table in which rows from later loads replace existing rows with the same ``keys``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, f"{schema}, load_no int", keys, self._latest)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert the rows in ``df``, which must have unique keys."""
        self.merge(df.withColumn("load_no", F.lit(self.n_loads())), label)

    def _combine_all(self, base_dir: str, delta_dirs: Sequence[str]) -> DataFrame:
        return self._not_replaced(self._read([base_dir]), delta_dirs).unionByName(
            self._replacements(delta_dirs)
        )

    def _combine_affected(
        self, affected_df: DataFrame, delta_dirs: Sequence[str]
    ) -> DataFrame:
        # An affected row is retained only on a key hash collision. Checking for collisions shuffles just the keys.
        retained_df = self._not_replaced(affected_df, delta_dirs)
        upserts_df = self._replacements(delta_dirs)
        return (
            retained_df.unionByName(upserts_df) if retained_df.count() else upserts_df
        )

    def _not_replaced(self, df: DataFrame, delta_dirs: Sequence[str]) -> DataFrame:
        upserted_keys = self._read(delta_dirs).select(*self.keys)
        return df.join(
            upserted_keys,
            [df[key].eqNullSafe(upserted_keys[key]) for key in self.keys],
            "left_anti",
        )

    def _replacements(self, delta_dirs: Sequence[str]) -> DataFrame:
        return (
            self.combine(self._read(delta_dirs))
            if len(delta_dirs) > 1
            else self._read(delta_dirs)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_cols = [
            F.max_by(name, "load_no").alias(name)
            for name in self.columns
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*latest_cols).select(self.columns)
