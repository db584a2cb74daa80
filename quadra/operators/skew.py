"""Guards against hot keys. One neighbourhood, run or month may hold a third of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from quadra.functions.names import column, quoted
from quadra.runtime import materialize, get_max_broadcast_bytes, max_group_rows

# At most this many heavy groups are named in a query plan.
MAX_INLINED_HOT_KEYS = 5000
# At most this many hot keys are broadcast, at 12 bytes each.
MAX_SALTED_KEYS = 500_000
MAX_SALT_BUCKETS = 4096
ROW_OVERHEAD_BYTES = 32


def split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Divide ``df`` into the groups that one task can take and the rest, which is None if empty.

    Operators give the first part the plain plan and the second one that works at any group size.
    If there are too many heavy groups to name, all rows take the second route.
    """
    heavy = _collect_hot_key_hashes(df, keys)
    if not heavy:
        return df, None
    if len(heavy) == MAX_INLINED_HOT_KEYS:
        return df.limit(0), df
    is_heavy = _key_hash_in(keys, heavy)
    return df.filter(~is_heavy), df.filter(is_heavy)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """One side of a join without hot keys: marked for broadcast if it measures small, else for a shuffle."""
    return F.broadcast(table) if _is_broadcastable(table) else table.hint("merge")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, however skewed, to a ``table`` with one row per key. ``how`` is left or inner.

    The table is measured first, so it should be materialized. If it is small it is broadcast. Otherwise the
    rows of each hot key are dealt over as many tasks as they need, and its entry is sent to all of these.
    ``sizes`` has the keys and the ``count`` of their rows, if known, and saves a scan of ``rows``.
    """
    keys = list(keys)
    if _is_broadcastable(table):
        return rows.join(F.broadcast(table), keys, how)
    hot = _find_hot_keys(
        rows.groupBy(*map(column, keys)).count() if sizes is None else sizes, keys
    )
    if hot is None:
        return rows.join(table.hint("merge"), keys, how)

    def salted(side: DataFrame, salt: Column) -> DataFrame:
        marked = side.withColumn("_fingerprint", F.expr(_key_hash_sql(keys)))
        return (
            marked.join(F.broadcast(hot), "_fingerprint", "left")
            .withColumn("_salt", salt)
            .drop(*hot.columns)
        )

    salts = F.coalesce("_salts", F.lit(1))
    # Equal keys have equal fingerprints only if their types agree.
    table = table.withColumns(
        {key: column(key).try_cast(rows.schema[key].dataType) for key in keys}
    )
    entries = salted(table, F.explode(F.sequence(F.lit(0), salts - 1)))
    return (
        salted(rows, F.spark_partition_id() % salts)
        .join(entries.hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: Column
) -> DataFrame:
    """Left-join ``rows`` to a ``table`` with one row per key that is about as large, without measuring either.

    The rows of a key are dealt over up to ``SALTS`` tasks by ``spread_by``, and its entry goes only where
    rows went. ``rows`` is read twice, so it should be materialized.
    """
    rows = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(MAX_SALT_BUCKETS))
    )
    entries = rows.select(key, "_salt").distinct().join(table, key)
    return rows.join(entries, [key, "_salt"], "left").drop("_salt")


def _find_hot_keys(sizes: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """The fingerprints of the keys that are too heavy for one task, with the number of tasks for each."""
    limit = max_group_rows(sizes.sparkSession)
    heavy = sizes.filter(F.col("count") > limit).groupBy(
        F.expr(_key_hash_sql(keys)).alias("_fingerprint")
    )
    heavy = materialize(heavy.agg(F.sum("count").alias("size")))
    total = heavy.agg(F.sum("size")).collect()[0][0]
    if total is None:
        return None
    # Raising a task's share in step with the table keeps the number of salted keys within its bound.
    share = max(limit, total / MAX_SALTED_KEYS)
    salts = F.ceil(F.col("size") / share).cast("int")
    return heavy.filter(salts > 1).select("_fingerprint", salts.alias("_salts"))


def _key_hash_sql(keys: Sequence[str]) -> str:
    """SQL for a hash that is never null. A collision only sends a light group along with a heavy one."""
    return f"xxhash64({', '.join(map(quoted, keys))})"


def _collect_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    sizes = df.groupBy(F.expr(_key_hash_sql(keys)).alias("fingerprint")).count()
    heavy = sizes.filter(F.col("count") > max_group_rows(df.sparkSession))
    return [
        row.fingerprint
        for row in heavy.orderBy(F.desc("count")).limit(MAX_INLINED_HOT_KEYS).collect()
    ]


def _key_hash_in(keys: Sequence[str], fingerprints: list[int]) -> Column:
    return F.expr(
        f"{_key_hash_sql(keys)} IN ({', '.join(f'{value}L' for value in fingerprints)})"
    )


def _is_broadcastable(table: DataFrame) -> bool:
    size = F.lit(ROW_OVERHEAD_BYTES + 8 * len(table.columns)).cast("bigint")
    for field in table.schema:
        if not isinstance(field.dataType, (NumericType, BooleanType, DateType)):
            size += F.coalesce(
                F.octet_length(column(field.name).cast("string")), F.lit(0)
            )
    return (table.agg(F.sum(size)).collect()[0][0] or 0) <= get_max_broadcast_bytes(
        table.sparkSession
    )
