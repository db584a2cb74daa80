"""Skew-safe row numbers, running totals and lags that never load a whole table or hot key into one task.

The ``order`` columns sort ascending with nulls last. Together with the group keys, they should uniquely identify a row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quadra.functions.names import column
from quadra.operators.skew import lookup_join, split_by_group_size
from quadra.runtime import materialize, max_group_rows, get_shuffle_partitions


def with_row_index(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a consecutive 0-based row index, offsetting each range partition by the row count before it."""
    sorted_df = _range_partition_and_sort(df, order)
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_place")).collect()
    )
    offsets, preceding_rows = {}, 0
    for partition_id, row_count, min_row_id in sorted(partition_stats):
        offsets[partition_id] = preceding_rows - min_row_id
        preceding_rows += row_count
    return sorted_df.withColumn(
        name, F.col("_place") + _lookup_by_partition(offsets)
    ).drop("_range", "_place")


def with_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_total(df, keys, order, F.lit(1), name)


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], weight: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of a positive integer ``weight`` within each group, including the current row."""
    regular_df, hot_df = split_by_group_size(df, keys)
    result = regular_df.withColumn(
        name, F.sum(weight).over(_cumulative_window(_ordered_window(keys, order)))
    )
    if hot_df is None:
        return result

    sorted_df = _range_partition_and_sort(hot_df, [*keys, *order]).withColumn(
        "_group", F.struct(*map(column, keys))
    )
    # A group has at most one subtotal per range partition, so the window over its subtotals is small.
    subtotals = sorted_df.groupBy("_group", "_range").agg(
        F.sum(weight).alias("_weight")
    )
    offset = F.sum("_weight").over(
        _cumulative_window(_ordered_window(["_group"], ["_range"]))
    ) - F.col("_weight")
    offsets = materialize(subtotals.select("_group", "_range", offset.alias("_before")))
    local_sum = F.sum(weight).over(
        _cumulative_window(_ordered_window(["_group", "_range"], ["_place"]))
    )
    totals = lookup_join(sorted_df, offsets, ["_group", "_range"]).withColumn(
        name, F.col("_before") + local_sum
    )
    return result.unionByName(totals.drop("_group", "_range", "_place", "_before"))


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    reach: int,
    derive: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add the window columns built by ``derive``, which may use at most ``reach`` preceding rows of the group.

    Hot keys are split into overlapping segments. Each segment includes the last ``reach`` rows of the
    previous one, so the results match those of a window over the whole group.
    """
    regular_df, hot_df = split_by_group_size(df, keys)
    result = regular_df.withColumns(derive(_ordered_window(keys, order)))
    if hot_df is None:
        return result

    segment_size = max(max_group_rows(df.sparkSession) // 8, reach, 1)
    primary_segment = F.expr(f"_position DIV {segment_size}")
    last_segment = F.expr(f"(_position + {reach}) DIV {segment_size}")
    segments = (
        with_row_index(hot_df, [*keys, *order], "_position")
        .withColumn("_segment", F.explode(F.sequence(primary_segment, last_segment)))
        # Set the partition count explicitly: sorted rows compress so well that AQE would coalesce to too few tasks.
        .repartition(get_shuffle_partitions(df.sparkSession), "_segment")
        .withColumns(derive(_ordered_window([*keys, "_segment"], ["_position"])))
    )
    return result.unionByName(
        segments.filter(F.col("_segment") == primary_segment).drop(
            "_position", "_segment"
        )
    )


def _ordered_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*map(column, keys)).orderBy(*_asc_nulls_last(order))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _asc_nulls_last(order: Sequence[str]) -> list[Column]:
    return [column(name).asc_nulls_last() for name in order]


def _range_partition_and_sort(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_range`` and a per-partition consecutive ID ``_place``.

    Spark samples the range boundaries randomly, so the result is materialized before any rows are counted.
    """
    sorted_df = df.repartitionByRange(*_asc_nulls_last(order)).sortWithinPartitions(
        *_asc_nulls_last(order)
    )
    return materialize(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )


def _lookup_by_partition(values: dict[int, int]) -> Column:
    literals = ", ".join(
        f"{values.get(partition_id, 0)}L"
        for partition_id in range(max(values, default=0) + 1)
    )
    return F.expr(f"array({literals})[_range]")
