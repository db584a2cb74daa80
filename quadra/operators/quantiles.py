"""Exact quantiles per group, at any group size. Keys must not be null, and values neither null nor NaN.

A group that is known to be small is sorted in one task. Any other is never gathered or sorted. Its
values are counted map-side into the *cells* of a coarse histogram, whose running total shows which few
cells hold the wanted ranks. Only the values in those cells are counted again, in finer cells, until each
wanted rank lies in a cell of equal values. That takes two scans, and only counts are shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadra.operators.skew import lookup_join, split_by_group_size
from quadra.runtime import materialize, max_group_rows

# The values of a coarse cell agree in this many leading bits, so a group has about a million cells at most.
COARSE_BITS = 9

# A cell that is too large to count value by value is cut into this many of equal width.
NUM_SUB_BUCKETS = 2**14

# Gives the 0-based, possibly fractional, sorted position of a quantile among n values.
QuantilePositionFn = Callable[[float, Column], Column]


def interpolated(fraction: float, n: Column) -> Column:
    """The usual rule, under which the median of 1, 2, 3 and 10 is 2.5."""
    return (n - 1) * float(fraction)


def conformal(fraction: float, n: Column) -> Column:
    """The smallest value that a further draw stays within with a probability of at least ``fraction``."""
    return (
        F.least(F.ceil((n + 1) * F.lit(Decimal(str(fraction)))), n).cast("double") - 1
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
    position: QuantilePositionFn = interpolated,
    largest_group: int | None = None,
) -> DataFrame:
    """One row per group, with a column for each named fraction.

    ``largest_group`` is a known upper bound on the rows of a group, which can save the second scan.
    """
    values = df.select(*keys, F.col(value).alias("_value"))
    positions = {
        name: position(fraction, F.col("_n")) for name, fraction in fractions.items()
    }
    if largest_group is not None and largest_group <= max_group_rows(df.sparkSession):
        return _quantiles_by_sort(values, keys, positions)
    return _quantiles_by_histogram(
        values, keys, _build_histogram(values, keys, _coarse_bucket()), positions
    )


def cumulative_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, float],
    period: str,
    n_periods: int,
) -> DataFrame:
    """Per group and per ``period`` k, counted from 0, the interpolated quantiles of the periods up to k.

    The histograms of periods add up, so all the overlapping stretches share the same two scans.
    """
    values = df.select(
        *keys, F.col(period).alias("_own_period"), F.col(value).alias("_value")
    )
    cells = (
        _build_histogram(values, [*keys, "_own_period"], _coarse_bucket())
        .withColumn(period, F.explode(F.sequence("_own_period", F.lit(n_periods - 1))))
        .groupBy(*keys, period, "_cell")
        .agg(
            F.sum("_size").alias("_size"),
            F.min("_low").alias("_low"),
            F.max("_high").alias("_high"),
        )
    )
    positions = {
        name: interpolated(fraction, F.col("_n"))
        for name, fraction in fractions.items()
    }
    return _quantiles_by_histogram(
        values, [*keys, period], cells, positions, F.col("_own_period") <= F.col(period)
    )


def with_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Give every row the interpolated quantiles of its group. ``df`` should be cheap to read again.

    This suits many groups of which most are light. Those are shuffled once, and the heavy ones never.
    """
    light, heavy = split_by_group_size(df, keys)
    found = F.percentile(value, list(fractions.values())).over(
        Window.partitionBy(*keys)
    )
    result = (
        light.withColumn("_found", found)
        .withColumns(
            {name: F.col("_found")[index] for index, name in enumerate(fractions)}
        )
        .drop("_found")
    )
    if heavy is None:
        return result
    return result.unionByName(
        lookup_join(
            heavy, materialize(exact_quantiles(heavy, keys, value, fractions)), keys
        )
    )


def _quantile_columns(
    positions: Mapping[str, Column], value_at: Callable[[Column], Column]
) -> list[Column]:
    columns = []
    for name, position in positions.items():
        below = value_at(F.floor(position))
        above = value_at(F.ceil(position))
        between = below + (above - below) * (position - F.floor(position))
        columns.append(F.when(below == above, below).otherwise(between).alias(name))
    return columns


def _quantiles_by_sort(
    values: DataFrame, keys: Sequence[str], positions: Mapping[str, Column]
) -> DataFrame:
    groups = values.groupBy(*keys).agg(
        F.count("*").alias("_n"),
        F.sort_array(F.collect_list("_value")).alias("_sorted"),
    )
    return groups.select(
        *keys,
        *_quantile_columns(positions, lambda rank: F.get("_sorted", rank.cast("int"))),
    )


def _quantiles_by_histogram(
    values: DataFrame,
    keys: Sequence[str],
    coarse_cells: DataFrame,
    positions: Mapping[str, Column],
    is_member: Column | str = "true",
) -> DataFrame:
    """Where ``values`` lacks one of the keys, ``is_member`` says which of the groups a value belongs to.

    A cell holds ``_size`` of its group's ``_n`` values, from ``_low`` to ``_high`` and from rank ``_start`` on.
    """
    limit = max_group_rows(values.sparkSession)
    cells = coarse_cells.withColumns(
        {"_n": F.sum("_size").over(Window.partitionBy(*keys)), "_start": F.lit(0)}
    )
    settled = []
    while True:
        cells = materialize(_select_target_buckets(cells, keys, positions))
        settled.append(cells.filter("_low = _high"))
        unsettled = cells.filter("_low < _high")
        largest = unsettled.agg(F.max("_size")).collect()[0][0]
        if largest is None:
            break
        inside = _filter_values_in_buckets(values, unsettled, keys).filter(is_member)
        if largest <= limit:
            single_values = _build_histogram(
                inside, [*keys, "_n", "_start"], F.col("_value")
            )
            settled.append(_select_target_buckets(single_values, keys, positions))
            break
        # Further passes read only this small share of the values.
        inside = materialize(inside)
        values = inside.select(*keys, "_value")
        is_member = "true"
        # The lowest value gets a cell to itself, so every pass divides, even where that value is infinite.
        subcell = F.expr(
            f"if(_value = _low, -1, rint((_value - _low) / (_high - _low) * {NUM_SUB_BUCKETS}))"
        )
        cells = _build_histogram(inside, [*keys, "_n", "_start"], subcell)

    found = _quantile_columns(
        positions, lambda rank: F.max(F.when(F.col("_start") <= rank, F.col("_low")))
    )
    return (
        reduce(DataFrame.unionByName, settled)
        .groupBy(*keys, "_n")
        .agg(*found)
        .drop("_n")
    )


def _coarse_bucket() -> Column:
    """The value rounded to ``COARSE_BITS`` bits by Veltkamp's splitting, which keeps the order of values."""
    value = F.expr("least(greatest(_value, -1e290), 1e290)")
    enlarged = value * float(2 ** (53 - COARSE_BITS) + 1)
    return enlarged - (enlarged - value)


def _build_histogram(values: DataFrame, keys: Sequence[str], cell: Column) -> DataFrame:
    return values.groupBy(*keys, cell.alias("_cell")).agg(
        F.count("*").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )


def _select_target_buckets(
    cells: DataFrame, keys: Sequence[str], positions: Mapping[str, Column]
) -> DataFrame:
    """Move ``_start`` on from that of the enclosing cell to each cell's own, and keep those with a wanted rank."""
    so_far = (
        Window.partitionBy(*keys, "_start")
        .orderBy("_low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start, size = F.col("_start"), F.col("_size")
    is_wanted = [
        (start <= F.ceil(position)) & (F.floor(position) < start + size)
        for position in positions.values()
    ]
    placed = cells.withColumn("_start", start + F.sum(size).over(so_far) - size)
    return placed.filter(reduce(lambda a, b: a | b, is_wanted)).drop("_cell")


def _filter_values_in_buckets(
    values: DataFrame, cells: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The values that lie in one of their group's few cells, each with the columns of that cell."""
    shared = [name for name in keys if name in values.columns]
    cell = F.struct(*[name for name in cells.columns if name not in shared])
    per_group = cells.groupBy(*shared).agg(F.collect_list(cell).alias("_cells"))
    candidates = lookup_join(values, per_group, shared, "inner").select(
        *values.columns, F.inline("_cells")
    )
    return candidates.filter("_value >= _low AND _value <= _high")
