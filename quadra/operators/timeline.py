"""Split a DataFrame into past and future at an exact quantile of a date or timestamp column.

Rows are first counted per calendar day, which is enough to find any quantile of a date column. For timestamps,
the one or two days containing the target ranks are repeatedly subdivided into finer buckets, so only a few
thousand counts are collected to the driver.
"""

import math
from bisect import bisect_right
from dataclasses import dataclass
from datetime import datetime, timedelta
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from quadra.functions.names import column, quoted
from quadra.schema import InputError, require_columns

DEFAULT_TRAIN_FRACTION = 0.8
EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 10**6
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
NUM_SUB_BUCKETS = 8192

# SQL templates per supported type: (column to epoch microseconds, ISO timestamp to a literal of that type).
TIME_TYPES = {
    DateType(): (f"unix_date({{}}) * {MICROS_PER_DAY}", "date(TIMESTAMP_NTZ '{}')"),
    TimestampType(): ("unix_micros({})", "TIMESTAMP_LTZ '{}Z'"),
    TimestampNTZType(): (
        f"bigint(CAST({{}} - TIMESTAMP_NTZ '{EPOCH}' AS decimal(18, 6)) * {MICROS_PER_SECOND})",
        "TIMESTAMP_NTZ '{}'",
    ),
}


class TimeBucket(NamedTuple):
    """Total and marked row counts for an inclusive range of epoch microseconds."""

    low: int
    high: int
    n_rows: int
    n_marked: int


@dataclass(frozen=True, eq=False)
class Timeline:
    """Histogram of a DataFrame's ``time`` column, with a separate count of rows matching the SQL predicate ``mark``."""

    rows: DataFrame
    time: str
    mark: str = "true"

    def __post_init__(self):
        require_columns(self.rows.columns, [self.time], "the table to split")
        if self.rows.schema[self.time].dataType not in TIME_TYPES:
            raise InputError(
                f"The column {self.time!r} holds neither dates nor timestamps"
            )

    @cached_property
    def days(self) -> list[TimeBucket]:
        """One bucket per non-empty calendar day."""
        return self._count(column(self.time).isNotNull(), MICROS_PER_DAY)

    def refine(self, bucket: TimeBucket) -> list[TimeBucket]:
        """Subdivide a bucket into finer buckets."""
        in_bucket = column(self.time).between(
            self.moment(bucket.low), self.moment(bucket.high)
        )
        return self._count(in_bucket, (bucket.high - bucket.low) // NUM_SUB_BUCKETS + 1)

    def moment(self, micros: int | None) -> Column:
        """Convert epoch microseconds to a literal of the time column's type, rounding down."""
        data_type = self.rows.schema[self.time].dataType
        if micros is None:
            return F.lit(None).cast(data_type)
        return F.expr(
            TIME_TYPES[data_type][1].format(
                (EPOCH + timedelta(microseconds=micros)).isoformat()
            )
        )

    def _count(self, condition: Column, bucket_width: int) -> list[TimeBucket]:
        micros_expr = TIME_TYPES[self.rows.schema[self.time].dataType][0].format(
            quoted(self.time)
        )
        micros_df = self.rows.filter(condition).selectExpr(
            f"{micros_expr} AS micros", f"{self.mark} AS marked"
        )
        grouped = micros_df.groupBy(F.expr(f"micros - pmod(micros, {bucket_width})"))
        counts_df = grouped.agg(
            F.min("micros"), F.max("micros"), F.count("*"), F.count_if("marked")
        )
        return sorted(TimeBucket(*row[1:]) for row in counts_df.collect())


@dataclass(frozen=True, eq=False)
class TimeSplit:
    """A split at the interpolated ``fraction`` quantile of the time column. Ties fall on the same side."""

    timeline: Timeline
    fraction: float

    def __post_init__(self):
        validate_fraction(self.fraction)

    @property
    def rows(self) -> DataFrame:
        return self.timeline.rows

    @property
    def cutoff(self) -> Column:
        """The inclusive upper bound of the past, in the time column's type. Null if there are no non-null times."""
        return self.timeline.moment(self._boundary[0])

    @property
    def cutoff_day(self) -> int | None:
        """The cutoff in days since the Unix epoch."""
        micros = self._boundary[0]
        return None if micros is None else micros // MICROS_PER_DAY

    @property
    def cutoff_second(self) -> Column:
        """The cutoff rounded half up to the nearest second, for display."""
        micros = self._boundary[0]
        if micros is not None:
            micros = (
                (micros + MICROS_PER_SECOND // 2)
                // MICROS_PER_SECOND
                * MICROS_PER_SECOND
            )
        return self.timeline.moment(micros)

    @property
    def is_future(self) -> Column:
        """Whether a row is after the cutoff. Null for null times, so those rows are excluded from both sides."""
        return column(self.timeline.time) > self.cutoff

    @property
    def past(self) -> DataFrame:
        return self.rows.filter(~self.is_future)

    @property
    def future(self) -> DataFrame:
        return self.rows.filter(self.is_future)

    def cells(self, future: bool) -> list[TimeBucket]:
        """Return the buckets on one side of the cutoff, without an additional scan."""
        cutoff_micros, buckets = self._boundary
        return [bucket for bucket in buckets if (bucket.low > cutoff_micros) == future]

    @cached_property
    def _boundary(self) -> tuple[int | None, list[TimeBucket]]:
        """The quantile in whole epoch microseconds, and the buckets, refined so that none spans it."""
        buckets = list(self.timeline.days)
        while buckets:
            cumulative_counts = list(accumulate(bucket.n_rows for bucket in buckets))
            # Use exact fractions: in floating point 0.7 * 90 is just under 63, which would move the cutoff back a day.
            position = Fraction(str(self.fraction)) * (cumulative_counts[-1] - 1)
            indices = [
                bisect_right(cumulative_counts, rank)
                for rank in (math.floor(position), math.ceil(position))
            ]
            refine_index = next(
                (
                    index
                    for index in indices
                    if buckets[index].low < buckets[index].high
                ),
                None,
            )
            if refine_index is None:
                lower, upper = (buckets[index].low for index in indices)
                return lower + math.floor((upper - lower) * (position % 1)), buckets
            buckets[refine_index : refine_index + 1] = self.timeline.refine(
                buckets[refine_index]
            )
        return None, []


def split_by_time(
    df: DataFrame, time_col: str, fraction: float = DEFAULT_TRAIN_FRACTION
) -> TimeSplit:
    """Split ``df`` at a quantile of ``time_col``. The input is scanned repeatedly, so it should be cheap to reread."""
    return TimeSplit(Timeline(df, time_col), fraction)


def validate_fraction(fraction: float) -> None:
    """Raise ``InputError`` unless ``fraction`` is between 0 and 1, inclusive."""
    if not 0 <= fraction <= 1:
        raise InputError(
            f"The training fraction must lie between 0 and 1, not {fraction}"
        )
