"""Monthly time series analysis: growth, spikes, gaps and coverage.

Rows are first aggregated to one per series and month, so window size is bounded by the number of months,
regardless of series size. Coverage needs no such window because it derives gaps from the lag columns.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quadra.functions.dates import to_month_index
from quadra.functions.names import column
from quadra.functions.numbers import finite, is_finite
from quadra.operators.features import (
    LAGGED_MEASURES,
    DEFAULT_LAG_SPEC,
    with_temporal_features,
)
from quadra.operators.listings import coerce_numeric
from quadra.operators.split import IS_VALID_TARGET, split_materialized_rows
from quadra.operators.timeline import DEFAULT_TRAIN_FRACTION
from quadra.runtime import materialize, session_settings
from quadra.schema import TARGET_COL, existing_columns


def filter_valid_prices(panel: DataFrame) -> DataFrame:
    """Return ``id``, ``date`` and price for rows with a finite, positive price."""
    price = F.col(TARGET_COL)
    return panel.filter((price > 0) & is_finite(price)).select("id", "date", TARGET_COL)


def get_latest_per_month(panel: DataFrame) -> DataFrame:
    """Return the latest price and ``date`` for each ``id`` and ``month`` index."""
    return panel.groupBy("id", to_month_index("date").alias("month")).agg(
        F.max_by(TARGET_COL, "date").alias(TARGET_COL), F.max("date").alias("date")
    )


def price_growth(panel: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth (null if the base month is missing) and a base-100 index."""
    price = F.col(TARGET_COL)

    def pct_change(months: int) -> Column:
        return 100 * (
            price
            / F.max(price).over(_series_month_window().rangeBetween(-months, -months))
            - 1
        )

    return get_latest_per_month(filter_valid_prices(panel)).select(
        "id",
        "date",
        TARGET_COL,
        pct_change(1).alias("mom_pct"),
        pct_change(12).alias("yoy_pct"),
        (100 * (price / F.first(price).over(_series_month_window()))).alias(
            "price_index"
        ),
    )


def market_price_index(panel: DataFrame) -> DataFrame:
    """Compute a chained, base-100 market price index and the unweighted mean price across series.

    Each month's change is the geometric mean over the series priced in both that month and the previous
    one. An expensive neighbourhood entering or leaving the panel therefore affects ``mean_m2`` but not the
    index. The index is unchanged in months with no matched series.
    """
    log_change = F.log(TARGET_COL) - F.log(
        F.max(TARGET_COL).over(_series_month_window().rangeBetween(-1, -1))
    )
    monthly_df = (
        get_latest_per_month(filter_valid_prices(panel))
        .withColumn("change", log_change)
        .groupBy(F.trunc("date", "month").alias("date"))
        .agg(
            F.count("*").alias("n_series"),
            F.count("change").alias("n_matched"),
            F.avg(TARGET_COL).alias("mean_m2"),
            F.avg("change").alias("change"),
        )
    )
    # The unpartitioned window is safe because only one row per calendar month remains.
    log_index = F.sum(F.coalesce("change", F.lit(0.0))).over(Window.orderBy("date"))
    index_df = monthly_df.withColumns(
        {"change_pct": 100 * F.expm1("change"), "price_index": 100 * F.exp(log_index)}
    )
    return index_df.drop("change")


def detect_price_spikes(panel: DataFrame, factor: float = 1.5) -> DataFrame:
    """Return prices that are above, or below, both the previous and next price by a ratio greater than ``factor``.

    Level shifts are not flagged. ``ratio`` is the price divided by the geometric mean of the two adjacent prices.
    """
    price = F.col(TARGET_COL)
    previous_price = F.col("previous_m2")
    next_price = F.col("next_m2")
    is_peak = (price > factor * previous_price) & (price > factor * next_price)
    is_dip = (previous_price > factor * price) & (next_price > factor * price)
    return (
        get_latest_per_month(filter_valid_prices(panel))
        .withColumns(
            {
                "previous_m2": F.lag(price).over(_series_month_window()),
                "next_m2": F.lead(price).over(_series_month_window()),
            }
        )
        .filter(is_peak | is_dip)
        .select(
            "id",
            "date",
            price,
            previous_price,
            next_price,
            (price / F.sqrt(previous_price) / F.sqrt(next_price)).alias("ratio"),
        )
    )


def build_calendar_features(panel: DataFrame) -> DataFrame:
    """Resample each series to one row per month in its date range and add monthly price lags, without forward-filling."""
    is_observed = F.col("step") == 0
    monthly_df = (
        get_latest_per_month(panel.withColumn(TARGET_COL, finite(F.col(TARGET_COL))))
        .withColumn("gap", _count_missing_months())
        .withColumn("step", F.explode(F.sequence(F.lit(0), "gap")))
        .select(
            "id",
            F.add_months(F.trunc("date", "month"), "step").alias("date"),
            is_observed.alias("observed"),
            F.when(is_observed, F.col(TARGET_COL)).alias(TARGET_COL),
        )
    )
    lag_cols = DEFAULT_LAG_SPEC.earlier_rows(
        Window.partitionBy("id").orderBy("date"), [TARGET_COL]
    )
    return DEFAULT_LAG_SPEC.derive(monthly_df.withColumns(lag_cols), [TARGET_COL])


def series_coverage(
    panel: DataFrame, fraction: float = DEFAULT_TRAIN_FRACTION
) -> DataFrame:
    """Summarise each series' date range, gaps and row counts on each side of the train/test split."""
    # The flags compress so well that AQE would coalesce them into too few partitions, making the sorts too large.
    with session_settings(
        panel.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        features_df = with_temporal_features(
            _build_coverage_flags(panel), measures=[TARGET_COL, "month"]
        )
        is_complete = F.col("is_filled") & _all_not_null(
            DEFAULT_LAG_SPEC.names([TARGET_COL])
        )
        gap = _count_missing_months("month_L1", following="month").cast("bigint")
        coverage_df = materialize(
            features_df.select(
                "id",
                "date",
                TARGET_COL,
                is_complete.alias("is_complete"),
                gap.alias("gap"),
            )
        )
    split = split_materialized_rows(coverage_df.filter("is_complete"), [], fraction)

    split_labels = ("train", "test", "rejected", "incomplete")
    return (
        coverage_df.withColumn(
            "side", F.when(F.col("is_complete"), split.side).otherwise("incomplete")
        )
        .groupBy("id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("n_rows"),
            F.sum("gap").alias("n_missing_months"),
            F.max("gap").alias("longest_gap"),
            *[
                F.count_if(F.col("side") == label).alias(f"n_{label}")
                for label in split_labels
            ],
        )
    )


def _build_coverage_flags(panel: DataFrame) -> DataFrame:
    """Reduce each row to the flags that determine its split assignment, since measures are expensive to shuffle.

    ``is_filled`` is true if the row has no nulls outside its lag features. The price is encoded as 0 if it is a valid
    target, -1 if not, and null if any measure is null, so its lags are null exactly where some measure's lags are.
    """
    measures = existing_columns(LAGGED_MEASURES, panel.columns)
    base_cols = [
        name for name in panel.columns if name not in DEFAULT_LAG_SPEC.names(measures)
    ]
    return coerce_numeric(panel, measures).select(
        "id",
        "date",
        to_month_index("date").alias("month"),
        F.when(
            _all_not_null(measures),
            F.when(F.expr(IS_VALID_TARGET), 0.0).otherwise(-1.0),
        ).alias(TARGET_COL),
        _all_not_null(base_cols).alias("is_filled"),
    )


def _all_not_null(col_names: Iterable[str]) -> Column:
    return reduce(and_, [column(name).isNotNull() for name in col_names])


def _series_month_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy("month")


def _count_missing_months(
    month_col: str = "month", following: str | None = None
) -> Column:
    """Count the months missing between ``month_col`` and ``following``, which defaults to the next row's month."""
    next_month = (
        F.col(following)
        if following
        else F.lead(month_col).over(_series_month_window())
    )
    return F.greatest(next_month - F.col(month_col) - 1, F.lit(0))
