"""Multi-step price forecasts from a single autoregressive model pooled over all series."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadra.functions.errors import mae, mape
from quadra.models.elastic_net import LinearFit, ElasticNetPenalty, gram_matrices
from quadra.operators.features import LagSpec, with_temporal_features
from quadra.operators.series import get_latest_per_month, filter_valid_prices
from quadra.operators.split import log_target, split_materialized_rows
from quadra.operators.timeline import DEFAULT_TRAIN_FRACTION
from quadra.runtime import materialize
from quadra.schema import TARGET_COL, InputError

DEFAULT_HORIZON = 12


def recursive_forecast(
    panel: DataFrame,
    months: int = DEFAULT_HORIZON,
    penalty: ElasticNetPenalty = ElasticNetPenalty(),
) -> DataFrame:
    """Forecast every series with at least two positive prices, feeding each prediction back in as a lag.

    An elastic net predicts z = ln(1 + price) from its first two lags.
    """
    return _compute_forecasts(panel, months, penalty).drop("last_price")


def forecast_backtest(
    panel: DataFrame,
    months: int = DEFAULT_HORIZON,
    fraction: float = DEFAULT_TRAIN_FRACTION,
    penalty: ElasticNetPenalty = ElasticNetPenalty(),
) -> DataFrame:
    """Backtest the forecast from a cutoff at the panel's ``fraction`` date quantile and return errors per horizon.

    ``MAPE_last_pct`` is the error of the last-value baseline. Where it is lower, the model underperforms that baseline.
    """
    split = split_materialized_rows(filter_valid_prices(panel), [], fraction)
    split.require_both_sides()
    actuals_df = get_latest_per_month(split.test).withColumn(
        "date", F.trunc("date", "month")
    )
    actual = F.col(TARGET_COL)
    predicted = F.col("y_pred")
    return (
        _compute_forecasts(split.train, months, penalty)
        .join(actuals_df, ["id", "date"])
        .groupBy("horizon")
        .agg(
            F.count("*").alias("n_test"),
            mape(actual, predicted).alias("MAPE_pct"),
            mae(actual, predicted).alias("MAE"),
            mape(actual, F.col("last_price")).alias("MAPE_last_pct"),
        )
    )


def _compute_forecasts(
    panel: DataFrame, months: int, penalty: ElasticNetPenalty
) -> DataFrame:
    if months < 1:
        raise InputError(f"A forecast needs one month or more, not {months}")
    log_prices = filter_valid_prices(panel).select(
        "id", "date", log_target().alias("z")
    )
    lagged = materialize(with_temporal_features(log_prices, LagSpec(window=0), ["z"]))
    grams = gram_matrices(lagged.dropna(), ["z_L1", "z_L2"], F.col("z"), F.lit(0))
    if not grams:
        raise InputError(
            "No rows to fit a forecast on: no series has three positive prices"
        )

    latest = lagged.groupBy("id").agg(
        F.max_by("z", "date").alias("z"),
        F.max_by("z_L1", "date").alias("z_L1"),
        F.max("date").alias("date"),
    )
    forecast_exprs = [
        intercept + last_coef * F.col("z") + previous_coef * F.col("z_L1")
        for intercept, last_coef, previous_coef in _unroll_recurrence(
            LinearFit.from_gram(grams[0], penalty), months
        )
    ]
    horizon = F.col("pos") + 1
    return (
        latest.filter(F.col("z_L1").isNotNull())
        .select("id", "date", "z", F.posexplode(F.array(*forecast_exprs)))
        .select(
            "id",
            horizon.alias("horizon"),
            F.add_months(F.trunc("date", "month"), horizon).alias("date"),
            F.expm1("col").alias("y_pred"),
            F.expm1("z").alias("last_price"),
        )
    )


def _unroll_recurrence(fit: LinearFit, steps: int) -> list[list[float]]:
    """Return each step's coefficients on ``(1, last z, previous z)``, which are fixed because the model is linear."""
    constant, last, previous = np.eye(3)
    coefficients = []
    for _ in range(steps):
        last, previous = (
            fit.intercept * constant
            + fit.weights[0] * last
            + fit.weights[1] * previous,
            last,
        )
        coefficients.append(last.tolist())
    return coefficients
