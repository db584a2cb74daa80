"""Forecast evaluation with naive baselines and rolling-origin backtests."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.functions.errors import mae, mape
from quadra.models.elastic_net import LinearFit, ElasticNetPenalty, gram_matrices
from quadra.models.scaling import QUARTILES, Scaler
from quadra.operators.evaluation import compare_predictions
from quadra.operators.features import unpivot_features
from quadra.operators.quantiles import cumulative_quantiles
from quadra.operators.skew import lookup_join
from quadra.operators.split import TemporalSplit, log_target
from quadra.runtime import materialize
from quadra.schema import TARGET_COL
from quadra.sources.tables import create_small_dataframe


def evaluate_naive_baselines(split: TemporalSplit) -> DataFrame:
    """Compute the test errors of four naive baselines that a trained model should outperform."""
    split.require_both_sides()
    per_series = split.train.groupBy("id").agg(
        F.avg(log_target()).alias("level"), F.count("*").alias("n")
    )
    series_means = materialize(per_series)
    pooled_mean = F.lit(
        series_means.agg(F.sum(F.col("level") * F.col("n")) / F.sum("n")).first()[0]
    )
    lag1 = F.col(f"{TARGET_COL}_L1")
    lag2 = F.col(f"{TARGET_COL}_L2")
    forecasts = {
        "last_value": lag1,
        "two_lag_mean": (lag1 + lag2) / 2,
        "pooled_log_mean": F.expm1(pooled_mean),
        "series_log_mean": F.expm1(F.coalesce("level", pooled_mean)),
    }
    return compare_predictions(
        lookup_join(split.test, series_means.drop("n"), ["id"]), TARGET_COL, forecasts
    )


def rolling_origin_backtest(
    split: TemporalSplit,
    train_pcts: Sequence[int] = (50, 60, 70, 80, 90),
    penalty: ElasticNetPenalty = ElasticNetPenalty(),
) -> DataFrame:
    """Refit the scaler and elastic net at each cutoff and evaluate on the rows up to the next cutoff.

    ``MAPE_last_pct`` is the error of the last-value baseline. Each scan is shared by all folds.
    """
    train_pcts = sorted(train_pcts)
    folds = [split.at(pct / 100) for pct in train_pcts]
    # A row's period is the number of cutoffs before it. Fold k trains on periods 0..k and is tested on period k + 1.
    period = sum((F.col("date") > fold.cutoff).cast("int") for fold in folds)

    predicted = F.lit(None).cast("double")
    for index, fold_prediction in _fit_folds(folds, period, penalty).items():
        predicted = F.when(F.col("fold") == index, fold_prediction).otherwise(predicted)
    actual = F.col(TARGET_COL)
    y_pred = F.col("y_pred")
    fold_metrics = (
        folds[0]
        .test.withColumn("fold", period - 1)
        .withColumn("y_pred", predicted)
        .groupBy("fold")
        .agg(
            mape(actual, y_pred),
            mae(actual, y_pred),
            mape(actual, F.col(f"{TARGET_COL}_L1")),
        )
    )
    errors = {
        row.fold: row[1:] for row in fold_metrics.collect() if folds[row.fold].n_train
    }

    n_after_cutoff = [fold.n_test for fold in folds] + [0]
    rows = [
        (
            pct,
            fold.cutoff_day,
            fold.n_train,
            n_after_cutoff[k] - n_after_cutoff[k + 1],
            *errors.get(k, (None, None, None)),
        )
        for k, (pct, fold) in enumerate(zip(train_pcts, folds))
    ]
    fold_schema = "train_pct int, cutoff date, n_train bigint, n_test bigint"
    return create_small_dataframe(
        split.rows.sparkSession,
        rows,
        f"{fold_schema}, MAPE_pct double, MAE double, MAPE_last_pct double",
    )


def _fit_folds(
    folds: list[TemporalSplit], period: Column, penalty: ElasticNetPenalty
) -> dict[int, Column]:
    """Fit every fold that has training rows and return its predicted price column, keyed by fold index."""
    last_fold = folds[-1]
    if not last_fold.n_train:
        return {}
    feature_values = unpivot_features(
        last_fold.train.withColumn("_fold", period), last_fold.features, ["_fold"]
    )
    quartiles = defaultdict(list)
    for row in cumulative_quantiles(
        feature_values, ["position"], "value", QUARTILES, "_fold", len(folds)
    ).collect():
        quartiles[row["_fold"]].append(row)
    scalers = {
        index: Scaler.from_quartiles(last_fold.features, rows)
        for index, rows in quartiles.items()
    }

    base_scaler = scalers[len(folds) - 1]
    grams = gram_matrices(
        base_scaler.scale(last_fold.train), last_fold.features, log_target(), period
    )
    predictions = {}
    for index, scaler in scalers.items():
        gram = sum(
            matrix for period_index, matrix in grams.items() if period_index <= index
        )
        predictions[index] = LinearFit.from_gram(
            _rescale_gram(gram, base_scaler, scaler), penalty
        ).price(scaler)
    return predictions


def _rescale_gram(gram: np.ndarray, source: Scaler, target: Scaler) -> np.ndarray:
    """Convert a Gram matrix from the ``source`` scaler to ``target`` with an affine transform of the features."""
    transform = np.diag([1.0, *np.divide(source.ranges, target.ranges), 1.0])
    transform[1:-1, 0] = np.subtract(source.medians, target.medians) / target.ranges
    return transform @ gram @ transform.T
