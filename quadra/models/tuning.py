"""Hyperparameter tuning, validated on the last part of the training period. Test rows are never used."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadra.functions.errors import mae, mape
from quadra.models.boosted_trees import (
    LOG_PRICE_COL,
    BinnedRows,
    Boosting,
    binned_rows,
    build_mllib_rows,
    fit_with_early_stopping,
    build_labelled_rows,
)
from quadra.models.elastic_net import LinearFit, ElasticNetPenalty, gram_matrix
from quadra.models.scaling import fit_scaler
from quadra.operators.split import TemporalSplit, log_target
from quadra.runtime import run_concurrently
from quadra.schema import TARGET_COL, InputError
from quadra.sources.tables import create_small_dataframe


def tune_elastic_net(
    split: TemporalSplit,
    alphas: Sequence[float] = (0.001, 0.01, 0.1),
    l1_ratios: Sequence[float] = (0.2, 0.5, 0.8),
) -> DataFrame:
    """Grid search over alpha and L1 ratio and return the validation errors of each combination.

    All candidates share one scan for fitting and one for scoring.
    ``is_best`` marks the lowest MAPE. Ties go to the larger alpha, then to the larger L1 ratio.
    """
    validation_split = _validation_split(split)
    scaler = fit_scaler(validation_split)
    gram = gram_matrix(
        scaler.scale(validation_split.train), validation_split.features, log_target()
    )
    penalties = [
        ElasticNetPenalty(*params)
        for params in product(
            sorted(alphas, reverse=True), sorted(l1_ratios, reverse=True)
        )
    ]
    models = [LinearFit.from_gram(gram, penalty) for penalty in penalties]

    predictions = F.posexplode(
        F.array(*[model.price(scaler) for model in models])
    ).alias("index", "y_pred")
    actual = F.col(TARGET_COL)
    predicted = F.col("y_pred")
    scored_df = validation_split.test.select(TARGET_COL, predictions)
    errors_df = scored_df.groupBy("index").agg(
        mape(actual, predicted), mae(actual, predicted)
    )
    trials = [
        (
            penalty.alpha,
            penalty.l1_ratio,
            validation_split.n_train,
            validation_split.n_test,
            model.objective,
            *row[1:],
        )
        for penalty, model, row in zip(penalties, models, sorted(errors_df.collect()))
    ]
    return _build_tuning_results(
        split,
        trials,
        "alpha double, l1_ratio double, n_fit bigint, n_valid bigint, objective double",
    )


def tune_boosted_trees(
    split: TemporalSplit,
    learning_rates: Sequence[float] = (0.08, 0.3),
    max_depths: Sequence[int] = (3, 5),
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Grid search over learning rate and depth and return the validation errors of each combination.

    ``n_trees`` is set by early stopping, at the boosting round with the lowest validation loss.
    ``is_best`` marks the lowest MAPE. Ties go to the smaller depth, then to the smaller learning rate.
    """
    validation_split = _validation_split(split)
    flagged_df = validation_split.rows.withColumn(
        "is_held_out", validation_split.is_future
    )
    scaler = fit_scaler(validation_split)
    mllib_df = build_mllib_rows(
        flagged_df, split.n_train, scaler, settings.seed, ["is_held_out", TARGET_COL]
    )

    def run_trial(binned: BinnedRows, max_depth: int, learning_rate: float) -> tuple:
        model = fit_with_early_stopping(
            binned, replace(settings, learning_rate=learning_rate, max_depth=max_depth)
        )
        actual = F.col(TARGET_COL)
        predicted = F.expm1(LOG_PRICE_COL)
        errors_df = model.transform(mllib_df.filter("is_held_out")).agg(
            mape(actual, predicted), mae(actual, predicted)
        )
        return (
            learning_rate,
            max_depth,
            model.getNumTrees,
            validation_split.n_train,
            validation_split.n_test,
            *errors_df.first(),
        )

    param_grid = product(sorted(max_depths), sorted(learning_rates))
    with binned_rows(
        build_labelled_rows(flagged_df, scaler, settings.seed, ["is_held_out"]),
        settings.max_bins,
    ) as binned:
        trials = run_concurrently(
            mllib_df.sparkSession,
            [partial(run_trial, binned, *params) for params in param_grid],
        )
    return _build_tuning_results(
        split,
        trials,
        "learning_rate double, max_depth int, n_trees int, n_fit bigint, n_valid bigint",
    )


def _validation_split(split: TemporalSplit) -> TemporalSplit:
    inner_split = split.inner()
    inner_split.require_train_rows()
    if not inner_split.n_test:
        raise InputError("No rows to validate on: the train rows span too few dates")
    return inner_split


def _build_tuning_results(
    split: TemporalSplit, trials: list[tuple], schema_prefix: str
) -> DataFrame:
    """Build a DataFrame from trial tuples ending in MAPE and MAE, flagging the first with the lowest MAPE."""
    best_trial = min(trials, key=lambda trial: trial[-2])
    schema = f"{schema_prefix}, MAPE_pct double, MAE double, is_best boolean"
    return create_small_dataframe(
        split.rows.sparkSession,
        [(*trial, trial is best_trial) for trial in trials],
        schema,
    )
