"""Properties of the solver and of the fitted models."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quadra.models import solver
from quadra.models.backtest import rolling_origin_backtest
from quadra.models.boosted_trees import Boosting, build_mllib_rows, fit_boosted_trees
from quadra.models.diagnostics import leakage_audit
from quadra.models.per_series import fit_per_series
from quadra.models.scaling import fit_scaler
from quadra.models.tuning import tune_boosted_trees, tune_elastic_net
from quadra.operators.split import temporal_split
from quadra.queries.inputs import load_price_split
from quadra.schema import InputError
from tests import support
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def split(spark, awkward_dir):
    return load_price_split(spark, awkward_dir)


@pytest.fixture(scope="module")
def smooth(spark):
    """Synthetic prices that vary smoothly with four features, so each additional tree only slightly reduces loss."""
    features = {name: F.rand(seed) for seed, name in enumerate("abcd")}
    df = spark.range(2000, numPartitions=1).withColumns(
        {"date": F.expr("date'2020-01-01' + int(id)"), **features}
    )
    price = F.expr("exp(8 + (a + b + c + d + rand(9)) / 40)")
    return temporal_split(df.withColumn("preco_m2", price), list(features))


@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(
    seed=st.integers(0, 10**6),
    n=st.sampled_from([1, 3, 8, 200]),
    alpha=st.sampled_from([1e-5, 1e-3, 0.01, 1.0]),
    l1_ratio=st.sampled_from([0.0, 0.2, 0.8, 1.0]),
)
def test_solver_meets_the_optimality_conditions(seed, n, alpha, l1_ratio):
    rng = np.random.default_rng(seed)
    base_features = rng.normal(size=(n, 4)) * [1, 1, 30, 0.01]
    x = np.column_stack(
        [
            base_features,
            base_features[:, :3].mean(axis=1),
            base_features[:, 0],
            np.full(n, 0.3),
        ]
    )
    z = 9 + base_features @ rng.normal(size=4) / 10 + rng.normal(size=n) / 10
    terms = np.column_stack([np.ones(n), x, z])
    l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio)

    (intercept,), (weights,), (objective,) = solver.solve(
        (terms.T @ terms)[None], l1, l2
    )
    residuals = z - intercept - x @ weights
    negative_gradient = x.T @ residuals / n - l2 * weights
    assert abs(residuals.mean()) < 1e-8
    assert (np.abs(negative_gradient) <= l1 + 1e-8).all()
    np.testing.assert_allclose(
        negative_gradient[weights != 0], l1 * np.sign(weights[weights != 0]), atol=1e-8
    )
    penalty = l1 * np.abs(weights).sum() + l2 * weights @ weights / 2
    assert objective == pytest.approx(residuals @ residuals / n / 2 + penalty, abs=1e-8)


@pytest.mark.parametrize(
    "losses, best",
    [
        ([], 1),
        ([5, 4, 3], 3),
        ([5, 6, 4], 3),
        ([5, 6, 7, 1], 1),
        ([5, 4, 4 - 1e-8, 4, 3], 2),
    ],
)
def test_early_stopping_tolerates_brief_loss_increase_but_stops_on_plateau(
    losses, best
):
    assert Boosting(patience=2).best_round(losses) == best


def test_tuning_selects_round_with_lowest_validation_loss(smooth):
    config = Boosting(
        max_trees=25, learning_rate=1.5, max_depth=3, min_leaf_rows=2, patience=3
    )
    trial = tune_boosted_trees(
        smooth, [config.learning_rate], [config.max_depth], config
    ).first()
    validation_split = smooth.inner()
    df = build_mllib_rows(
        validation_split.rows,
        smooth.n_train,
        fit_scaler(validation_split),
        config.seed,
        ["date"],
    )
    model = config.estimator(trial.n_trees + config.patience).fit(
        df.filter(~validation_split.is_future)
    )
    validation_losses = model.evaluateEachIteration(
        df.filter(validation_split.is_future), "squared"
    )
    assert 1 < trial.n_trees == np.argmin(validation_losses) + 1 < config.max_trees


def test_boosted_trees_respect_hyperparameters(split):
    model = fit_boosted_trees(
        split, fit_scaler(split), Boosting(max_trees=3, max_depth=2, tolerance=0.0)
    )
    assert model.treeWeights == [1, 0.04, 0.04]
    assert max(tree.depth for tree in model.trees) == 2


def test_per_series_fit_is_independent_of_partitioning_and_batch_size(spark, split):
    def fit_coefficients(df):
        fits = fit_per_series(df, split.features)
        return fits.select(
            "id", "n_train", F.posexplode_outer("coefficients")
        ).collect()

    scaled = (
        fit_scaler(split)
        .scale(split.train)
        .withColumn("id", F.col("id").cast("string"))
    )
    expected = fit_coefficients(scaled)
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        assert_same_rows(fit_coefficients(scaled.repartition(5)), expected, 1e-7)


def test_approximate_scaler_is_close_to_exact_scaler(split):
    exact = fit_scaler(split)
    approx = fit_scaler(split, exact=False)
    np.testing.assert_allclose(
        [approx.medians, approx.ranges], [exact.medians, exact.ranges], rtol=0.05
    )


def test_single_date_yields_empty_validation_and_test_sets(split):
    single_date_split = temporal_split(
        split.rows.filter("date = '2022-01-01'"), split.features
    )
    with pytest.raises(InputError, match="No rows to validate on"):
        tune_elastic_net(single_date_split)
    assert {
        row[3:] for row in rolling_origin_backtest(single_date_split).collect()
    } == {(0, None, None, None)}


def test_reports_preserve_shape_on_empty_input(split):
    empty_split = temporal_split(split.rows.limit(0), split.features)
    assert [row[1:] for row in rolling_origin_backtest(empty_split).collect()] == [
        (None, 0, 0, None, None, None)
    ] * 5
    assert [row[1:] for row in leakage_audit(empty_split).collect()] == [
        (0, None, None, 0)
    ] * 20
