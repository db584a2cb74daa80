"""Test that histogram-based boosting matches MLlib regardless of partitioning and avoids redundant work."""

import pickle
import uuid
from collections.abc import Callable
from contextlib import closing

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadra.models import boosted_trees
from quadra.models.boosted_trees import (
    LOG_PRICE_COL,
    Boosting,
    binned_rows,
    build_mllib_rows,
    fit_boosted_trees,
    build_labelled_rows,
)
from quadra.models.scaling import fit_scaler
from quadra.operators.split import temporal_split
from quadra.runtime import MAX_GROUP_ROWS_KEY, new_mounted_run_dir
from quadra.schema import InputError
from tests.support import settings

DISTRIBUTED_SETTINGS = {MAX_GROUP_ROWS_KEY: 800}


@pytest.fixture(scope="module")
def split(spark):
    """Split synthetic prices driven by a uniform, a skewed and a discrete feature. A fourth feature is constant."""
    features = {
        "a": F.rand(1),
        "b": F.exp(F.randn(2)),
        "c": F.rint(F.rand(3) * 4),
        "d": F.lit(1.0),
    }
    df = spark.range(3000, numPartitions=1).withColumns(
        {"date": F.expr("date'2010-01-01' + int(id)"), **features}
    )
    price = F.expr("exp(8 + a * c / 4 + ln(b) / 5 + rand(9) / 10)")
    return temporal_split(df.withColumn("preco_m2", price), list(features))


@pytest.fixture(scope="module")
def scaler(split):
    return fit_scaler(split)


def predictions(model, split, scaler) -> np.ndarray:
    features_df = build_mllib_rows(split.rows, 1, scaler, Boosting.seed, ["id"])
    return np.array(
        sorted(model.transform(features_df).select("id", LOG_PRICE_COL).collect())
    )


def count_stages(spark, action: Callable[[], object]) -> int:
    """Count the Spark stages executed by the action, excluding skipped stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        bool(stage and stage.numCompletedTasks)
        for stage in map(tracker.getStageInfo, stage_ids)
    )


@pytest.mark.parametrize(
    "boosting",
    [
        Boosting(max_trees=6),
        Boosting(max_trees=2, max_depth=9, min_leaf_rows=10, max_bins=300),
    ],
)
def test_trees_match_mllib(split, scaler, boosting):
    train_df = build_mllib_rows(split.train, split.n_train, scaler, boosting.seed)
    min_draw = train_df.agg(F.min("draw")).first()[0]
    expected = boosting.estimator(boosting.max_trees).fit(
        train_df.filter((F.col("draw") - min_draw) % 10 != 1)
    )
    actual = fit_boosted_trees(split, scaler, boosting)
    np.testing.assert_allclose(
        predictions(actual, split, scaler),
        predictions(expected, split, scaler),
        rtol=1e-10,
    )
    np.testing.assert_allclose(
        actual.featureImportances.toArray(), expected.featureImportances.toArray()
    )


def test_distributed_training_preserves_predictions_and_unpersists_rdds(
    spark, split, scaler, monkeypatch
):
    boosting = Boosting(max_trees=7, max_depth=3)
    expected = predictions(fit_boosted_trees(split, scaler, boosting), split, scaler)
    limits = {
        "FIRST_ATTEMPT": 4,
        "TREES_PER_RENEWAL": 2,
        "NODES_PER_SCAN": 1,
        "MAX_TASKS_TO_DRIVER": 2,
    }
    for name, value in limits.items():
        monkeypatch.setattr(boosted_trees, name, value)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with settings(spark, DISTRIBUTED_SETTINGS):
        distributed_model = fit_boosted_trees(split, scaler, boosting)
    np.testing.assert_array_equal(
        predictions(distributed_model, split, scaler), expected
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_runs_one_stage_per_tree_level(spark, split, scaler):
    def count_fit_stages(n_trees: int) -> int:
        return count_stages(
            spark,
            lambda: fit_boosted_trees(split, scaler, Boosting(n_trees, max_depth=2)),
        )

    with settings(spark, DISTRIBUTED_SETTINGS):
        assert count_fit_stages(8) - count_fit_stages(2) == 6 * 2


def test_reuses_two_rdds_across_trees_and_levels(spark, split, scaler):
    train_df = build_labelled_rows(split.train, scaler, Boosting.seed).withColumn(
        "is_held_out", F.col("draw") % 10 == 1
    )
    sc = spark.sparkContext
    with settings(spark, DISTRIBUTED_SETTINGS), binned_rows(
        train_df, Boosting.max_bins
    ) as binned:
        start_rdd_id = sc.emptyRDD().id()
        with closing(boosted_trees._CachedResiduals(binned.blocks)) as residuals:
            assert (
                len(
                    boosted_trees._boost(
                        residuals.scan, binned.binning, Boosting(4, max_depth=3)
                    )
                )
                == 4
            )
        assert sc.emptyRDD().id() - start_rdd_id - 1 == 2
    assert sc.getLocalProperty(boosted_trees.SCAN_ARGUMENTS_KEY) is None


def test_scans_serialize_residuals_but_not_bins(spark, split, scaler):
    train_df = build_labelled_rows(split.train, scaler, Boosting.seed).withColumn(
        "is_held_out", F.lit(False)
    )
    with settings(spark, DISTRIBUTED_SETTINGS), binned_rows(
        train_df, Boosting.max_bins
    ) as binned:
        partitions = binned.blocks.glom().collect()
    partition_sizes = [
        sum(len(residuals) for _, _, residuals in blocks) for blocks in partitions
    ]
    assert sum(partition_sizes) == split.n_train and partition_sizes == pytest.approx(
        [800] * 3, rel=0.05
    )
    assert len(pickle.dumps(partitions)) < 9 * split.n_train


def test_unmounted_checkpoint_dir_preserves_predictions(
    spark, split, scaler, monkeypatch
):
    boosting = Boosting(max_trees=6, max_depth=2)
    expected = predictions(fit_boosted_trees(split, scaler, boosting), split, scaler)
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: "hdfs://made-up/shared"
    )
    assert new_mounted_run_dir(spark, "bins") is None
    with settings(spark, DISTRIBUTED_SETTINGS):
        distributed_model = fit_boosted_trees(split, scaler, boosting)
    np.testing.assert_array_equal(
        predictions(distributed_model, split, scaler), expected
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"learning_rate": 0},
        {"max_depth": -1},
        {"max_trees": 0},
        {"min_leaf_rows": 0},
        {"max_bins": 1},
    ],
)
def test_rejects_invalid_hyperparameters(wrong):
    with pytest.raises(InputError):
        Boosting(**wrong)
