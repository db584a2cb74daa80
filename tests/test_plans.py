"""Tests for the physical plan properties that determine whether a job scales on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from quadra.operators.listings import filter_panel_listings
from quadra.queries import evaluation, features, panels, training
from quadra.runtime import get_shared_dir
from quadra.sources.tables import load_table
from tests.support import assert_same_rows, get_executed_plan, settings


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield


def parse_scanned_columns(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_month_filter_does_not_reparse_date(spark, sample_dir):
    plan = get_executed_plan(
        filter_panel_listings(load_table(spark, sample_dir, "listings")).select("date")
    )
    assert parse_scanned_columns(plan) == [["finalidade", "ano", "mes"]]
    assert plan.count("RLIKE(") == 2


def test_temporal_features_use_single_shuffle_and_sort(spark, sample_dir):
    plan = get_executed_plan(features.temporal_features(spark, sample_dir))
    assert [
        plan.count(node) for node in ("Exchange ", "Sort [", "Window [", "Python")
    ] == [1, 1, 1, 0]


@pytest.mark.parametrize(
    "query",
    [
        evaluation.model_metrics,
        evaluation.metrics_by_month,
        evaluation.select_champion,
        evaluation.blend_weight_search,
        evaluation.blend_out_of_sample,
        evaluation.champion_significance,
    ],
)
def test_metrics_use_single_scan_and_no_join(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert (
        len(parse_scanned_columns(plan)) == 1
        and "Join" not in plan
        and "SinglePartition" not in plan
    )


def test_worst_predictions_applies_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(evaluation.worst_predictions(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "query", [features.training_matrix, training.per_series_models]
)
def test_results_do_not_depend_on_cached_blocks(spark, as_if_large, awkward_dir, query):
    result_df = query(spark, awkward_dir)
    expected = result_df.collect()
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(result_df.select("*"), expected, 0)


def test_queries_write_to_configured_checkpoint_dir(spark, tiny_dir):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        path.startswith(checkpoint_dir.as_uri())
        for path in panels.monthly_panel(spark, tiny_dir).inputFiles()
    )
    assert str(checkpoint_dir) in spark.sparkContext.getCheckpointDir()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
