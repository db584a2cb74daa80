"""Tests for the training, scoring and reporting jobs and their output artifacts."""

import json
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quadra.cli import main
from quadra.models.boosted_trees import Boosting
from quadra.operators.evaluation import select_champion, summarize_runs
from quadra.operators.features import PANEL_FEATURES
from quadra.plans.scoring_job import run_scoring_job
from quadra.plans.training_job import TrainingOptions, run_training_job
from quadra.queries import features, features_sql
from quadra.sources.tables import load_table, table_path
from tests.support import assert_same_rows, with_scan_counter, run_sql, settings

FAST_OPTIONS = TrainingOptions(boosting=Boosting(max_trees=2))
SINGLE_LEAF_OPTIONS = TrainingOptions(boosting=Boosting(max_trees=1, max_depth=0))


@pytest.fixture(
    scope="module",
    params=[("HGB", FAST_OPTIONS), ("ElasticNet", SINGLE_LEAF_OPTIONS)],
    ids=lambda param: param[0],
)
def trained(request, spark, sample_dir, tmp_path_factory):
    """Return a completed training run and its output directory, once with each model as champion."""
    expected_champion, options = request.param
    output_dir = tmp_path_factory.mktemp("trained")
    panel_path = table_path(sample_dir, "price_panel")
    run = run_training_job(
        spark,
        panel_path,
        f"{output_dir}/report",
        f"{output_dir}/artefatos ação/",
        options,
    )
    assert run.spec["model_name"] == expected_champion
    return run, output_dir


def test_model_spec_matches_saved_model(trained):
    run, output_dir = trained
    spec = json.loads(
        (output_dir / "artefatos ação/specs/model_spec_panel.json").read_text(
            encoding="utf-8"
        )
    )
    ranking_pdf = pd.read_parquet(output_dir / "report/estatisticas/global").drop(
        columns="rank"
    )
    assert (
        spec["model_file"]
        == f"{output_dir}/artefatos ação/models/panel_best_model_{spec['model_name']}"
    )
    assert (spec["features"], spec["target"]) == (list(PANEL_FEATURES), "preco_m2")
    assert (
        spec["candidates"] == ranking_pdf.to_dict("records")
        and spec["chosen_global"] == ranking_pdf.modelo[0]
    )
    assert (
        spec["metrics"]
        == ranking_pdf.set_index("modelo").loc[spec["model_name"]].to_dict()
    )
    assert list(spec["metrics"]) == ["MAPE(%)", "MAE", "RMSE", "R2"]
    expected_weights = (1, 0) if spec["model_name"] == "HGB" else (0.6, 0.4)
    assert spec["ensemble_weights"] == dict(
        zip(["HGB", "ElasticNet"], expected_weights)
    )
    assert {"python_version", "platform", "spark_version", "created_at_utc"} <= set(
        spec["environment"]
    )


def test_rejected_rows_are_reported(trained, sample_dir):
    rejected_pdf = pd.read_parquet(
        trained[1] / "report/quarantine/rejected", columns=["id", "date"]
    )
    expected = run_sql(
        f"SELECT id, date FROM ({features_sql.TEMPORAL_SPLIT}) WHERE side = 'rejected'",
        sample_dir,
    )
    assert_same_rows(rejected_pdf.itertuples(index=False), expected)


def test_reloaded_model_reproduces_reported_predictions(
    spark, trained, sample_dir, tmp_path
):
    run, output_dir = trained
    panel_path = table_path(sample_dir, "price_panel")
    scores_df = run_scoring_job(
        spark, panel_path, f"{tmp_path}/scores", f"{output_dir}/artefatos ação"
    )
    prediction_col = "y_pred_hgb" if run.spec["model_name"] == "HGB" else "y_pred_enet"
    joined_df = run.report.predictions.join(
        scores_df.withColumn("date", F.col("date").cast("string")), ["id", "date"]
    )
    assert (
        joined_df.where(F.col(prediction_col) == F.col("y_pred")).count()
        == run.split.n_test
    )


def test_saved_model_loads_as_pipeline_model_and_imputes_missing_features(
    spark, trained
):
    run, _ = trained
    schema = ", ".join(f"{name} double" for name in PANEL_FEATURES)
    features_df = spark.createDataFrame(
        [[None] * 19, [float("nan")] * 19, run.models.scaler.medians], schema
    )
    scores_df = PipelineModel.load(run.spec["model_file"]).transform(features_df)
    assert scores_df.columns == [*PANEL_FEATURES, "y_pred"]
    assert len({row.y_pred for row in scores_df.collect()}) == 1


def test_cli_reports_error_when_panel_has_no_training_rows(spark, tmp_path, capsys):
    (tmp_path / "panel.csv").write_text("date,id,preco_m2\n2024-01-01,1,5\n")
    with pytest.raises(SystemExit):
        main(
            [
                "train",
                "--input",
                f"{tmp_path}/panel.csv",
                "--output",
                f"{tmp_path}/report",
            ]
        )
    assert "No rows to train on" in capsys.readouterr().err


def test_external_panel_is_scanned_at_most_three_times(
    spark, as_if_large, awkward_dir, monkeypatch
):
    unit_panel_df, get_scan_count = with_scan_counter(
        load_table(spark, awkward_dir, "unit_panel")
    )
    monkeypatch.setattr(features, "load_table", lambda *_: unit_panel_df)
    features.training_matrix(spark, awkward_dir).collect()
    assert get_scan_count() <= 3
