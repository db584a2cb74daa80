"""Evaluation queries over the holdout scores of previous training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.functions.errors import METRICS
from quadra.operators import evaluation, score_analysis
from quadra.operators.features import PANEL_FEATURES
from quadra.runtime import new_run_dir
from quadra.schema import LINEAR_MODEL_NAME, TREE_MODEL_NAME
from quadra.sources.artifacts import model_specs, write_specs
from quadra.sources.reports import published_name, write_report
from quadra.sources.tables import load_table


def evaluation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write predictions and global, per-id and per-month metrics, and return the predictions."""
    return write_report(
        _load_scores(spark, sf_dir), new_run_dir(spark, "report")
    ).predictions


def model_spec(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the spec of each run's saved model, then read it back and return its main fields."""
    artifact_dirs_df = load_table(spark, sf_dir, "training_runs").select(
        "run_id", "artifacts_dir"
    )
    runs_df = evaluation.summarize_runs(_load_scores(spark, sf_dir)).join(
        artifact_dirs_df, "run_id", "left"
    )
    return write_specs(
        model_specs(runs_df, PANEL_FEATURES), new_run_dir(spark, "specs")
    ).select(
        "run_id",
        "model_file",
        "model_name",
        "source",
        "features",
        "target",
        *[F.col("metrics")[published_name(name)].alias(name) for name in METRICS],
        F.col("candidates.modelo").alias("candidates"),
        "chosen_global",
        F.col("ensemble_weights")[TREE_MODEL_NAME].alias("w_hgb"),
        F.col("ensemble_weights")[LINEAR_MODEL_NAME].alias("w_enet"),
    )


def model_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return metrics for both models and their blend in each run, ranked by MAPE."""
    return evaluation.model_metrics(
        evaluation.summarize_runs(_load_scores(spark, sf_dir))
    )


def metrics_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return error metrics per run and series, ranked from best to worst."""
    return evaluation.metrics_by_id(_load_scores(spark, sf_dir))


def metrics_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return error metrics per run and test month."""
    return evaluation.metrics_by_month(_load_scores(spark, sf_dir))


def select_champion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's blend weights, best overall candidate and the single model to save."""
    return evaluation.select_champion(
        evaluation.summarize_runs(_load_scores(spark, sf_dir))
    )


def blend_weight_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid search the blend weights for each run, returning the errors per weight with the best one flagged."""
    return score_analysis.search_blend_weights(_load_scores(spark, sf_dir))


def blend_out_of_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the blend's monthly out-of-sample errors, with weights selected from earlier months only."""
    return score_analysis.evaluate_blend_out_of_sample(_load_scores(spark, sf_dir))


def worst_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten blended predictions with the largest absolute percentage error per run and month."""
    return score_analysis.worst_predictions(_load_scores(spark, sf_dir))


def champion_significance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test whether the error difference between the two models is statistically significant in each run."""
    return score_analysis.champion_significance(_load_scores(spark, sf_dir))


def errors_by_price_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the blend's bias and MAE per run and predicted price quartile."""
    return score_analysis.errors_by_price_band(_load_scores(spark, sf_dir))


def run_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each run with the previous run for the same offer type."""
    return score_analysis.compare_consecutive_runs(
        _load_scores(spark, sf_dir), load_table(spark, sf_dir, "training_runs")
    )


def prediction_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 90% prediction intervals for each model's later predictions, calibrated on its earlier errors."""
    return score_analysis.prediction_intervals(_load_scores(spark, sf_dir))


def _load_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "holdout_scores")
