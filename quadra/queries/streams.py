"""Queries that run each streaming job to completion by replaying a stored table in micro-batches."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from quadra.models.boosted_trees import Boosting
from quadra.models.elastic_net import fit_elastic_net
from quadra.models.price_model import PriceModel
from quadra.models.scaling import fit_scaler
from quadra.plans.refresh import StoredLatestFeatures, StoredListingPanel
from quadra.plans.training_job import TrainingOptions
from quadra.queries.inputs import price_panel, load_price_split
from quadra.runtime import new_run_dir
from quadra.schema import (
    FILE_SCHEMA,
    LISTING_SCHEMA,
    PANEL_INPUT_COLUMNS,
    SCORE_SCHEMA,
    UPDATE_SCHEMA,
)
from quadra.sources.tables import table_path
from quadra.streaming.batches import replay_table
from quadra.streaming.features import start_feature_stream
from quadra.streaming.listings import FileIngest, start_panel_stream
from quadra.streaming.model_refresh import ModelRefresher
from quadra.streaming.monitor import ErrorMonitor
from quadra.streaming.scoring import UpdateScorer


def stream_monthly_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the sale panel incrementally from a stream of listings."""
    panel = StoredListingPanel(spark, new_run_dir(spark, "listing-panel"))
    listings_stream = _replay_as_stream(
        spark, sf_dir, "listings", LISTING_SCHEMA, columns=PANEL_INPUT_COLUMNS
    )
    start_panel_stream(listings_stream, panel).awaitTermination()
    return panel.read().drop("change")


def stream_json_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest a stream of JSON files, appending each cleaned listing exactly once."""
    ingest = FileIngest(spark, new_run_dir(spark, "ingest"))
    ingest.start(
        _replay_as_stream(spark, sf_dir, "listing_files", FILE_SCHEMA)
    ).awaitTermination()
    return ingest.listings.read()


def stream_latest_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the latest feature row for each series from a stream of out-of-order updates."""
    latest_features = StoredLatestFeatures(spark, new_run_dir(spark, "latest-features"))
    updates_stream = _replay_as_stream(spark, sf_dir, "panel_updates", UPDATE_SCHEMA)
    start_feature_stream(
        price_panel(spark, sf_dir), updates_stream, latest_features
    ).awaitTermination()
    return latest_features.read()


def stream_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each incoming update once with a saved elastic net model."""
    run_dir = new_run_dir(spark, "stream-scoring")
    split = load_price_split(spark, sf_dir)
    scaler = fit_scaler(split)
    fitted_model = PriceModel.from_linear(scaler, fit_elastic_net(split, scaler))
    fitted_model.pipeline.save(f"{run_dir}/model")

    loaded_model = PriceModel(
        fitted_model.name, fitted_model.features, PipelineModel.load(f"{run_dir}/model")
    )
    scorer = UpdateScorer(loaded_model, price_panel(spark, sf_dir), f"{run_dir}/scores")
    scorer.start(
        _replay_as_stream(spark, sf_dir, "panel_updates", UPDATE_SCHEMA)
    ).awaitTermination()
    return scorer.scores.read()


def stream_error_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track both models' error metrics and the best model per run and month from a stream of scores."""
    monitor = ErrorMonitor(spark, new_run_dir(spark, "error-monitor"))
    monitor.start(
        _replay_as_stream(spark, sf_dir, "holdout_scores", SCORE_SCHEMA)
    ).awaitTermination()
    return monitor.read()


def stream_model_refresh(
    spark: SparkSession, sf_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Return one row per retraining: the challenger, its comparison with the served model and the promotion decision."""
    refresher = ModelRefresher(
        spark, new_run_dir(spark, "model-refresh"), TrainingOptions(boosting=boosting)
    )
    updates_stream = _replay_as_stream(
        spark, sf_dir, "panel_updates", UPDATE_SCHEMA, batches=2
    )
    refresher.start(price_panel(spark, sf_dir), updates_stream).awaitTermination()
    return refresher.decisions.read()


def _replay_as_stream(
    spark: SparkSession, sf_dir: str, table: str, schema: str, **options
) -> DataFrame:
    return replay_table(
        spark,
        table_path(sf_dir, table),
        schema,
        new_run_dir(spark, "landing"),
        **options,
    )
