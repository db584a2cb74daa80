"""Queries for training, tuning, evaluating and scoring the price models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.models import backtest, diagnostics, forecast
from quadra.models.appraisal import appraise_listings
from quadra.models.boosted_trees import Boosting, fit_boosted_trees
from quadra.models.elastic_net import fit_elastic_net
from quadra.models.per_series import predict_per_series_and_pooled
from quadra.models.price_model import PriceModel, fit_candidates
from quadra.models.scaling import fit_scaler
from quadra.models.tuning import tune_boosted_trees, tune_elastic_net
from quadra.operators.filters import where_computed
from quadra.operators.listings import clean_listings
from quadra.operators.panel import monthly_panel
from quadra.plans.end_to_end import run_end_to_end, run_overview
from quadra.plans.panel_job import DEFAULT_PANEL
from quadra.plans.scoring_job import run_scoring_job
from quadra.plans.training_job import (
    TrainingOptions,
    TrainingRun,
    quarantine_rejected_rows,
    run_training_job,
)
from quadra.queries.inputs import price_panel, load_price_split
from quadra.runtime import new_run_dir
from quadra.schema import AD_ID_COL, TARGET_COL
from quadra.sources.artifacts import load_model
from quadra.sources.tables import (
    load_table,
    create_small_dataframe,
    table_path,
    write_csv,
    write_table,
)


def train_and_evaluate(
    spark: SparkSession, sf_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Export the panel to CSV, run the full training job on it and return the saved test predictions."""
    run_dir = new_run_dir(spark, "training")
    write_csv(price_panel(spark, sf_dir), f"{run_dir}/{DEFAULT_PANEL}")
    return _run_training(
        spark, f"{run_dir}/{DEFAULT_PANEL}", run_dir, boosting
    ).report.predictions


def train_on_external_panel(
    spark: SparkSession, sf_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Run the training job on an external panel with duplicate keys and no id or target column."""
    run_dir = new_run_dir(spark, "training")
    panel_path = table_path(sf_dir, "unit_panel")
    return _run_training(
        spark, panel_path, run_dir, boosting, line="linha", whole_days=True
    ).report.predictions


def past_only_training(
    spark: SparkSession, sf_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Train using only features from prior months, producing true one-step-ahead forecasts."""
    run_dir = new_run_dir(spark, "training")
    panel_path = table_path(sf_dir, "price_panel")
    predictions = _run_training(
        spark, panel_path, run_dir, boosting, past_only=True
    ).report.predictions
    return predictions.select(
        "id",
        F.col("date").cast("date"),
        "y_true",
        "y_pred_hgb",
        "y_pred_enet",
        "y_pred_ens",
    )


def listings_to_saved_model(
    spark: SparkSession, sf_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Run the panel and training jobs on raw listings, save the model and return each candidate's error metrics."""
    run_dir = new_run_dir(spark, "end-to-end")
    listings_path = table_path(sf_dir, "listings")
    return run_overview(
        run_end_to_end(
            spark, listings_path, run_dir, options=TrainingOptions(boosting=boosting)
        )
    )


def listing_appraisal(
    spark: SparkSession, sf_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Estimate each sale listing's value from the saved model's forecast and compare it with the asking price."""
    run_dir = new_run_dir(spark, "appraisal")
    listings = load_table(spark, sf_dir, "listings")
    panel = write_table(monthly_panel(listings), table_path(run_dir, "panel"))
    run = _run_training(
        spark, table_path(run_dir, "panel"), run_dir, boosting, past_only=True
    )
    model = load_model(spark, f"{run_dir}/artifacts")

    input_cols = [AD_ID_COL, "bairro", "date", "id", "preco", "area_m2"]
    dated_df = where_computed(
        clean_listings(listings).select(input_cols), F.col("date").isNotNull()
    )
    metadata_cols = [
        run.split.is_future.alias("held_out"),
        F.lit(model.name).alias("model_name"),
    ]
    appraised_df = appraise_listings(dated_df, panel, model).select(
        *input_cols, *metadata_cols, "est_m2", "est_price", "price_ratio"
    )
    return write_table(appraised_df, f"{run_dir}/valued")


def score_with_saved_model(
    spark: SparkSession, sf_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Train, save and reload a model, then score every panel row, including incomplete rows."""
    run_dir = new_run_dir(spark, "scoring")
    panel_path = table_path(sf_dir, "price_panel")
    _run_training(spark, panel_path, run_dir, boosting)
    return run_scoring_job(
        spark, panel_path, f"{run_dir}/scores", f"{run_dir}/artifacts"
    )


def elastic_net_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the pooled elastic net on log price and return its coefficients."""
    split = load_price_split(spark, sf_dir)
    quarantine_rejected_rows(split, new_run_dir(spark, "elastic-net"))
    fit = fit_elastic_net(split, fit_scaler(split))
    terms = zip(["intercept", *split.features], [fit.intercept, *fit.weights])
    rows = [
        (term, coefficient, fit.objective, split.n_train) for term, coefficient in terms
    ]
    return create_small_dataframe(
        spark, rows, "term string, coefficient double, objective double, n_train bigint"
    )


def boosted_trees_fit(
    spark: SparkSession, sf_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Fit the pooled boosted trees and return predictions for the training and test sets."""
    split = load_price_split(spark, sf_dir)
    quarantine_rejected_rows(split, new_run_dir(spark, "boosted-trees"))
    scaler = fit_scaler(split)
    model = PriceModel.from_trees(scaler, fit_boosted_trees(split, scaler, boosting))
    valid_df = split.rows.withColumn("side", split.side).filter(
        F.col("side") != "rejected"
    )
    return model.predict(valid_df).select(
        "id", "date", "side", F.col(TARGET_COL).alias("y_true"), "y_pred"
    )


def naive_baselines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return test error metrics for the naive baselines that the trained models should outperform."""
    return backtest.evaluate_naive_baselines(load_price_split(spark, sf_dir))


def rolling_origin_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit the elastic net at five cutoffs and evaluate each fit on the following period."""
    return backtest.rolling_origin_backtest(load_price_split(spark, sf_dir))


def elastic_net_tuning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare nine pairs of regularization parameters on a validation period within the training set."""
    return tune_elastic_net(load_price_split(spark, sf_dir))


def boosted_trees_tuning(
    spark: SparkSession, sf_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Compare learning rates, tree sizes and tree counts on a validation period within the training set."""
    return tune_boosted_trees(load_price_split(spark, sf_dir), settings=boosting)


def per_series_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return test predictions from the per-neighbourhood elastic nets and the pooled model."""
    return predict_per_series_and_pooled(load_price_split(spark, sf_dir))


def recursive_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each neighbourhood's price for the twelve months after its last observation."""
    return write_table(
        forecast.recursive_forecast(price_panel(spark, sf_dir)),
        new_run_dir(spark, "forecast"),
    )


def forecast_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare recursive forecast errors with the last-value baseline at each horizon."""
    return forecast.forecast_backtest(price_panel(spark, sf_dir))


def feature_importance(
    spark: SparkSession, sf_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Measure the increase in each model's test error when a feature is masked."""
    split = load_price_split(spark, sf_dir)
    return diagnostics.feature_importance(split, fit_candidates(split, boosting))


def _run_training(
    spark: SparkSession, panel: str, folder: str, boosting: Boosting, **options
) -> TrainingRun:
    training_options = TrainingOptions(boosting=boosting, **options)
    return run_training_job(
        spark, panel, f"{folder}/report", f"{folder}/artifacts", training_options
    )
