"""Feature engineering queries: id encoding, lags, temporal split, imputation and scaling."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadra.models import diagnostics
from quadra.models.scaling import (
    Scaler,
    approximate_quartiles,
    count_missing_features,
    fit_scaler,
)
from quadra.operators import features, normalize, series
from quadra.operators.categories import with_first_seen_ids
from quadra.operators.features import (
    PAST_ONLY_LAG_SPEC,
    drop_incomplete_rows,
    get_numeric_features,
    with_temporal_features,
)
from quadra.operators.split import split_materialized_rows
from quadra.operators.timeline import DEFAULT_TRAIN_FRACTION, split_by_time
from quadra.queries.inputs import price_panel, load_price_split
from quadra.runtime import materialize, new_run_dir, run_concurrently
from quadra.schema import AD_ID_COL, COLLECTED_AT_COL, TARGET_COL
from quadra.sources.tables import (
    load_table,
    materialize_table,
    write_quarantine,
    write_table,
)


def first_seen_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a dense id to each row's unit, in order of first appearance."""
    units_df = load_table(spark, sf_dir, "unit_panel").select("linha", "unidade")
    return with_first_seen_ids(units_df, "unidade", "linha")


def normalize_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the external panel's dates and add id and target columns. Rows with malformed dates are quarantined."""
    normalized = normalize.normalize_panel(
        load_table(spark, sf_dir, "unit_panel"), "linha"
    )
    write_quarantine(normalized.misdated, new_run_dir(spark, "misdated"))
    return normalized.rows


def temporal_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add two lags and a three-row moving average of every measure to the panel."""
    return with_temporal_features(price_panel(spark, sf_dir))


def past_only_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add two lags and a moving average that excludes the current row, to avoid target leakage."""
    return with_temporal_features(price_panel(spark, sf_dir), PAST_ONLY_LAG_SPEC)


def training_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the target ``y`` and the numeric features for the external panel's complete rows."""
    panel_df = normalize.normalize_panel(
        load_table(spark, sf_dir, "unit_panel"), "linha"
    ).rows
    matrix_df, _ = features.build_training_matrix(
        materialize_table(panel_df, "panel"), "linha"
    )
    return matrix_df.withColumnRenamed(TARGET_COL, "y")


def temporal_split(
    spark: SparkSession, sf_dir: str, frac_train: float = DEFAULT_TRAIN_FRACTION
) -> DataFrame:
    """Label complete feature rows as train, test or rejected, and write each subset as a table."""
    split = load_price_split(spark, sf_dir, frac_train)
    run_dir = new_run_dir(spark, "split")
    subsets = {"train": split.train, "test": split.test, "rejected": split.rejected}
    run_concurrently(
        spark,
        [partial(write_table, df, f"{run_dir}/{name}") for name, df in subsets.items()],
    )
    labeled_df = split.rows.withColumns(
        {"side": split.side, "cutoff": split.cutoff}
    ).withColumnRenamed(TARGET_COL, "y")
    return labeled_df.select("id", "date", "side", "cutoff", "y", *split.features)


def split_by_time_column(
    spark: SparkSession,
    sf_dir: str,
    time: str = COLLECTED_AT_COL,
    frac_train: float = DEFAULT_TRAIN_FRACTION,
) -> DataFrame:
    """Label listings as train or test by a quantile of the ``time`` column, including the time of day."""
    split = split_by_time(load_table(spark, sf_dir, "listings"), time, frac_train)
    split_label = F.when(split.is_future, "test").when(~split.is_future, "train")
    return split.rows.select(
        AD_ID_COL, time, split_label.alias("side"), split.cutoff_second.alias("cutoff")
    )


def median_impute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing feature values in all rows with the saved training medians."""
    features_df, scaler = _load_features_and_scaler(spark, sf_dir)
    with_counts_df = features_df.withColumn(
        "n_imputed", count_missing_features(scaler.features)
    )
    return scaler.fill(with_counts_df).select(
        "id", "date", "n_imputed", *scaler.features
    )


def robust_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute, centre and scale the features in all rows using the saved training statistics."""
    features_df, scaler = _load_features_and_scaler(spark, sf_dir)
    return scaler.scale(features_df).select("id", "date", *scaler.features)


def approx_scaler_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quartiles for the scaler in a single scan of the training set."""
    split = load_price_split(spark, sf_dir)
    return approximate_quartiles(split.train, split.features)


def price_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute month-over-month change, year-over-year change and a price index per neighbourhood."""
    return series.price_growth(price_panel(spark, sf_dir))


def calendar_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add rows for each series' missing months and compute price lags by calendar month."""
    return series.build_calendar_features(price_panel(spark, sf_dir))


def series_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each series' date range, gaps, and train and test row counts."""
    return series.series_coverage(price_panel(spark, sf_dir))


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each feature's drift from its training distribution per test month."""
    return diagnostics.feature_drift(load_price_split(spark, sf_dir))


def leakage_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each feature's correlation with the target, and show that the moving average and lags reconstruct it."""
    return diagnostics.leakage_audit(load_price_split(spark, sf_dir))


def _load_features_and_scaler(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, Scaler]:
    features_df = materialize(temporal_features(spark, sf_dir))
    scaler = fit_scaler(
        split_materialized_rows(
            drop_incomplete_rows(features_df), get_numeric_features(features_df)
        )
    )
    scaler.save(spark, new_run_dir(spark, "scaler"))
    return features_df, scaler
