"""Feature diagnostics: drift, target leakage and feature importance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.functions.dates import month_key
from quadra.functions.errors import mape
from quadra.functions.names import column, quoted
from quadra.models.price_model import Candidates
from quadra.models.scaling import fit_scaler
from quadra.operators.features import feature_name_from_position, unpivot_features
from quadra.operators.quantiles import exact_quantiles
from quadra.operators.split import TemporalSplit, log_target
from quadra.runtime import run_concurrently
from quadra.schema import TARGET_COL
from quadra.sources.tables import create_small_dataframe

# Differences below this threshold are treated as floating-point error.
TOLERANCE = 1e-6


def feature_drift(split: TemporalSplit) -> DataFrame:
    """Measure each feature's drift from its training distribution, per test month.

    ``shift`` is the change in the median, in units of the training interquartile range. ``n_outside``
    counts the values outside the training min/max range.
    """
    split.require_train_rows()
    keys = ["position", "_month"]
    feature_values = unpivot_features(
        split.test.withColumn("_month", F.trunc("date", "month")),
        split.features,
        ["_month"],
    )
    min_max_exprs = [
        F.array(*[agg_fn(quoted(name)) for name in split.features])
        for agg_fn in (F.min, F.max)
    ]
    scaler, (train_mins, train_maxs), test_medians = run_concurrently(
        split.rows.sparkSession,
        [
            lambda: fit_scaler(split),
            lambda: split.train.agg(*min_max_exprs).collect()[0],
            lambda: exact_quantiles(
                feature_values,
                keys,
                "value",
                {"test_median": 0.5},
                largest_group=split.n_test,
            ),
        ],
    )

    def lookup_stat(statistics: Sequence[float]) -> Column:
        return F.get(F.lit(list(statistics)), "position")

    is_outside = (lookup_stat(train_mins) - F.col("value") > TOLERANCE) | (
        F.col("value") - lookup_stat(train_maxs) > TOLERANCE
    )
    counts = feature_values.groupBy(*keys).agg(
        F.count("*").alias("n_test"), F.count_if(is_outside).alias("n_outside")
    )
    train_median = lookup_stat(scaler.medians)
    train_iqr = lookup_stat(scaler.ranges)
    return counts.join(test_medians, keys).select(
        feature_name_from_position(split.features),
        month_key("_month").alias("mes"),
        "n_test",
        train_median.alias("train_median"),
        train_iqr.alias("train_range"),
        "test_median",
        ((F.col("test_median") - train_median) / train_iqr).alias("shift"),
        "n_outside",
    )


def leakage_audit(split: TemporalSplit) -> DataFrame:
    """Check for target leakage by comparing each feature with the price on the training rows.

    The extra feature ``reconstruction`` solves the moving average for the current price. If it
    equals the price in every row, the features leak the target.
    """
    reconstruction = (
        3 * F.col(f"{TARGET_COL}_MA3")
        - F.col(f"{TARGET_COL}_L1")
        - F.col(f"{TARGET_COL}_L2")
    )
    feature_names = [*split.features, "reconstruction"]
    if not split.n_train:
        schema = "feature string, n_train bigint, correlation double, log_correlation double, n_equal bigint"
        return create_small_dataframe(
            split.rows.sparkSession,
            [(name, 0, None, None, 0) for name in feature_names],
            schema,
        )

    train = split.train.withColumns(
        {"reconstruction": reconstruction, "_log_price": log_target()}
    )
    value, price = F.col("value"), F.col(TARGET_COL)
    return (
        unpivot_features(train, feature_names, [TARGET_COL, "_log_price"])
        .groupBy("position")
        .agg(
            feature_name_from_position(feature_names),
            F.count("*").alias("n_train"),
            _correlation(value, price).alias("correlation"),
            _correlation(value, F.col("_log_price")).alias("log_correlation"),
            F.count_if(
                F.abs(value - price) <= TOLERANCE * F.greatest(F.abs(price), F.lit(1.0))
            ).alias("n_equal"),
        )
        .drop("position")
    )


def feature_importance(split: TemporalSplit, models: Candidates) -> DataFrame:
    """Compute each model's test MAPE with one feature at a time replaced by its training median.

    ``rise_*`` is the increase over the baseline row ``none``, in which no feature is replaced. All
    variants are scored in a single scan.
    """
    split.require_both_sides()
    feature_names = [*split.features, "none"]
    # Mask a feature by setting it to null, which the models impute with its median.
    masked_cols = {
        name: F.when(F.col("_hidden") != index, column(name))
        for index, name in enumerate(split.features)
    }
    variants = split.test.withColumn(
        "_hidden", F.explode(F.lit(list(range(len(feature_names)))))
    ).withColumns(masked_cols)
    scored = models.predict(variants).groupBy("_hidden")
    errors = sorted(
        scored.agg(
            *[mape(F.col(TARGET_COL), F.col(f"y_pred_{m}")) for m in ("enet", "hgb")]
        ).collect()
    )
    _, baseline_enet, baseline_hgb = errors[-1]
    return create_small_dataframe(
        split.rows.sparkSession,
        [
            (
                feature_names[index],
                split.n_test,
                enet_mape,
                hgb_mape,
                enet_mape - baseline_enet,
                hgb_mape - baseline_hgb,
            )
            for index, enet_mape, hgb_mape in errors
        ],
        "feature string, n_test bigint, MAPE_enet_pct double, MAPE_hgb_pct double, "
        "rise_enet double, rise_hgb double",
    )


def _correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null if either column is constant, where ``corr`` would raise."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
