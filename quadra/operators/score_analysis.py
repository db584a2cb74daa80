"""Test score diagnostics: blend weights, largest errors, bias, run comparisons and prediction intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadra.functions.dates import month_key
from quadra.functions.errors import (
    MAPE_EPSILON,
    ROW_ERROR_EPSILON,
    mae,
    mape,
    percent_error,
    rmse,
)
from quadra.functions.text import normalize_label
from quadra.operators.evaluation import (
    DEFAULT_MIX_WEIGHT,
    blend_scores,
    select_blend_errors,
    select_blend_weight,
    is_valid_score,
    aggregate_monthly_errors,
    sum_percentage_errors,
    weighted_prediction,
)
from quadra.operators.quantiles import conformal, exact_quantiles
from quadra.operators.skew import lookup_join
from quadra.runtime import materialize
from quadra.schema import LINEAR_MODEL_NAME, TREE_MODEL_NAME

# Errors that differ by less than this are treated as tied.
TIE_TOLERANCE = 1e-9

# Critical value for a two-sided z-test at the 5% significance level.
Z_CRITICAL_VALUE = 1.96


def search_blend_weights(scores: DataFrame, step_pct: int = 5) -> DataFrame:
    """Grid-search the tree model's blend weight for each run in one scan. Ties go to the largest weight."""
    actual = F.col("y_true")
    predicted = weighted_prediction(F.col("weight_pct") / 100)
    errors = (
        scores.filter(is_valid_score())
        .withColumn(
            "weight_pct", F.explode(F.sequence(F.lit(0), F.lit(100), F.lit(step_pct)))
        )
        .groupBy("run_id", "weight_pct")
        .agg(
            mape(actual, predicted).alias("MAPE_pct"),
            mae(actual, predicted).alias("MAE"),
            rmse(actual, predicted).alias("RMSE"),
        )
    )
    run_window = Window.partitionBy("run_id")
    is_lowest = F.col("MAPE_pct") <= F.min("MAPE_pct").over(run_window) * (
        1 + TIE_TOLERANCE
    )
    best_weight = F.max(F.when(F.col("is_lowest"), F.col("weight_pct"))).over(
        run_window
    )
    flagged_df = errors.withColumn("is_lowest", is_lowest).withColumn(
        "is_best", F.col("weight_pct") == best_weight
    )
    return flagged_df.drop("is_lowest")


def evaluate_blend_out_of_sample(
    scores: DataFrame, mix_weight: float = DEFAULT_MIX_WEIGHT
) -> DataFrame:
    """Compute the blend's monthly errors with weights selected from earlier months only."""
    history_window = (
        Window.partitionBy("run_id")
        .orderBy("mes")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weight = select_blend_weight(
        sum_percentage_errors("trees").over(history_window),
        sum_percentage_errors("linear").over(history_window),
        mix_weight,
    )
    n_history = F.coalesce(F.sum("n_test").over(history_window), F.lit(0))
    monthly_df = aggregate_monthly_errors(scores, mix_weight).withColumns(
        {"n_history": n_history, "w_hgb": weight}
    )
    return monthly_df.select(
        "run_id",
        "mes",
        "n_history",
        "w_hgb",
        "n_test",
        select_blend_errors()["mape"].alias("MAPE_ens_pct"),
        select_blend_errors()["mae"].alias("MAE_ens"),
    )


def worst_predictions(scores: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the blended predictions with the largest absolute percentage errors per run and month.

    Spark applies the limit in each task before the shuffle, so a skewed month is never loaded into one task.
    """
    tiebreak_cols = ["id", "date", "y_true", "y_pred_ens"]
    rank_window = Window.partitionBy("run_id", "month").orderBy(
        F.desc("APE_ens_pct"), *tiebreak_cols
    )
    error = percent_error(F.col("y_true"), F.col("y_pred_ens"))
    return (
        blend_scores(scores)
        .withColumns({"month": F.trunc("date", "month"), "APE_ens_pct": error})
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select(
            "run_id",
            month_key("month").alias("mes"),
            "rank",
            *tiebreak_cols,
            "APE_ens_pct",
        )
    )


def champion_significance(scores: DataFrame) -> DataFrame:
    """Test whether the MAPE difference between the two models is statistically significant in each run.

    ``difference_pct`` is the tree model's MAPE minus the linear model's. Errors within a series are correlated, so
    the standard error is clustered by series. ``verdict`` is the significantly better model, or ``undecided``.
    """
    actual = F.col("y_true")
    tree_error, linear_error = [
        percent_error(actual, F.col(name), MAPE_EPSILON)
        for name in ("y_pred_hgb", "y_pred_enet")
    ]
    by_series = scores.filter(is_valid_score()).groupBy("run_id", "id")
    series_totals = by_series.agg(
        F.sum(tree_error - linear_error).alias("total"), F.count("*").alias("n")
    )

    total = F.col("total")
    n = F.col("n").cast("double")
    n_series = F.count("*")
    mean = F.sum(total) / F.sum(n)
    sum_squares = F.greatest(
        F.sum(total * total) - 2 * mean * F.sum(total * n) + mean * mean * F.sum(n * n),
        F.lit(0.0),
    )
    run_stats = series_totals.groupBy("run_id").agg(
        F.sum("n").alias("n_test"),
        n_series.alias("n_series"),
        mean.alias("difference_pct"),
        (F.sqrt(sum_squares * F.try_divide(n_series, n_series - 1)) / F.sum(n)).alias(
            "std_error"
        ),
    )
    difference = F.col("difference_pct")
    margin = Z_CRITICAL_VALUE * F.col("std_error")
    verdict = (
        F.when(difference < -margin, TREE_MODEL_NAME)
        .when(difference > margin, LINEAR_MODEL_NAME)
        .otherwise("undecided")
    )
    return run_stats.withColumn("verdict", verdict)


def errors_by_price_band(scores: DataFrame, bands: int = 4) -> DataFrame:
    """Compute the blend's bias and error per run and ``band``, numbered from the lowest predictions to the highest.

    Band edges are exact quantiles of the prediction. A log-price model tends to underpredict on the
    price scale, and a regularised one shrinks the extremes toward the mean. ``bias_pct`` shows both.
    """
    blended_df = blend_scores(scores)
    actual = F.col("y_true")
    predicted = F.col("y_pred_ens")
    fractions = {f"edge_{band}": band / bands for band in range(1, bands)}
    edges = materialize(
        exact_quantiles(blended_df, ["run_id"], "y_pred_ens", fractions)
    )
    band = 1 + sum((predicted > F.col(edge)).cast("int") for edge in fractions)
    return (
        lookup_join(blended_df, edges, ["run_id"])
        .groupBy("run_id", band.alias("band"))
        .agg(
            F.count("*").alias("n_test"),
            F.avg(actual).alias("mean_true"),
            F.avg(predicted).alias("mean_pred"),
            (100 * F.try_divide(F.sum(predicted - actual), F.sum(F.abs(actual)))).alias(
                "bias_pct"
            ),
            mae(actual, predicted).alias("MAE"),
        )
    )


def compare_consecutive_runs(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each run with the previous run for the same offer, on the ``(id, date)`` keys that both scored.

    Each score is exploded into the comparisons it belongs to (at most two), and a single aggregation
    pairs the two sides. This avoids a self-join on the scores.
    """
    offer_window = Window.partitionBy(normalize_label(F.col("offer"))).orderBy(
        "started_at", "run_id"
    )
    adjacent_runs = materialize(
        runs.select(
            "run_id",
            F.lag("run_id").over(offer_window).alias("previous_run_id"),
            F.lead("run_id").over(offer_window).alias("next_run_id"),
        )
    )
    error = percent_error(F.col("y_true"), F.col("y_pred_ens"))
    is_current_run = F.col("compared") == F.col("run_id")
    paired_errors = (
        lookup_join(blend_scores(scores), adjacent_runs, ["run_id"], "inner")
        .withColumn(
            "own_run_id", F.when(F.col("previous_run_id").isNotNull(), F.col("run_id"))
        )
        .withColumn("compared", F.explode(F.array("own_run_id", "next_run_id")))
        .filter(F.col("compared").isNotNull())
        .groupBy("compared", "id", "date")
        .agg(
            F.avg(F.when(is_current_run, error)).alias("own"),
            F.avg(F.when(~is_current_run, error)).alias("previous"),
        )
        .filter("own IS NOT NULL AND previous IS NOT NULL")
    )
    run_stats = paired_errors.groupBy(F.col("compared").alias("run_id")).agg(
        F.count("*").alias("n_common"),
        F.avg("own").alias("error_pct"),
        F.avg("previous").alias("previous_error_pct"),
        F.count_if(F.col("previous") - F.col("own") > TIE_TOLERANCE).alias("n_better"),
    )
    run_pairs = adjacent_runs.filter(F.col("previous_run_id").isNotNull()).drop(
        "next_run_id"
    )
    return run_pairs.join(run_stats, "run_id", "left").fillna(
        0, ["n_common", "n_better"]
    )


def prediction_intervals(scores: DataFrame, coverage: float = 0.9) -> DataFrame:
    """Compute split conformal prediction intervals for each model over the later half of each run.

    ``margin`` is a fraction of the prediction, calibrated on the relative errors up to the run's median date.
    """
    valid_scores = scores.filter(is_valid_score())
    median_dates = materialize(_median_dates(valid_scores))
    prediction_cols = [
        F.col("y_pred_hgb").alias(TREE_MODEL_NAME),
        F.col("y_pred_enet").alias(LINEAR_MODEL_NAME),
    ]
    scale = F.greatest(F.abs("y_pred"), F.lit(ROW_ERROR_EPSILON))
    errors = (
        lookup_join(valid_scores, median_dates, ["run_id"])
        .withColumn("is_later", F.col("date") > F.col("median_date"))
        .unpivot(
            ["run_id", "id", "date", "y_true", "is_later"],
            prediction_cols,
            "modelo",
            "y_pred",
        )
        .withColumn("miss", F.abs(F.col("y_true") - F.col("y_pred")) / scale)
    )
    keys = ["run_id", "modelo"]
    max_group_size = median_dates.agg(F.max("n_through")).collect()[0][0]
    margins = exact_quantiles(
        errors.filter(~F.col("is_later")),
        keys,
        "miss",
        {"margin": coverage},
        conformal,
        max_group_size,
    )
    return lookup_join(errors.filter("is_later"), materialize(margins), keys).select(
        *keys,
        "id",
        "date",
        "y_true",
        "y_pred",
        "margin",
        (F.col("y_pred") - F.col("margin") * scale).alias("lower_bound"),
        (F.col("y_pred") + F.col("margin") * scale).alias("upper_bound"),
        (F.col("miss") <= F.col("margin")).alias("covered"),
    )


def _median_dates(scores: DataFrame) -> DataFrame:
    """Return each run's lower median date and ``n_through``, its row count up to and including that date.

    Rows are aggregated first, so the window holds only one row per calendar day.
    """
    run_window = Window.partitionBy("run_id")
    count_cols = {
        "n_through": F.sum("count").over(run_window.orderBy("date")),
        "n_all": F.sum("count").over(run_window),
    }
    later_days = (
        scores.groupBy("run_id", "date")
        .count()
        .withColumns(count_cols)
        .filter("2 * n_through >= n_all")
    )
    return later_days.groupBy("run_id").agg(
        F.min("date").alias("median_date"), F.min("n_through").alias("n_through")
    )
