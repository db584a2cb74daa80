"""Blending and judging the scores of the two models. Each ``run_id`` is evaluated alone.

Scores have ``run_id``, ``id``, ``date``, ``y_true``, ``y_pred_hgb`` and ``y_pred_enet``. The blend is
the trees alone if their MAPE over the run is no worse than the linear model's, and otherwise a fixed
mix of both. The mix is measured in the same pass as the two models and picked afterwards, so each
metric table takes one scan and joins no score.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadra.functions.dates import format_day, month_key
from quadra.functions.errors import regression_metrics, mae, mape, percent_error, rmse
from quadra.functions.numbers import is_finite
from quadra.operators.ordering import with_rank
from quadra.operators.skew import lookup_join
from quadra.runtime import materialize
from quadra.schema import ENSEMBLE_MODEL_NAME, LINEAR_MODEL_NAME, TREE_MODEL_NAME

# The trees' share of the mix.
DEFAULT_MIX_WEIGHT = 0.6


def is_valid_score() -> Column:
    """Whether the actual value and both predictions are finite numbers. Never null."""
    actual, trees, linear = _score_columns()
    return F.coalesce(
        is_finite(actual) & is_finite(trees) & is_finite(linear), F.lit(False)
    )


def weighted_prediction(weight: Column | float) -> Column:
    """The prediction that gives the trees this weight and the linear model the rest."""
    _, trees, linear = _score_columns()
    return F.when(F.lit(weight) == 1, trees).otherwise(
        weight * trees + (1 - weight) * linear
    )


def select_blend_weight(
    trees_error: Column, linear_error: Column, mix_weight: float = DEFAULT_MIX_WEIGHT
) -> Column:
    """The trees' weight: 1 unless the linear model is known to do better."""
    return F.when(trees_error > linear_error, float(mix_weight)).otherwise(1.0)


def blend_scores(
    scores: DataFrame, mix_weight: float = DEFAULT_MIX_WEIGHT
) -> DataFrame:
    """The counted scores, with the blend as ``y_pred_ens``."""
    actual, trees, linear = _score_columns()
    counted = scores.filter(is_valid_score())
    weight = select_blend_weight(mape(actual, trees), mape(actual, linear), mix_weight)
    runs = counted.groupBy("run_id").agg(
        weight.alias("w_hgb"), F.count("*").alias("n_test")
    )
    return with_blended_prediction(counted, materialize(runs))


def with_blended_prediction(scores: DataFrame, weights: DataFrame) -> DataFrame:
    """Append ``y_pred_ens``, by the ``w_hgb`` that ``weights`` gives each run of ``n_test`` scores."""
    sizes = weights.select("run_id", F.col("n_test").alias("count"))
    return (
        _join_blend_weights(scores, weights, sizes)
        .withColumn("y_pred_ens", weighted_prediction(F.col("w_hgb")))
        .drop("w_hgb")
    )


def format_predictions(blended: DataFrame) -> DataFrame:
    """Blended scores as they are reported: with text dates and each prediction's percentage error."""
    errors = {
        f"APE_{model}_pct": percent_error(F.col("y_true"), F.col(f"y_pred_{model}"))
        for model in ("hgb", "enet", "ens")
    }
    return blended.withColumns({"date": format_day("date"), **errors})


def compare_predictions(
    df: DataFrame, actual: str, predictions: Mapping[str, Column]
) -> DataFrame:
    """MAPE, MAE, RMSE, R2 and ``n_test`` of any number of named predictions, one ``modelo`` each, in one scan."""
    return (
        df.unpivot(
            actual,
            [value.alias(name) for name, value in predictions.items()],
            "modelo",
            "y_pred",
        )
        .groupBy("modelo")
        .agg(
            *regression_metrics(F.col(actual), F.col("y_pred")),
            F.count("*").alias("n_test"),
        )
    )


def summarize_runs(
    scores: DataFrame, mix_weight: float = DEFAULT_MIX_WEIGHT
) -> DataFrame:
    """One row per run: its size, the blend weights, the ``saved`` model and all three ``candidates``, best first.

    The saved model is the better single one. Ties go to the trees, then to the linear model.
    """
    return _build_run_summaries(
        scores.filter(is_valid_score())
        .groupBy("run_id")
        .agg(*_model_metric_columns(mix_weight)),
        mix_weight,
    )


def compute_report_statistics(
    scores: DataFrame, mix_weight: float = DEFAULT_MIX_WEIGHT
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``summarize_runs``, ``metrics_by_id`` and ``metrics_by_month``, all from one scan of the scores."""
    counted = scores.filter(is_valid_score()).withColumn(
        "mes", F.trunc("date", "month")
    )
    levels = counted.groupingSets(
        [["run_id"], ["run_id", "id"], ["run_id", "mes"]], "run_id", "id", "mes"
    )
    level = (
        F.when(F.grouping("id") == 0, "id")
        .when(F.grouping("mes") == 0, "mes")
        .otherwise("run")
        .alias("level")
    )
    totals = materialize(levels.agg(level, *_model_metric_columns(mix_weight)))
    runs = materialize(_build_run_summaries(totals.filter("level = 'run'"), mix_weight))

    errors = {
        model: F.expr(
            f"named_struct('mape', {model}.MAPE_pct, 'mae', {model}.MAE, 'rmse', {model}.RMSE)"
        )
        for model in ("trees", "linear", "mix")
    }
    groups = _join_blend_weights(
        totals.withColumns({**errors, "mes": month_key("mes")}), runs
    )
    return (
        runs,
        _rank_series(groups.filter("level = 'id'")),
        _format_group_metrics(groups.filter("level = 'mes'"), "mes"),
    )


def _model_metric_columns(mix_weight: float) -> list[Column]:
    actual, trees, linear = _score_columns()
    predictions = {
        "trees": trees,
        "linear": linear,
        "mix": weighted_prediction(mix_weight),
    }
    metrics = [
        F.struct(*regression_metrics(actual, value)).alias(name)
        for name, value in predictions.items()
    ]
    return [F.count("*").alias("n_test"), *metrics]


def _build_run_summaries(runs: DataFrame, mix_weight: float) -> DataFrame:
    def candidate(name: str, metrics: str) -> Column:
        return F.struct(F.lit(name).alias("modelo"), f"{metrics}.*")

    trees_error = F.col("trees.MAPE_pct")
    linear_error = F.col("linear.MAPE_pct")
    linear_wins = trees_error > linear_error
    singles = [
        candidate(TREE_MODEL_NAME, "trees"),
        candidate(LINEAR_MODEL_NAME, "linear"),
    ]
    blended = F.when(linear_wins, candidate(ENSEMBLE_MODEL_NAME, "mix")).otherwise(
        candidate(ENSEMBLE_MODEL_NAME, "trees")
    )
    entries = [
        F.struct(
            entry["MAPE_pct"].alias("error"),
            F.lit(index).alias("precedence"),
            entry.alias("entry"),
        )
        for index, entry in enumerate([*singles, blended])
    ]
    weight = select_blend_weight(trees_error, linear_error, mix_weight)
    return runs.select(
        "run_id",
        "n_test",
        weight.alias("w_hgb"),
        (1 - weight).alias("w_enet"),
        F.when(linear_wins, singles[1]).otherwise(singles[0]).alias("saved"),
        F.sort_array(F.array(*entries))["entry"].alias("candidates"),
    )


def model_metrics(runs: DataFrame) -> DataFrame:
    """MAPE, MAE, RMSE, R2 and ``rank`` of each summarized run's three candidates."""
    ranked = runs.select("run_id", F.posexplode("candidates"))
    return ranked.select("run_id", "col.*", (F.col("pos") + 1).alias("rank"))


def select_champion(runs: DataFrame) -> DataFrame:
    """Each summarized run's weights and overall winner, and the name and metrics of the model to save."""
    winner = F.col("candidates")[0]["modelo"].alias("chosen_global")
    return runs.select(
        "run_id", "w_hgb", "w_enet", winner, "saved.*"
    ).withColumnRenamed("modelo", "model_name")


def metrics_by_id(
    scores: DataFrame, mix_weight: float = DEFAULT_MIX_WEIGHT
) -> DataFrame:
    """Errors per run and series, with the series' ``rank`` in its run by the blend's MAPE.

    The blend weights are worked out from the same scan.
    """
    series = materialize(aggregate_errors(scores, ["id"], mix_weight))
    weight = select_blend_weight(
        sum_percentage_errors("trees"), sum_percentage_errors("linear"), mix_weight
    )
    runs = materialize(series.groupBy("run_id").agg(weight.alias("w_hgb")))
    return _rank_series(_join_blend_weights(series, runs))


def metrics_by_month(
    scores: DataFrame, mix_weight: float = DEFAULT_MIX_WEIGHT
) -> DataFrame:
    """Errors per run and month, with blend weights as in ``metrics_by_id``."""
    months = aggregate_monthly_errors(scores, mix_weight)
    # The window holds one row per calendar month.
    run = Window.partitionBy("run_id")
    weight = select_blend_weight(
        sum_percentage_errors("trees").over(run),
        sum_percentage_errors("linear").over(run),
        mix_weight,
    )
    return _format_group_metrics(months.withColumn("w_hgb", weight), "mes")


def aggregate_errors(
    scores: DataFrame, keys: Sequence[Column | str], mix_weight: float
) -> DataFrame:
    """Per run and keys, ``n_test`` and the errors of the ``trees``, the ``linear`` model and the ``mix``."""
    actual, trees, linear = _score_columns()

    def errors(value: Column) -> Column:
        return F.struct(
            *[
                metric(actual, value).alias(metric.__name__)
                for metric in (mape, mae, rmse)
            ]
        )

    return (
        scores.filter(is_valid_score())
        .groupBy("run_id", *keys)
        .agg(
            F.count("*").alias("n_test"),
            errors(trees).alias("trees"),
            F.struct(mape(actual, linear).alias("mape")).alias("linear"),
            errors(weighted_prediction(mix_weight)).alias("mix"),
        )
    )


def aggregate_monthly_errors(scores: DataFrame, mix_weight: float) -> DataFrame:
    """``group_errors`` per month, named ``mes`` and written YYYY-MM."""
    months = aggregate_errors(
        scores, [F.trunc("date", "month").alias("mes")], mix_weight
    )
    return months.withColumn("mes", month_key("mes"))


def sum_percentage_errors(model: str) -> Column:
    """The sum of a model's percentage errors over several rows of ``group_errors``."""
    return F.sum(F.col(f"{model}.mape") * F.col("n_test"))


def select_blend_errors() -> Column:
    """The blend's errors in a row of ``group_errors`` that has been given its ``w_hgb``."""
    return F.when(F.col("w_hgb") == 1, F.col("trees")).otherwise(F.col("mix"))


def _join_blend_weights(
    rows: DataFrame, weights: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    return lookup_join(rows, weights.select("run_id", "w_hgb"), ["run_id"], sizes=sizes)


def _rank_series(series: DataFrame) -> DataFrame:
    return with_rank(
        _format_group_metrics(series, "id"), ["run_id"], ["MAPE_ens_pct", "id"], "rank"
    )


def _format_group_metrics(groups: DataFrame, key: str) -> DataFrame:
    return groups.select(
        "run_id",
        key,
        F.col("trees.mape").alias("MAPE_hgb_pct"),
        F.col("linear.mape").alias("MAPE_enet_pct"),
        select_blend_errors()["mape"].alias("MAPE_ens_pct"),
        select_blend_errors()["mae"].alias("MAE_ens"),
        select_blend_errors()["rmse"].alias("RMSE_ens"),
        "n_test",
    )


def _score_columns() -> tuple[Column, Column, Column]:
    return F.col("y_true"), F.col("y_pred_hgb"), F.col("y_pred_enet")
