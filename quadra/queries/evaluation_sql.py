"""DuckDB SQL reference implementations of the ``evaluation`` queries."""

from quadra.operators.features import PANEL_FEATURES
from quadra.queries.common_sql import (
    ape,
    error_aggregates,
    label,
    mape,
    metric_aggregates,
)

IS_VALID_SCORE = "coalesce(isfinite(y_true) AND isfinite(y_pred_hgb) AND isfinite(y_pred_enet), false)"
VALID_SCORES = f"SELECT *, strftime(date, '%Y-%m') AS mes FROM holdout_scores WHERE {IS_VALID_SCORE}"

BLEND_WEIGHTS = f"""
SELECT run_id, CASE WHEN {mape("y_pred_hgb")} <= {mape("y_pred_enet")} THEN 1 ELSE 0.6 END::DOUBLE AS w_hgb
FROM ({VALID_SCORES}) GROUP BY run_id
"""

BLENDED_SCORES = f"""
SELECT *, w_hgb * y_pred_hgb + (1 - w_hgb) * y_pred_enet AS y_pred_ens
FROM ({VALID_SCORES}) JOIN ({BLEND_WEIGHTS}) USING (run_id)
"""

PREDICTIONS = f"""
SELECT run_id, id, strftime(date, '%Y-%m-%d') AS date, y_true, y_pred_hgb, y_pred_enet, y_pred_ens,
       {ape("y_pred_hgb")} AS APE_hgb_pct, {ape("y_pred_enet")} AS APE_enet_pct,
       {ape("y_pred_ens")} AS APE_ens_pct
FROM ({BLENDED_SCORES})
"""

MODEL_METRICS = f"""
SELECT *, row_number() OVER (
    PARTITION BY run_id ORDER BY MAPE_pct, list_position(['HGB', 'ElasticNet', 'Ensemble'], modelo)
)::INT AS rank
FROM (
    SELECT run_id, modelo, {metric_aggregates("y_pred")}
    FROM ({BLENDED_SCORES})
    UNPIVOT (y_pred FOR modelo IN (y_pred_hgb AS HGB, y_pred_enet AS ElasticNet, y_pred_ens AS Ensemble))
    GROUP BY run_id, modelo
)
"""

GROUP_METRICS = f"""
{mape("y_pred_hgb")} AS MAPE_hgb_pct, {mape("y_pred_enet")} AS MAPE_enet_pct,
{mape("y_pred_ens")} AS MAPE_ens_pct, avg(abs(y_true - y_pred_ens)) AS MAE_ens,
sqrt(avg((y_true - y_pred_ens) ** 2)) AS RMSE_ens, count(*) AS n_test
"""

METRICS_BY_ID = f"""
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY MAPE_ens_pct, id) AS rank
FROM (SELECT run_id, id, {GROUP_METRICS} FROM ({BLENDED_SCORES}) GROUP BY run_id, id)
"""

METRICS_BY_MONTH = (
    f"SELECT run_id, mes, {GROUP_METRICS} FROM ({BLENDED_SCORES}) GROUP BY run_id, mes"
)

CHAMPIONS = f"""
WITH ranked AS ({MODEL_METRICS})
SELECT run_id, w_hgb, 1 - w_hgb AS w_enet, winner.modelo AS chosen_global, saved.modelo AS model_name,
       saved.MAPE_pct, saved.MAE, saved.RMSE, saved.R2
FROM ({BLEND_WEIGHTS}) JOIN ranked winner USING (run_id) JOIN ranked saved USING (run_id)
WHERE winner.rank = 1 AND saved.modelo = CASE WHEN w_hgb = 1 THEN 'HGB' ELSE 'ElasticNet' END
"""

MODEL_SPECS = f"""
SELECT run_id,
       rtrim(coalesce(artifacts_dir, 'artifacts'), '/') || '/models/panel_best_model_' || model_name
           AS model_file,
       model_name, 'panel_training_script' AS source, {list(PANEL_FEATURES)} AS features,
       'preco_m2' AS target, MAPE_pct, MAE, RMSE, R2, candidates, chosen_global, w_hgb, w_enet
FROM ({CHAMPIONS})
JOIN (SELECT run_id, list(modelo ORDER BY rank) AS candidates FROM ({MODEL_METRICS}) GROUP BY run_id)
    USING (run_id)
LEFT JOIN training_runs USING (run_id)
"""

BLEND_WEIGHT_SEARCH = f"""
WITH traced AS (
    SELECT run_id, weight_pct::INT AS weight_pct,
           {error_aggregates("(weight_pct / 100 * y_pred_hgb + (1 - weight_pct / 100) * y_pred_enet)")}
    FROM (SELECT *, unnest(range(0, 101, 5)) AS weight_pct FROM ({VALID_SCORES})) GROUP BY 1, 2
), marked AS (
    SELECT *, MAPE_pct <= min(MAPE_pct) OVER (PARTITION BY run_id) * (1 + 1e-9) AS is_lowest FROM traced
)
SELECT * EXCLUDE (is_lowest),
       weight_pct = max(weight_pct) FILTER (is_lowest) OVER (PARTITION BY run_id) AS is_best
FROM marked
"""

BLEND_OUT_OF_SAMPLE = f"""
WITH counted AS ({VALID_SCORES}),
weights AS (
    SELECT months.run_id, months.mes, count(y_true) AS n_history,
           CASE WHEN {mape("y_pred_hgb")} > {mape("y_pred_enet")} THEN 0.6 ELSE 1 END::DOUBLE AS w_hgb
    FROM (SELECT DISTINCT run_id, mes FROM counted) months
    LEFT JOIN counted earlier ON earlier.run_id = months.run_id AND earlier.mes < months.mes
    GROUP BY 1, 2
)
SELECT run_id, mes, n_history, w_hgb, count(*) AS n_test, {mape("y_pred")} AS MAPE_ens_pct,
       avg(abs(y_true - y_pred)) AS MAE_ens
FROM (
    SELECT *, w_hgb * y_pred_hgb + (1 - w_hgb) * y_pred_enet AS y_pred
    FROM counted JOIN weights USING (run_id, mes)
) GROUP BY ALL
"""

WORST_PREDICTIONS = f"""
SELECT run_id, mes, row_number() OVER worst_first::INT AS rank, id, date, y_true, y_pred_ens, APE_ens_pct
FROM (SELECT *, {ape("y_pred_ens")} AS APE_ens_pct FROM ({BLENDED_SCORES}))
WINDOW worst_first AS (PARTITION BY run_id, mes ORDER BY APE_ens_pct DESC, id, date, y_true, y_pred_ens)
QUALIFY rank <= 10
"""

RUN_COMPARISON = f"""
WITH pairs AS (
    SELECT run_id,
           lag(run_id) OVER (PARTITION BY {label("offer")} ORDER BY started_at, run_id) AS previous_run_id
    FROM training_runs QUALIFY previous_run_id IS NOT NULL
), keyed AS (
    SELECT run_id, id, date, avg({ape("y_pred_ens")}) AS error FROM ({BLENDED_SCORES}) GROUP BY ALL
), common AS (
    SELECT pairs.run_id, own.error, earlier.error AS previous_error
    FROM pairs JOIN keyed own USING (run_id)
    JOIN keyed earlier ON earlier.run_id = previous_run_id AND earlier.id = own.id AND earlier.date = own.date
)
SELECT run_id, previous_run_id, count(error) AS n_common, avg(error) AS error_pct,
       avg(previous_error) AS previous_error_pct, count(*) FILTER (error < previous_error - 1e-9) AS n_better
FROM pairs LEFT JOIN common USING (run_id) GROUP BY ALL
"""

PREDICTION_INTERVALS = f"""
WITH long AS (
    SELECT *, greatest(abs(y_pred), 1e-8) AS size, abs(y_true - y_pred) / size AS miss
    FROM (
        SELECT *, date > quantile_disc(date, 0.5) OVER (PARTITION BY run_id) AS is_later
        FROM ({VALID_SCORES})
    ) UNPIVOT (y_pred FOR modelo IN (y_pred_hgb AS HGB, y_pred_enet AS ElasticNet))
), margins AS (
    SELECT run_id, modelo, list(miss ORDER BY miss)[least((9 * (count(*) + 1) + 9) // 10, count(*))] AS margin
    FROM long WHERE NOT is_later GROUP BY run_id, modelo
)
SELECT run_id, modelo, id, date, y_true, y_pred, margin, y_pred - margin * size AS lower_bound,
       y_pred + margin * size AS upper_bound, miss <= margin AS covered
FROM long JOIN margins USING (run_id, modelo) WHERE is_later
"""

CHAMPION_SIGNIFICANCE = f"""
WITH paired AS (
    SELECT run_id, id, {ape("y_pred_hgb", floor="pow(2, -52)")} - {ape("y_pred_enet", floor="pow(2, -52)")} AS d
    FROM ({VALID_SCORES})
), series AS (
    SELECT run_id, id, mean, count(*) AS n, sum(d - mean) AS deviation
    FROM (SELECT *, avg(d) OVER (PARTITION BY run_id) AS mean FROM paired) GROUP BY ALL
)
SELECT run_id, sum(n)::BIGINT AS n_test, count(*) AS n_series, mean AS difference_pct,
       sqrt(sum(deviation ** 2) * n_series / nullif(n_series - 1, 0)) / n_test AS std_error,
       CASE WHEN mean < -1.96 * std_error THEN 'HGB' WHEN mean > 1.96 * std_error THEN 'ElasticNet'
            ELSE 'undecided' END AS verdict
FROM series GROUP BY run_id, mean
"""

ERRORS_BY_PRICE_BAND = f"""
SELECT run_id, (1 + len(list_filter(edges, lambda edge: y_pred_ens > edge)))::INT AS band, count(*) AS n_test,
       avg(y_true) AS mean_true, avg(y_pred_ens) AS mean_pred,
       100 * sum(y_pred_ens - y_true) / nullif(sum(abs(y_true)), 0) AS bias_pct, avg(abs(y_true - y_pred_ens)) AS MAE
FROM ({BLENDED_SCORES})
JOIN (SELECT run_id, quantile_cont(y_pred_ens, [0.25, 0.5, 0.75]) AS edges FROM ({BLENDED_SCORES}) GROUP BY run_id)
    USING (run_id)
GROUP BY 1, 2
"""
