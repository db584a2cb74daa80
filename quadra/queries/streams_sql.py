"""DuckDB reference SQL for the output of the jobs in ``streams`` once all input has been processed."""

from quadra.queries.common_sql import render_each, mape
from quadra.queries.evaluation_sql import IS_VALID_SCORE
from quadra.queries.refresh_sql import REFRESHED_FEATURES, REFRESHED_PANEL

MODELS = ("hgb", "enet")

NAMED_SALE_PANEL = f"SELECT * EXCLUDE (change) FROM ({REFRESHED_PANEL})"

LATEST_FEATURES = f"""
SELECT * EXCLUDE (refreshed) FROM ({REFRESHED_FEATURES}) QUALIFY date = max(date) OVER (PARTITION BY id)
"""

MONTHLY_MODEL_ERRORS = f"""
SELECT *, CASE MAPE_hgb_pct <= MAPE_enet_pct WHEN true THEN 'HGB' WHEN false THEN 'ElasticNet' END AS leader
FROM (
    SELECT run_id, strftime(date, '%Y-%m') AS mes, count(y) AS n_test, count(*) - count(y) AS n_skipped,
           {render_each(mape("y_pred_#", "y") + " AS MAPE_#_pct", MODELS)},
           {render_each("avg(abs(y - y_pred_#)) AS MAE_#", MODELS)},
           {render_each("sqrt(avg((y - y_pred_#) ** 2)) AS RMSE_#", MODELS)}
    FROM (SELECT *, CASE WHEN {IS_VALID_SCORE} THEN y_true END AS y FROM holdout_scores) GROUP BY 1, 2
)
"""
