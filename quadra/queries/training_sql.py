"""DuckDB SQL equivalent of the only ``training`` query that does not require a fitted model."""

from quadra.queries.common_sql import metric_aggregates
from quadra.queries.features_sql import TEMPORAL_SPLIT

NAIVE_BASELINES = f"""
WITH levels AS (
    SELECT *, avg(CASE WHEN side = 'train' THEN ln(1 + y) END) OVER () AS pooled,
           avg(CASE WHEN side = 'train' THEN ln(1 + y) END) OVER (PARTITION BY id) AS own
    FROM ({TEMPORAL_SPLIT})
), forecasts AS (
    SELECT y, preco_m2_L1 AS last_value, (preco_m2_L1 + preco_m2_L2) / 2 AS two_lag_mean,
           exp(pooled) - 1 AS pooled_log_mean, exp(coalesce(own, pooled)) - 1 AS series_log_mean
    FROM levels WHERE side = 'test'
)
SELECT modelo, {metric_aggregates("y_pred", "y")}, count(*) AS n_test
FROM forecasts UNPIVOT (y_pred FOR modelo IN ("last_value", two_lag_mean, pooled_log_mean, series_log_mean))
GROUP BY modelo
"""
