"""DuckDB reference SQL for the queries in ``refresh``, written as full rebuilds."""

from quadra.queries.common_sql import render_each
from quadra.queries.features_sql import FINITE_MEASURES, SERIES_WINDOW, lags
from quadra.queries.panels_sql import MEASURE_AVERAGES, SALE_LISTINGS
from quadra.schema import MEASURES

IS_SECOND_LOAD = "coalesce(coletado_em >= TIMESTAMP '2024-07-01', false)"

REFRESHED_PANEL = f"""
SELECT date, id, bairro, count(*) AS n_listings, {MEASURE_AVERAGES},
       CASE WHEN bool_and({IS_SECOND_LOAD}) THEN 'inserted' WHEN bool_or({IS_SECOND_LOAD}) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM ({SALE_LISTINGS}) GROUP BY date, id, bairro
"""

STABLE_IDS = f"""
SELECT bairro, row_number() OVER (ORDER BY is_new, bairro) - 1 AS id, is_new,
       row_number() OVER (ORDER BY bairro) - 1 AS rebuilt_id
FROM (SELECT bairro, bool_and({IS_SECOND_LOAD}) AS is_new FROM listings WHERE bairro IS NOT NULL GROUP BY 1)
"""

UPSERTED_PANEL = f"""
SELECT date, id, {FINITE_MEASURES}, update_no,
       CASE WHEN update_no IS NULL THEN 'kept'
            WHEN bool_or(update_no IS NULL) OVER (PARTITION BY date, id) THEN 'updated'
            ELSE 'inserted' END AS change
FROM (FROM price_panel UNION ALL BY NAME FROM panel_updates)
QUALIFY row_number() OVER (PARTITION BY date, id ORDER BY update_no DESC NULLS LAST) = 1
"""

REFRESHED_FEATURES = f"""
SELECT id, date, count(update_no) OVER (series ROWS 2 PRECEDING) > 0 AS refreshed,
       {render_each("#", MEASURES)}, {lags(MEASURES)}
FROM ({UPSERTED_PANEL}) {SERIES_WINDOW}
"""
