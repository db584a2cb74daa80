"""DuckDB reference SQL for the queries in ``market`` that do not fit a regression."""

from quadra.queries.features_sql import PRICE_GROWTH, SERIES_WINDOW
from quadra.queries.listings_sql import TYPED_LISTINGS
from quadra.queries.panels_sql import MEASURE_AVERAGES, SALE_LISTINGS

DEDUPLICATED_PANEL = f"""
WITH numbered AS (
    SELECT *, CASE WHEN anuncio_id IS NULL THEN row_number() OVER () END AS stand_in FROM ({SALE_LISTINGS})
), ads AS (
    SELECT date, id, count(*) AS n, {MEASURE_AVERAGES} FROM numbered GROUP BY date, id, anuncio_id, stand_in
)
SELECT date, id, sum(n)::BIGINT AS n_listings, count(*) AS n_ads, {MEASURE_AVERAGES} FROM ads GROUP BY date, id
"""

ASKING_PRICE_CHANGES = f"""
WITH ads AS (
    SELECT min(coletado_em) AS first_time, max(coletado_em) AS last_time, last_time > first_time AS again,
           first(preco ORDER BY coletado_em, preco) AS first_price,
           last(preco ORDER BY coletado_em, preco) AS last_price
    FROM ({TYPED_LISTINGS})
    WHERE offer = 'venda' AND preco > 0 AND anuncio_id IS NOT NULL AND coletado_em IS NOT NULL
    GROUP BY anuncio_id
)
SELECT date_trunc('month', first_time)::DATE AS date, count(*) AS n_ads, count(*) FILTER (again) AS n_seen_again,
       count(*) FILTER (again AND last_price < first_price) AS n_cut,
       count(*) FILTER (again AND last_price > first_price) AS n_raised,
       100 * (exp(avg(ln(last_price / first_price)) FILTER (again)) - 1) AS change_pct,
       avg(last_time::DATE - first_time::DATE) FILTER (again) AS mean_days
FROM ads GROUP BY 1
"""

COLLECTION_DELAYS = f"""
WITH sales AS (
    SELECT date, preco_m2, greatest(coalesce(date_diff('month', date, coletado_em), 0), 0)::INT AS delay
    FROM ({SALE_LISTINGS})
)
SELECT date, delay_months, count(*) FILTER (delay = delay_months) AS n_listings,
       100 * count(*) FILTER (delay <= delay_months) / count(*) AS known_pct,
       avg(preco_m2) FILTER (delay <= delay_months) AS known_m2,
       100 * (avg(preco_m2) / nullif(known_m2, 0) - 1) AS revision_pct
FROM (SELECT DISTINCT date, delay AS delay_months FROM sales) JOIN sales USING (date) GROUP BY date, delay_months
"""

MARKET_PRICE_INDEX = f"""
SELECT date, n_series, n_matched, mean_m2, 100 * (exp(step) - 1) AS change_pct,
       100 * exp(sum(coalesce(step, 0)) OVER (ORDER BY date)) AS price_index
FROM (
    SELECT date_trunc('month', date)::DATE AS date, count(*) AS n_series, count(mom_pct) AS n_matched,
           avg(preco_m2) AS mean_m2, avg(ln(1 + mom_pct / 100)) AS step
    FROM ({PRICE_GROWTH}) GROUP BY 1
)
"""

PRICE_SPIKES = f"""
SELECT id, date, preco_m2, lag(preco_m2) OVER series AS previous_m2, lead(preco_m2) OVER series AS next_m2,
       preco_m2 / sqrt(previous_m2 * next_m2) AS ratio
FROM ({PRICE_GROWTH}) {SERIES_WINDOW}
QUALIFY (preco_m2 > 1.5 * previous_m2 AND preco_m2 > 1.5 * next_m2)
     OR (previous_m2 > 1.5 * preco_m2 AND next_m2 > 1.5 * preco_m2)
"""
