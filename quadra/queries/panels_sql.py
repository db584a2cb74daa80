"""DuckDB reference SQL for the exact (non-approximate) queries in ``panels``."""

from quadra.queries.common_sql import render_each, finite_or_null, label
from quadra.queries.listings_sql import TYPED_LISTINGS
from quadra.schema import MEASURES

MEASURE_AVERAGES = render_each("avg(#) AS #", MEASURES)
DATED_LISTINGS = f"SELECT * FROM ({TYPED_LISTINGS}) WHERE date IS NOT NULL"
SALE_LISTINGS = f"{DATED_LISTINGS} AND offer = 'venda'"

SALE_PANEL = f"SELECT date, id, {MEASURE_AVERAGES} FROM ({SALE_LISTINGS}) GROUP BY ALL"

MONTH_END_RENT_PANEL = f"""
SELECT last_day(date) AS date, id, {MEASURE_AVERAGES} FROM ({DATED_LISTINGS}) WHERE offer = 'aluguel' GROUP BY 1, 2
"""

DATED_FEED_PANEL = f"""
SELECT date, id, {render_each("avg(#) AS #", ("preco_m2", "quartos", "banheiros"))}
FROM (
    SELECT date, finalidade, quartos, banheiros,
           CASE WHEN isfinite(area_m2) THEN {finite_or_null("preco / area_m2")} END AS preco_m2,
           CASE WHEN bairro IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY bairro NULLS LAST) - 1 END AS id
    FROM dated_listings
) WHERE date IS NOT NULL AND {label("finalidade")} = 'venda' GROUP BY ALL
"""

OFFER_PANELS = f"""
SELECT offer, date, id, count(*) AS n_listings, count(preco_m2) AS n_priced, {MEASURE_AVERAGES}
FROM ({DATED_LISTINGS}) WHERE offer != '' GROUP BY ALL
"""

RENTAL_YIELDS = f"""
SELECT *, CASE WHEN sale_m2 > 0 AND rent_m2 > 0 THEN 1200 * rent_m2 / sale_m2 END AS yield_pct
FROM (
    SELECT date, id, bairro,
           count(*) FILTER (offer = 'venda') AS n_sale, count(*) FILTER (offer = 'aluguel') AS n_rent,
           avg(preco_m2) FILTER (offer = 'venda') AS sale_m2,
           avg(preco_m2) FILTER (offer = 'aluguel') AS rent_m2
    FROM ({DATED_LISTINGS}) WHERE offer IN ('venda', 'aluguel') GROUP BY ALL
)
"""

PRICE_QUARTILES = f"""
WITH prices AS (SELECT date, id, preco_m2 FROM ({SALE_LISTINGS}) WHERE preco_m2 IS NOT NULL),
cells AS (
    SELECT date, id, count(*) AS n_priced, avg(preco_m2) AS mean_m2, quantile_cont(preco_m2, 0.25) AS q25_m2,
           quantile_cont(preco_m2, 0.5) AS median_m2, quantile_cont(preco_m2, 0.75) AS q75_m2
    FROM prices GROUP BY ALL
)
SELECT cells.*,
       count(*) FILTER (greatest(q25_m2 - preco_m2, preco_m2 - q75_m2) > 1.5 * (q75_m2 - q25_m2) + 1e-6)
           AS n_outliers
FROM cells JOIN prices USING (date, id) GROUP BY ALL
"""

PERIOD_ROLLUP = f"""
SELECT coalesce(id::VARCHAR, 'all') AS series, coalesce(quarter, year, 'all') AS period,
       count(*) AS n_listings, {MEASURE_AVERAGES}
FROM (
    SELECT *, year(date)::VARCHAR AS year, year(date) || '-Q' || quarter(date) AS quarter
    FROM ({SALE_LISTINGS})
) GROUP BY ROLLUP (id), ROLLUP (year, quarter) HAVING count(*) > 0
"""
