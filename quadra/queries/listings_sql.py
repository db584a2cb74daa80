"""DuckDB reference SQL for the queries in ``listings``."""

from quadra.queries.common_sql import render_each, finite_or_null, label, parse_number
from quadra.schema import NUMERIC_FIELDS

NEIGHBOURHOOD_IDS = """
SELECT CASE WHEN bairro IS NULL THEN -1 ELSE row_number() OVER (ORDER BY bairro NULLS LAST) - 1 END AS id,
       bairro, count(*) AS n_listings
FROM listings GROUP BY bairro
"""

TYPED_LISTINGS = f"""
WITH numbers AS (
    SELECT listings AS raw, anuncio_id, coletado_em, bairro, {label("finalidade")} AS offer,
           {render_each(parse_number("listings.#") + " AS #", NUMERIC_FIELDS)}
    FROM listings
), months AS (
    SELECT *, trunc(coalesce(ano, 1970)) AS y, trunc(coalesce(mes, 1)) AS m FROM numbers
)
SELECT months.* EXCLUDE (y, m), {finite_or_null("preco / area_m2")} AS preco_m2,
       CASE WHEN m BETWEEN 1 AND 12 AND y * 100 + m BETWEEN 167710 AND 226204
            THEN make_date(y::INT, m::INT, 1) END AS date,
       coalesce(ids.id, -1) AS id
FROM months LEFT JOIN ({NEIGHBOURHOOD_IDS}) ids USING (bairro)
"""

CLEAN_LISTINGS = f"""
SELECT anuncio_id, bairro, {render_each("#", NUMERIC_FIELDS)}, preco_m2, date, id
FROM ({TYPED_LISTINGS}) WHERE offer = 'venda'
"""

FLAT_LISTINGS = f"""
SELECT anuncio_id, coletado_em, finalidade, bairro, {render_each("#", NUMERIC_FIELDS)},
       endereco.rua AS endereco_rua, endereco.numero AS endereco_numero,
       endereco.geo.lat AS endereco_geo_lat, endereco.geo.lon AS endereco_geo_lon, tags, descricao
FROM listings
"""

LISTING_PROBLEMS = f"""
SELECT anuncio_id, {render_each("raw.# AS #", ("finalidade", "bairro", "preco", "area_m2", "ano", "mes"))}, problems
FROM (
    SELECT anuncio_id, raw, list_filter([
        CASE WHEN coalesce(offer, '') = '' THEN 'no_offer' END,
        CASE WHEN bairro IS NULL THEN 'no_bairro' END,
        CASE WHEN ano IS NULL THEN 'default_year' END,
        CASE WHEN mes IS NULL THEN 'default_month' END,
        CASE WHEN date IS NULL THEN 'bad_month' END,
        CASE WHEN preco IS NULL THEN 'no_price' END,
        CASE WHEN area_m2 IS NULL OR area_m2 = 0 THEN 'no_area' END,
        CASE WHEN preco_m2 <= 0 THEN 'not_positive' END
    ], lambda problem: problem IS NOT NULL) AS problems
    FROM ({TYPED_LISTINGS})
) WHERE len(problems) > 0
"""

FIELD_QUALITY = f"""
SELECT coalesce(strftime(coletado_em, '%Y-%m'), 'unknown') AS collected, field, count(*) AS n_rows,
       count(*) FILTER (text IS NULL) AS n_null,
       count(*) FILTER (text IS NOT NULL AND x IS NULL) AS n_unreadable,
       count(*) FILTER (x < 0) AS n_negative, count(*) FILTER (x = 0) AS n_zero,
       count(*) FILTER (x > 0) AS n_positive, min(x) AS lowest, max(x) AS highest
FROM (
    SELECT *, {parse_number("text")} AS x
    FROM listings UNPIVOT INCLUDE NULLS (text FOR field IN ({render_each("#", NUMERIC_FIELDS)}))
) GROUP BY ALL
"""
