"""DuckDB reference SQL for the exact (non-approximate) queries in ``features``."""

from collections.abc import Iterable

from quadra.operators.features import PANEL_FEATURES, DEFAULT_LAG_SPEC
from quadra.queries.common_sql import render_each, finite_or_null
from quadra.schema import MEASURES

UNIT_MEASURES = ("preco_m2", "quartos", "vagas", "area_m2")
FINITE_MEASURES = render_each(finite_or_null("#") + " AS #", MEASURES)


def lags(
    measures: Iterable[str], window_frame: str = "2 PRECEDING AND CURRENT ROW"
) -> str:
    """Return lag and moving average expressions for each measure, over a window named ``series``."""
    moving_average = f"avg(#) OVER (series ROWS BETWEEN {window_frame}) AS #_MA3"
    return render_each(
        f"lag(#, 1) OVER series AS #_L1, lag(#, 2) OVER series AS #_L2, {moving_average}",
        measures,
    )


def first_seen_ids_sql(key_col: str) -> str:
    """Return SQL that assigns ids to the external panel's ``key_col`` values in order of first appearance."""
    return f"""
        SELECT {key_col}, row_number() OVER (ORDER BY min(linha)) - 1 AS id
        FROM unit_panel WHERE {key_col} IS NOT NULL GROUP BY {key_col}"""


def temporal_split_sql(source_sql: str, train_pct: int = 80) -> str:
    """Return SQL that adds ``cutoff`` and ``side`` to a query of complete rows with ``date`` and ``y`` columns."""
    return f"""
        WITH complete AS ({source_sql}),
        dates AS (
            SELECT list(date ORDER BY date) AS days, {train_pct} * (count(*) - 1) AS position FROM complete
        ),
        cut AS (
            SELECT days[position // 100 + 1] AS low, days[(position + 99) // 100 + 1] AS high,
                   low + ((high - low) * (position % 100) // 100)::INT AS day
            FROM dates
        )
        SELECT *, (SELECT day FROM cut) AS cutoff,
               CASE WHEN date > (SELECT day FROM cut) THEN 'test' WHEN y > -1 THEN 'train' ELSE 'rejected' END
                   AS side
        FROM complete"""


FINITE_PANEL = f"SELECT id, date, {FINITE_MEASURES} FROM price_panel"
SERIES_WINDOW = "WINDOW series AS (PARTITION BY id ORDER BY date)"

FIRST_SEEN_IDS = f"""
SELECT linha, unidade, coalesce(id, -1) AS id
FROM unit_panel LEFT JOIN ({first_seen_ids_sql("unidade")}) USING (unidade)
"""

NORMALIZED_PANEL = f"""
SELECT *, {finite_or_null("preco / area_m2")} AS preco_m2
FROM (
    SELECT linha, TRY_CAST(u.date AS DATE) AS date, unidade, bairro,
           {render_each(finite_or_null("#") + " AS #", ("preco", "area_m2", "quartos", "vagas"))},
           andar, mobiliado, obs, coalesce(id, -1) AS id
    FROM unit_panel u LEFT JOIN ({first_seen_ids_sql("bairro")}) USING (bairro)
    WHERE u.date IS NULL OR (length(u.date) = 10 AND TRY_CAST(u.date AS DATE)::VARCHAR = u.date)
)
"""

TEMPORAL_FEATURES = f"SELECT *, {lags(MEASURES)} FROM ({FINITE_PANEL}) {SERIES_WINDOW}"

PAST_ONLY_FEATURES = f"SELECT *, {lags(MEASURES, '3 PRECEDING AND 1 PRECEDING')} FROM ({FINITE_PANEL}) {SERIES_WINDOW}"

TRAINING_MATRIX = f"""
SELECT linha, id, date, preco_m2 AS y, preco, area_m2, quartos, vagas, andar::DOUBLE AS andar,
       {render_each("#", DEFAULT_LAG_SPEC.names(UNIT_MEASURES))}
FROM (
    SELECT *, {lags(UNIT_MEASURES)} FROM ({NORMALIZED_PANEL})
    WINDOW series AS (PARTITION BY id ORDER BY date NULLS LAST, linha)
) WHERE COLUMNS(*) IS NOT NULL
"""

COMPLETE_ROWS = f"SELECT * RENAME (preco_m2 AS y) FROM ({TEMPORAL_FEATURES}) WHERE COLUMNS(*) IS NOT NULL"

TEMPORAL_SPLIT = f"""
SELECT id, date, side, cutoff, y, {render_each("#", PANEL_FEATURES)} FROM ({temporal_split_sql(COMPLETE_ROWS)})
"""

TRAIN_STATISTICS = f"""
SELECT {render_each("median(#) AS median_#", PANEL_FEATURES)},
       {render_each("coalesce(nullif(quantile_cont(#, 0.75) - quantile_cont(#, 0.25), 0), 1) AS range_#", PANEL_FEATURES)}
FROM ({TEMPORAL_SPLIT}) WHERE side = 'train'
"""

FEATURES_WITH_STATISTICS = f"SELECT *, (SELECT s FROM ({TRAIN_STATISTICS}) s) AS train FROM ({TEMPORAL_FEATURES})"

IMPUTED_FEATURES = f"""
SELECT id, date, {render_each("(# IS NULL)::INT", PANEL_FEATURES, " + ")} AS n_imputed,
       {render_each("coalesce(#, train.median_#) AS #", PANEL_FEATURES)}
FROM ({FEATURES_WITH_STATISTICS})
"""

SCALED_FEATURES = f"""
SELECT id, date, {render_each("coalesce((# - train.median_#) / train.range_#, 0) AS #", PANEL_FEATURES)}
FROM ({FEATURES_WITH_STATISTICS})
"""

PRICE_GROWTH = """
WITH used AS (
    SELECT id, date, preco_m2, year(date) * 12 + month(date) AS month
    FROM price_panel WHERE isfinite(preco_m2) AND preco_m2 > 0
    QUALIFY date = max(date) OVER (PARTITION BY id, month)
)
SELECT now.id, now.date, now.preco_m2,
       100 * (now.preco_m2 / month_ago.preco_m2 - 1) AS mom_pct,
       100 * (now.preco_m2 / year_ago.preco_m2 - 1) AS yoy_pct,
       100 * now.preco_m2 / arg_min(now.preco_m2, now.date) OVER (PARTITION BY now.id) AS price_index
FROM used now
LEFT JOIN used month_ago ON month_ago.id = now.id AND month_ago.month = now.month - 1
LEFT JOIN used year_ago ON year_ago.id = now.id AND year_ago.month = now.month - 12
"""

CALENDAR_FEATURES = f"""
WITH seen AS (
    SELECT id, date_trunc('month', p.date)::DATE AS date, first(preco_m2 ORDER BY p.date DESC) AS preco_m2
    FROM ({FINITE_PANEL}) p GROUP BY 1, 2
), months AS (
    SELECT id, unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
    FROM seen GROUP BY id
)
SELECT *, {lags(["preco_m2"])}
FROM (SELECT id, date, seen.id IS NOT NULL AS observed, preco_m2 FROM months LEFT JOIN seen USING (id, date))
{SERIES_WINDOW}
"""

SERIES_COVERAGE = f"""
SELECT id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows,
       date_diff('month', min(date), max(date)) + 1 - count(DISTINCT date_trunc('month', date))
           AS n_missing_months,
       greatest(max(step) - 1, 0) AS longest_gap,
       {render_each("count(*) FILTER (side = '#') AS n_#", ("train", "test", "rejected"))},
       count(*) FILTER (side IS NULL) AS n_incomplete
FROM (SELECT id, date, date_diff('month', lag(date) OVER series, date) AS step FROM price_panel {SERIES_WINDOW})
LEFT JOIN ({TEMPORAL_SPLIT}) USING (id, date)
GROUP BY id
"""

FEATURE_DRIFT = f"""
WITH long AS (FROM ({TEMPORAL_SPLIT}) UNPIVOT (x FOR feature IN ({render_each("#", PANEL_FEATURES)}))),
trained AS (
    SELECT feature, median(x) AS train_median, min(x) AS lowest, max(x) AS highest,
           coalesce(nullif(quantile_cont(x, 0.75) - quantile_cont(x, 0.25), 0), 1) AS train_range
    FROM long WHERE side = 'train' GROUP BY feature
)
SELECT feature, strftime(date, '%Y-%m') AS mes, count(*) AS n_test, train_median, train_range,
       median(x) AS test_median, (median(x) - train_median) / train_range AS shift,
       count(*) FILTER (x < lowest - 1e-6 OR x > highest + 1e-6) AS n_outside
FROM long JOIN trained USING (feature) WHERE side = 'test' GROUP BY feature, mes, train_median, train_range
"""

LEAKAGE_AUDIT = f"""
SELECT feature, count(*) AS n_train,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, ln(1 + y)) END AS log_correlation,
       count(*) FILTER (abs(x - y) <= 1e-6 * greatest(abs(y), 1)) AS n_equal
FROM (
    SELECT *, 3 * preco_m2_MA3 - preco_m2_L1 - preco_m2_L2 AS reconstruction
    FROM ({TEMPORAL_SPLIT}) WHERE side = 'train'
) UNPIVOT (x FOR feature IN ({render_each("#", PANEL_FEATURES)}, reconstruction))
GROUP BY feature
"""

SPLIT_BY_COLLECTION_TIME = """
WITH times AS (
    SELECT list(epoch_us(coletado_em) ORDER BY coletado_em) AS micros, 8 * (count(*) - 1) AS position
    FROM listings WHERE coletado_em IS NOT NULL
), cut AS (
    SELECT micros[position // 10 + 1] AS low, micros[(position + 9) // 10 + 1] AS high,
           low + (high - low) * (position % 10) // 10 AS boundary
    FROM times
)
SELECT anuncio_id, coletado_em,
       CASE epoch_us(coletado_em) > (SELECT boundary FROM cut)
           WHEN true THEN 'test' WHEN false THEN 'train' END AS side,
       (SELECT make_timestamp((boundary + 500000) // 1000000 * 1000000) FROM cut) AS cutoff
FROM listings
"""
