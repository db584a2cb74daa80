"""The sketch-based queries match the exact results within their stated error bounds."""

import numpy as np

from quadra.operators.features import PANEL_FEATURES
from quadra.queries import features, features_sql, panels, panels_sql
from tests.support import run_sql_to_pandas

SALES_SQL = f"""
SELECT date, id, bairro, anuncio_id, preco_m2, year(date) AS year, year(date) * 12 + month(date) AS month
FROM ({panels_sql.SALE_LISTINGS})
"""


def assert_within_rank_error(
    estimates, values, probabilities, rank_error: float
) -> None:
    rank_error += 2 / len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        low, high = np.quantile(
            values, np.clip([probability - rank_error, probability + rank_error], 0, 1)
        )
        assert low <= estimate <= high


def test_approx_scaler_stats(spark, tables):
    train = run_sql_to_pandas(
        f"{features_sql.TEMPORAL_SPLIT} WHERE side = 'train'", tables
    )
    rows = features.approx_scaler_stats(spark, tables).collect()
    assert sorted(row.feature for row in rows) == sorted(PANEL_FEATURES)
    for row in rows:
        assert (row.n_train, row.divisor) == (len(train), (row.q75 - row.q25) or 1)
        assert_within_rank_error(
            [row.q25, row.median, row.q75], train[row.feature], [0.25, 0.5, 0.75], 0.001
        )


def test_approx_price_quantiles(spark, tables):
    sales = run_sql_to_pandas(f"{SALES_SQL} WHERE preco_m2 IS NOT NULL", tables)
    groups = {
        (str(series_id), year): rows
        for (series_id, year), rows in sales.groupby(["id", "year"])
    }
    groups |= {("all", year): rows for year, rows in sales.groupby("year")}
    rows = panels.approx_price_quantiles(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for series_id, year, n_priced, *estimates in rows:
        assert n_priced == len(groups[series_id, year])
        assert_within_rank_error(
            estimates, groups[series_id, year].preco_m2, [0.1, 0.5, 0.9], 0.01
        )


def test_approx_market_coverage(spark, tables):
    sales = run_sql_to_pandas(SALES_SQL, tables)
    rows = panels.approx_market_coverage(spark, tables).collect()
    assert sorted(row.date for row in rows) == sorted(set(sales.date))
    for date, n_listings, *estimates in rows:
        current_month = sales[sales.date == date]
        trailing_year = sales[
            (current_month.month.iloc[0] - sales.month).between(0, 11)
        ]
        exact = (
            current_month.anuncio_id.nunique(),
            current_month.bairro.nunique(),
            trailing_year.anuncio_id.nunique(),
        )
        assert n_listings == len(current_month)
        for estimate, count in zip(estimates, exact, strict=True):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)
