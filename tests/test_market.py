"""Test the hedonic regression against OLS on demeaned data, and the market metrics against hand-computed cases."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from quadra.models.hedonic import estimate_attribute_premiums
from quadra.operators.series import market_price_index, detect_price_spikes
from quadra.operators.sightings import (
    asking_price_changes,
    collection_delays,
    build_deduplicated_panel,
)
from quadra.queries import listings_sql, market, panels_sql
from quadra.schema import ROOM_MEASURES
from tests.support import assert_same_rows, run_sql_to_pandas

LISTINGS_SCHEMA = "anuncio_id int, finalidade string, bairro string, ano int, mes int, preco double, area_m2 double, vagas int"


def create_panel_df(spark, prices: dict[int, list]):
    rows = [
        (key, date(2024, month, 1), price)
        for key, series in prices.items()
        for month, price in enumerate(series, 1)
    ]
    return spark.createDataFrame(rows, "id int, date date, preco_m2 double")


def test_attribute_premiums(spark, tables):
    rows = run_sql_to_pandas(
        f"SELECT * EXCLUDE (raw, anuncio_id, coletado_em) FROM ({panels_sql.SALE_LISTINGS})",
        tables,
    )
    rows = rows[(rows.area_m2 > 0) & (rows.preco_m2 > 0)]
    rooms = rows[list(ROOM_MEASURES)]
    missing_indicators = rooms.isna().astype(float).add_suffix("_unknown")
    log_area = np.log(rows.area_m2).rename("log_area")
    terms = pd.concat(
        [log_area, rooms.fillna(0), missing_indicators, np.log(rows.preco_m2)], axis=1
    )
    groups = terms.groupby([rows.date, rows.id])
    demeaned = (terms - groups.transform("mean")).to_numpy()
    x, z = demeaned[:, :-1], demeaned[:, -1]

    coefficients, (rss,), *_ = np.linalg.lstsq(x, z)
    std_errors = np.sqrt(
        rss / (len(z) - groups.ngroups - 9) * np.diag(np.linalg.inv(x.T @ x))
    )
    counts = (
        len(z),
        groups.ngroups,
        len(run_sql_to_pandas(listings_sql.CLEAN_LISTINGS, tables)) - len(z),
    )
    expected = [(*row, *counts) for row in zip(terms.columns, coefficients, std_errors)]
    assert_same_rows(market.attribute_premiums(spark, tables), expected, 1e-7)


def test_premiums_control_for_neighbourhood(spark):
    # Each parking space adds 10% in both neighbourhoods, and the expensive neighbourhood has more spaces.
    rows = [(1, "Venda", "A", 2024, 1, 100 * 1.1**n, 50.0, n) for n in (0, 1, 1)]
    rows += [(2, "Venda", None, 2024, 1, 900 * 1.1**n, 80.0, n) for n in (3, 4, 21)]
    rows += [
        (3, "Venda", "A", 2024, month, price, 50.0, None)
        for month, price in [(1, 200.0), (1, 0.0), (13, 9.0)]
    ]
    actual = estimate_attribute_premiums(
        spark.createDataFrame(rows, LISTINGS_SCHEMA)
    ).drop("std_error")
    effects = [("log_area", None), ("vagas", np.log(1.1)), ("vagas_unknown", np.log(2))]
    assert_same_rows(actual, [(*effect, 7, 2, 2) for effect in effects])


def test_empty_input_yields_null_premiums(spark):
    expected = [
        (name, None, None, 0, 0, 0) for name in ("log_area", "vagas", "vagas_unknown")
    ]
    assert_same_rows(
        estimate_attribute_premiums(spark.createDataFrame([], LISTINGS_SCHEMA)),
        expected,
    )


def create_sale_listings_df(spark, rows: list[tuple]):
    """Create January 2024 sale listings from (ad ID, price, collection timestamp) tuples."""
    listings = [
        (ad_id, "Venda", "A", 2024, 1, price, 1.0, None, collected_at)
        for ad_id, price, collected_at in rows
    ]
    return spark.createDataFrame(
        listings, f"{LISTINGS_SCHEMA}, coletado_em timestamp_ntz"
    )


def test_price_changes_compare_first_and_last_observations(spark):
    first, middle, last = (datetime(2024, 1, day) for day in (1, 11, 31))
    rows = [
        (1, 100.0, first),
        (1, 999.0, middle),
        (1, 50.0, last),
        (2, 100.0, first),
        (2, 800.0, middle),
    ]
    rows += [(3, 70.0, first), (3, 70.0, first), (3, 0.0, last), (None, 5.0, first)]
    assert_same_rows(
        asking_price_changes(create_sale_listings_df(spark, rows)),
        [(date(2024, 1, 1), 3, 2, 1, 1, 100.0, 20.0)],
    )


def test_collection_delays_cumulative_mean_ends_at_monthly_mean(spark):
    rows = [
        (1, 10.0, None),
        (2, 30.0, datetime(2023, 12, 5)),
        (3, None, datetime(2024, 1, 9)),
    ]
    actual = collection_delays(
        create_sale_listings_df(spark, [*rows, (4, 50.0, datetime(2024, 3, 1))])
    )
    assert_same_rows(
        actual.drop("date"), [(0, 3, 75.0, 20.0, 50.0), (2, 1, 100.0, 30.0, 0.0)]
    )


def test_deduplicates_by_ad_id_and_counts_null_ids_separately(spark):
    observations = [
        (7, 10.0),
        (7, 20.0),
        (7, None),
        (8, 30.0),
        (None, 60.0),
        (None, 75.0),
    ]
    listings = spark.createDataFrame(
        [
            (ad_id, "Venda", "A", 2024, 1, price, 1.0, None)
            for ad_id, price in observations
        ],
        LISTINGS_SCHEMA,
    )
    assert_same_rows(
        build_deduplicated_panel(listings), [(date(2024, 1, 1), 0, 6, 4, 45.0, None)]
    )


def test_new_neighbourhood_changes_mean_but_not_price_index(spark):
    index = market_price_index(
        create_panel_df(spark, {1: [100.0, 110.0, 110.0], 2: [None, 890.0, 3560.0]})
    ).orderBy("date")
    means, levels = zip(*index.select("mean_m2", "price_index").collect())
    assert (means, levels) == ((100, 500, 1835), pytest.approx((100, 110, 220)))


def test_spike_detection_ignores_level_shifts(spark):
    panel = create_panel_df(
        spark,
        {
            1: [10.0, 10.0, 40.0, 40.0],
            2: [10.0, None, 40.0, 10.0],
            3: [90.0, 10.0, 40.0, 400.0],
        },
    )
    assert_same_rows(
        detect_price_spikes(panel).select("id", "preco_m2", "ratio"),
        [(2, 40.0, 4.0), (3, 10.0, 1 / 6)],
    )
