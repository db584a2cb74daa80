"""Check that series coverage matches the row counts of the full feature set without shuffling feature values."""

import math
from datetime import date
from unittest.mock import Mock

import pytest

from quadra.operators import features, ordering
from quadra.operators.series import series_coverage
from quadra.runtime import MAX_GROUP_ROWS_KEY
from tests.support import assert_same_rows, get_executed_plan, settings

SCHEMA = "id bigint, date date, preco_m2 double, vagas double, note string"


def make_row(
    series_id: int | None, month: int | None, day=1, price=100.0, vagas=1.0, note="ok"
) -> tuple:
    return series_id, month and date(2024, month, day), price, vagas, note


def test_coverage_prunes_measures_and_preaggregates_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(
        features, "with_lookback", lookback_spy := Mock(wraps=features.with_lookback)
    )
    panel_df = spark.createDataFrame(
        [make_row(1, month, price=100.5 * month) for month in range(1, 13)], SCHEMA
    )
    plan = get_executed_plan(series_coverage(panel_df))
    assert (
        plan.count("Exchange") == 1 and "partial_sum" in plan and "Window" not in plan
    )
    shuffle_input_df = lookback_spy.call_args.args[0]
    assert not {"vagas", "note"} & set(shuffle_input_df.columns)
    assert shuffle_input_df.select("preco_m2").distinct().count() == 1


@pytest.mark.parametrize("max_group_rows", [4, 1000])
def test_coverage_handles_null_keys_duplicates_and_missing_values(
    spark, max_group_rows
):
    rows = [
        # A missing measure also invalidates the next two rows; a null note invalidates only its own row.
        *[
            make_row(1, 1),
            make_row(1, 2, vagas=math.nan),
            make_row(1, 3),
            make_row(1, 4),
            make_row(1, 5, note=None),
            make_row(1, 6),
        ],
        *[
            make_row(2, 1),
            make_row(2, 1),
            make_row(2, 1, day=20, price=-1.0),
            make_row(2, 5, price=-0.5),
            make_row(2, 8),
            make_row(2, None),
        ],
        *[
            make_row(None, 1, price=math.inf),
            make_row(None, 3),
            make_row(None, 4),
            make_row(None, 12, price=-7.0),
        ],
        make_row(3, None),
        make_row(4, 7, price=None),
    ]
    with settings(spark, {MAX_GROUP_ROWS_KEY: max_group_rows}):
        coverage_df = series_coverage(
            spark.createDataFrame(rows, SCHEMA).coalesce(2), fraction=0.5
        )
    assert_same_rows(
        coverage_df,
        [
            (1, date(2024, 1, 1), date(2024, 6, 1), 6, 0, 0, 0, 1, 0, 5),
            (2, date(2024, 1, 1), date(2024, 8, 1), 6, 5, 3, 1, 1, 1, 3),
            (None, date(2024, 1, 1), date(2024, 12, 1), 4, 8, 7, 0, 0, 0, 4),
            (3, None, None, 1, 0, 0, 0, 0, 0, 1),
            (4, date(2024, 7, 1), date(2024, 7, 1), 1, 0, 0, 0, 0, 0, 1),
        ],
    )


def test_skewed_series_is_sorted_across_multiple_partitions(spark, monkeypatch):
    monkeypatch.setattr(
        ordering, "materialize", materialize_spy := Mock(wraps=ordering.materialize)
    )
    with settings(spark, {MAX_GROUP_ROWS_KEY: 4}):
        series_coverage(
            spark.createDataFrame([make_row(1, 1, day) for day in range(1, 32)], SCHEMA)
        )
    assert materialize_spy.call_args.args[0].rdd.getNumPartitions() > 1


def test_coverage_is_empty_for_empty_panel(spark):
    assert series_coverage(spark.createDataFrame([], SCHEMA)).collect() == []
