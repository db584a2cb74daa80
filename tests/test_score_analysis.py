"""Tests for the score analysis operators, using hand-computed expected values."""

from quadra.operators.score_analysis import champion_significance, errors_by_price_band
from tests.support import assert_same_rows

SCORES_SCHEMA = (
    "run_id int, id int, y_true double, y_pred_hgb double, y_pred_enet double"
)


def test_champion_is_significant_only_when_consistent_across_series(spark):
    # HGB error minus ElasticNet error is -9 and -11 percentage points in run 1, and 10 and -30 in run 2.
    rows = [
        (1, 1, 100.0, 101.0, 110.0),
        (1, 2, 100.0, 99.0, 88.0),
        (2, 1, 100.0, 120.0, 110.0),
    ]
    rows += [
        (2, 2, 100.0, 100.0, 130.0),
        (3, 1, 100.0, 150.0, 100.0),
        (3, 1, 100.0, None, 100.0),
    ]
    expected = [
        (1, 2, 2, -10.0, 1.0, "HGB"),
        (2, 2, 2, -10.0, 20.0, "undecided"),
        (3, 1, 1, 50.0, None, "undecided"),
    ]
    assert_same_rows(
        champion_significance(spark.createDataFrame(rows, SCORES_SCHEMA)), expected
    )


def test_price_bands_show_overpredicted_low_and_underpredicted_high_prices(spark):
    pairs = [(80.0, 100.0), (120.0, 140.0), (400.0, 300.0), (600.0, 650.0)]
    scores_df = spark.createDataFrame(
        [(1, 1, actual, predicted, predicted) for actual, predicted in pairs],
        SCORES_SCHEMA,
    )
    expected = [
        (1, 1, 2, 100.0, 120.0, 20.0, 20.0),
        (1, 2, 2, 500.0, 475.0, -5.0, 75.0),
    ]
    assert_same_rows(errors_by_price_band(scores_df, bands=2), expected)
