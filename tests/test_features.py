"""Hand-computed test cases for ID encoding, normalization, lag features, the temporal split and the scaler."""

from datetime import date, timedelta

import pytest

from quadra.models.scaling import Scaler, approximate_quartiles, fit_scaler
from quadra.operators.aliases import build_neighbourhood_aliases
from quadra.operators.categories import (
    build_sorted_dictionary,
    with_first_seen_ids,
    with_ids,
)
from quadra.operators.features import (
    PANEL_FEATURES,
    LagSpec,
    build_training_matrix,
    with_temporal_features,
)
from quadra.operators.flatten import flatten_records
from quadra.operators.split import temporal_split
from quadra.operators.timeline import split_by_time
from quadra.schema import PANEL_SCHEMA, InputError
from tests.support import assert_same_rows, settings

PRICES_SCHEMA = "id bigint, date date, preco_m2 double"


def month(number: int) -> date:
    return date(2024, number, 1)


@pytest.fixture
def gappy(spark):
    prices = {
        0: {1: 100.0, 2: 110.0, 4: 130.0, 5: 160.0},
        1: {1: 200.0, 2: None, 3: 220.0, 4: 240.0},
        2: {1: 50.0},
    }
    return spark.createDataFrame(
        [(s, month(m), p) for s, series in prices.items() for m, p in series.items()],
        PRICES_SCHEMA,
    )


def test_sorted_and_first_seen_ids(spark):
    df = spark.createDataFrame(
        enumerate(["b", "a", None, "b"]), "line int, bairro string"
    )
    assert [
        row.id
        for row in with_ids(df, build_sorted_dictionary(df)).orderBy("line").collect()
    ] == [1, 0, -1, 1]
    assert [
        row.id
        for row in with_first_seen_ids(df, "bairro", "line").orderBy("line").collect()
    ] == [0, 1, -1, 0]


def test_flatten_handles_special_characters_in_field_names(spark):
    schema = "`a.b` struct<`c d`: int, e: struct<`f.g`: int>>, h array<struct<i: int>>"
    flat = flatten_records(spark.createDataFrame([((1, (2,)), [(3,)])], schema))
    assert flat.columns == ["a.b.c d", "a.b.e.f.g", "h"]
    assert flat.first() == (1, 2, [(3,)])


def test_lags_skip_missing_months_and_preserve_nulls(gappy):
    expected = [
        (0, month(1), 100, None, None, 100),
        (0, month(2), 110, 100, None, 105),
        (0, month(4), 130, 110, 100, 340 / 3),
        (0, month(5), 160, 130, 110, 400 / 3),
        (1, month(1), 200, None, None, 200),
        (1, month(2), None, 200, None, 200),
        (1, month(3), 220, None, 200, 210),
        (1, month(4), 240, 220, None, 230),
        (2, month(1), 50, None, None, 50),
    ]
    assert with_temporal_features(gappy).orderBy("id", "date").collect() == expected


def test_custom_lags_and_windows(gappy):
    features_df = with_temporal_features(
        gappy, LagSpec(lags=(3,), window=2, include_current=False)
    )
    last = features_df.filter("id = 0").orderBy("date").collect()[-1]
    assert (last.preco_m2_L3, last.preco_m2_MA2) == (100, 120)


def test_standard_panel_has_standard_features(spark):
    assert build_training_matrix(spark.createDataFrame([], PANEL_SCHEMA))[1] == list(
        PANEL_FEATURES
    )


def test_cutoff_is_interpolated(gappy):
    split = temporal_split(*build_training_matrix(gappy))
    assert_same_rows(
        split.rows.select(split.side, split.cutoff),
        [(s, date(2024, 4, 25)) for s in ("train", "test")],
    )
    with pytest.raises(InputError, match="No rows to test on"):
        split.at(1.0).require_both_sides()
    with pytest.raises(InputError, match="between 0 and 1"):
        split.at(80)


def test_cutoff_avoids_floating_point_off_by_one(spark):
    df = spark.createDataFrame(
        [(0, date(1969, 1, 1) + timedelta(days=2 * n), 1.0) for n in range(91)],
        PRICES_SCHEMA,
    )
    split = temporal_split(df, [], 0.7)
    assert (split.n_train, split.train.count(), split.n_test, split.test.count()) == (
        64,
        64,
        27,
        27,
    )


def test_empty_input_yields_empty_split_and_fit_scaler_raises(spark):
    split = temporal_split(
        *build_training_matrix(spark.createDataFrame([], PRICES_SCHEMA))
    )
    assert (split.cutoff_day, split.n_train, split.n_test, split.n_rejected) == (
        None,
        0,
        0,
        0,
    )
    assert_same_rows(
        approximate_quartiles(split.train, ["preco_m2_L1"]),
        [("preco_m2_L1", 0, None, None, None, None)],
    )
    with pytest.raises(InputError, match="No rows to train on"):
        fit_scaler(split)


def test_scaler_fits_on_train_rows_only_and_can_be_saved(spark, tmp_path):
    train = [
        (0, month(1), 1.0, a, b)
        for a, b in zip([1.0, 2.0, 3.0, 10.0], [1.0, 1.0, 1.0, 1.0])
    ]
    excluded = [(0, month(1), -1.0, 1e9, 1e9), (0, month(2), 1.0, 1e9, 1e9)]
    df = spark.createDataFrame(
        train + excluded, f"{PRICES_SCHEMA}, `a.b` double, `c (%)` double"
    )
    fit_scaler(temporal_split(df, ["a.b", "c (%)"])).save(
        spark, str(tmp_path / "scaler")
    )

    scaler = Scaler.load(spark, str(tmp_path / "scaler"))
    assert scaler == Scaler(("a.b", "c (%)"), (2.5, 1.0), (3.0, 1.0))
    new_df = spark.createDataFrame(
        [(10.0, 9.0), (None, float("inf"))], "`a.b` double, `c (%)` double"
    )
    assert scaler.fill(new_df).collect() == [(10, 9), (2.5, 1)]
    assert scaler.scale(new_df).collect() == [(2.5, 8), (0, 0)]


@pytest.mark.parametrize("kind, zone", [("timestamp_ntz", ""), ("timestamp", "Z")])
def test_split_by_time_has_microsecond_precision_regardless_of_time_zone(
    spark, kind, zone
):
    # 02:30 falls in New York's daylight saving time gap on 2024-03-10.
    times = [
        "1969-12-31 23:59:59.9",
        "2024-03-10 02:30:00",
        "2024-03-10 02:30:00.999999",
        "2024-03-10 02:30:01",
    ]
    raw_df = spark.createDataFrame(
        [*[(n, time + zone) for n, time in enumerate(times)], (4, None)], ["n", "text"]
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = raw_df.select("n", raw_df.text.cast(kind).alias("seen.at"))
        for fraction, n_past, expected_cutoff in [
            (0.5, 2, "02:30:00"),
            (0.51, 2, "02:30:01"),
            (0.9, 3, "02:30:01"),
        ]:
            split = split_by_time(df, "seen.at", fraction)
            assert [
                sorted(row.n for row in subset.collect())
                for subset in (split.past, split.future)
            ] == [
                list(range(n_past)),
                list(range(n_past, 4)),
            ]
            cutoff_df = df.select(split.cutoff_second.alias("shown"))
            assert (
                cutoff_df.filter(
                    f"shown = CAST('2024-03-10 {expected_cutoff}{zone}' AS {kind})"
                ).count()
                == 5
            )


def test_split_by_time_rejects_non_temporal_column(spark):
    with pytest.raises(InputError, match="neither dates nor timestamps"):
        split_by_time(spark.range(1), "id")


def test_neighbourhood_aliases_map_to_most_frequent_spelling(spark):
    decomposed = "A\N{COMBINING ACUTE ACCENT}gua\N{NO-BREAK SPACE}\t\N{FULLWIDTH LATIN CAPITAL LETTER N}ova "
    names = [
        "Água Nova",
        "Água Nova",
        "AGUA NOVA",
        decomposed,
        "Sul",
        "SUL",
        "Sul 2",
        " ",
        None,
    ]
    expected = [
        (0, " ", 1, None, None, -1, 2, 2),
        (-1, None, 1, None, None, -1, 2, 2),
        (1, "AGUA NOVA", 1, "agua nova", "Água Nova", 6, 3, 4),
        (2, decomposed, 1, "agua nova", "Água Nova", 6, 3, 4),
        (3, "SUL", 1, "sul", "SUL", 3, 2, 2),
        (4, "Sul", 1, "sul", "SUL", 3, 2, 2),
        (5, "Sul 2", 1, "sul 2", "Sul 2", 5, 1, 1),
        (6, "Água Nova", 2, "agua nova", "Água Nova", 6, 3, 4),
    ]
    assert_same_rows(
        build_neighbourhood_aliases(
            spark.createDataFrame(names, "string").toDF("bairro")
        ),
        expected,
    )
