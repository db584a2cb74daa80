"""Hand-computed test cases for the column expressions."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from quadra.functions.dates import format_day, month_key, month_start, parse_day
from quadra.functions.errors import regression_metrics, mape, percent_error, r2
from quadra.functions.numbers import (
    finite,
    parse_integer,
    parse_number,
    ratio,
    sql_double,
)
from quadra.functions.text import normalize_label
from tests.support import settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark):
    """Check a function against a mapping of arguments to expected results, with ANSI mode on and off."""

    def assert_cases(function, schema: str, cases: dict) -> None:
        df = spark.createDataFrame(
            [key if isinstance(key, tuple) else (key,) for key in cases], schema
        )
        results = [
            row[0] for row in df.select(function(*map(F.col, df.columns))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    ):
        yield assert_cases


def test_parse_number(check):
    numbers = {
        "64.": 64.0,
        "450e3": 450000.0,
        " -1.5\t": -1.5,
        "+.5": 0.5,
        "\v7\f": 7.0,
        "1E-2": 0.01,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "72,5",
        "350d",
        "0x1p9",
        "inf",
        "NaN",
        "1e999",
        "1e",
        "1 2",
        "1_0",
    ]
    invalid += ["\N{FULLWIDTH DIGIT TWO}", "1\N{NO-BREAK SPACE}", "1\0"]
    check(parse_number, "text string", numbers | dict.fromkeys(invalid))


def test_parse_integer(check):
    integers = {"+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1}
    check(
        parse_integer,
        "text string",
        integers | dict.fromkeys([None, "", " 1", "1\n", "1.0", str(2**63)]),
    )


def test_finite_preserves_finite_values_exactly(check):
    valid = {value: value for value in (0.0, -2.5, 0.1, 5e-324, 1.7976931348623157e308)}
    check(
        finite, "x double", valid | dict.fromkeys([None, math.nan, math.inf, -math.inf])
    )


def test_ratio(check):
    cases = {
        (6.0, 4.0): 1.5,
        (-6.0, 4.0): -1.5,
        (1.0, 0.0): None,
        (1e300, 1e-300): None,
        (None, 1.0): None,
    }
    check(ratio, "a double, b double", cases)


def test_normalize_label(check):
    cases = {
        "\t VENDA\N{NO-BREAK SPACE}\r\n": "venda",
        "LOCAÇÃO": "locação",
        " a b ": "a b",
        " ": "",
        None: None,
    }
    check(normalize_label, "text string", cases)


def test_month_start(check):
    valid = {
        (2024.9, 3.7): date(2024, 3, 1),
        (None, None): date(1970, 1, 1),
        (1677.0, 10.0): date(1677, 10, 1),
        (2262.0, 4.0): date(2262, 4, 1),
    }
    invalid = [
        (1677.0, 9.0),
        (2262.0, 5.0),
        (23.0, 1.0),
        (2024.0, 0.5),
        (2024.0, 13.0),
        (2e9, 1.0),
        (1e30, 1e30),
    ]
    check(month_start, "year double, month double", valid | dict.fromkeys(invalid))


def test_parse_day(check):
    invalid = [
        None,
        "",
        "2023-02-29",
        "2024-2-29",
        "2024-02-29 ",
        "2024-02-29T00:00",
        "0000-01-01",
        "2024",
    ]
    check(
        parse_day,
        "text string",
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )
    day_first = {"04/11/2018": date(2018, 11, 4), "31/02/2024": None, "soon": None}
    check(lambda text: parse_day(text, "dd/MM/yyyy"), "text string", day_first)


def test_date_formatting(check):
    check(
        format_day,
        "day date",
        {date(2018, 11, 4): "2018-11-04", date(1677, 10, 1): "1677-10-01", None: None},
    )
    check(
        month_key,
        "day date",
        {date(2024, 12, 31): "2024-12", date(987, 1, 1): "0987-01"},
    )


def test_percent_error(check):
    check(
        percent_error,
        "y double, p double",
        {(200.0, 190.0): 5.0, (-200.0, -190.0): 5.0, (0.0, 1.0): 1e10},
    )


def compute_metrics(spark, pairs, *metrics):
    return spark.createDataFrame(pairs, "y double, p double").agg(*metrics).first()


def test_metrics(spark):
    pairs = [(100.0, 120.0), (200.0, 220.0), (400.0, 360.0), (500.0, 550.0)]
    assert compute_metrics(
        spark, pairs, *regression_metrics(F.col("y"), F.col("p"))
    ) == pytest.approx((12.5, 32.5, 35, 0.951))
    assert (
        compute_metrics(spark, [(0.0, 1.0)], mape(F.col("y"), F.col("p")))[0]
        == 100 * 2.0**52
    )


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], -6),
        ([(0.1, 0.1)] * 3, 1),
        ([(0.1, 0.1), (0.1, 0.2), (0.1, 0.1)], 0),
        ([(1.0, 1.0)], None),
    ],
)
def test_r2(spark, pairs, expected):
    assert compute_metrics(spark, pairs, r2(F.col("y"), F.col("p")))[
        0
    ] == pytest.approx(expected)


def test_sql_double_is_exact(spark):
    values = (0.1, -1e-300, 7352.108412, 1 / 3, math.inf)
    assert spark.range(1).selectExpr(*map(sql_double, values)).first() == values
