"""Test string parsing and exact monetary arithmetic."""

import random
from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from remitscope.functions import money, parsing
from tests.comparing import collect_rows


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(zip(values, [row[0] for row in collect_rows(df, expression)]))


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def either_sql_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def test_parse_amount(spark):
    valid = {
        "$1,234.56": "1234.56",
        "$48.005": "48.01",
        "-0.005": "-0.01",
        " $ 7 ": "7",
        "$-40": "-40",
        "+3.": "3",
        ".5": "0.5",
        "1,2,3$": "123",
        "9999999999.994": "9999999999.99",
        "0" * 50 + "1.00" + "4" + "9" * 50: "1",
    }
    invalid = [
        None,
        "",
        ".",
        "$",
        "-",
        "n/a",
        "<11",
        "($12.00)",
        "1e3",
        "1.2.3",
        "1 2",
        "\t1",
    ]
    invalid += ["1\n", "١٢", "NaN", "9999999999.995", "9" * 60]
    expected = {text: Decimal(value) for text, value in valid.items()}
    expected |= dict.fromkeys(invalid)
    assert evaluate(spark, parsing.parse_amount("value"), list(expected)) == expected


def test_parse_count_rounds_twice(spark):
    expected = {
        "1,200": 1200,
        "10.5": 11,
        "2.495": 3,
        "2.494": 2,
        "-2.495": -3,
        " 7 ": 7,
    }
    expected |= {
        "2147483647.49": 2147483647,
        "2147483647.5": None,
        "$5": None,
        None: None,
    }
    assert evaluate(spark, parsing.parse_count("value"), list(expected)) == expected


def test_parse_npi(spark):
    expected = {"0012": 12, " 12 ": 12, "0": 0, "9" * 18: 10**18 - 1}
    expected |= dict.fromkeys(
        ["0" * 18 + "1", "1O", "-1", "+1", "1.0", "1\t", "1\n", "", None]
    )
    assert evaluate(spark, parsing.parse_npi("value"), list(expected)) == expected


def test_parse_date(spark):
    expected = dict.fromkeys(
        ["2/29/2024", "02/29/2024", " 2024-02-29 "], date(2024, 2, 29)
    )
    expected |= dict.fromkeys(
        ["2/29/2023", "13/1/2024", "5/7/24", "2024-2-9", "2024", "TBD", None]
    )
    expected |= dict.fromkeys(["0000-01-01", "2024-02-29 10:00", "2024-02-29\n"])
    assert evaluate(spark, parsing.parse_date("value"), list(expected)) == expected


def test_utc_date_ignores_the_session_time_zone(spark):
    expected = {
        datetime(2025, 1, 31, 23, 59, 59, 999_999, timezone.utc): date(2025, 1, 31),
        datetime(2025, 2, 1, tzinfo=timezone.utc): date(2025, 2, 1),
        datetime(1969, 12, 31, 23, tzinfo=timezone.utc): date(1969, 12, 31),
    }
    assert (
        evaluate(spark, parsing.utc_date("value"), list(expected), "timestamp")
        == expected
    )


def test_format_dollars_rounds_half_away_from_zero(spark):
    cases = {
        "1234.50": "$1,235",
        "-39.50": "$-40",
        "-0.49": "$0",
        "1e20": "$100" + ",000" * 6,
    }
    expected = {Decimal(value): text for value, text in cases.items()} | {None: None}
    assert (
        evaluate(spark, money.format_dollars("value"), list(expected), "decimal(38,2)")
        == expected
    )


def test_format_percentage_rounds_once(spark):
    cases = [
        ("23449999999.99", "100000000000", "23.4%"),
        ("23.45", "100", "23.5%"),
        ("-23.45", "100", "-23.5%"),
        ("-0.01", "100", "0.0%"),
        ("50", "1", "5000.0%"),
        ("1", "0", None),
    ]
    rows = [(Decimal(part), Decimal(whole)) for part, whole, _ in cases]
    df = spark.createDataFrame(rows, "part decimal(38,2), whole decimal(38,2)")
    assert collect_rows(df, money.format_percentage("part", "whole")) == [
        case[2:] for case in cases
    ]


def test_rounded_quotient_matches_fraction_arithmetic(spark):
    rng = random.Random(0)
    cents = [
        (
            rng.randint(-(10**digits), 10**digits),
            rng.choice([-1, 1]) * rng.randint(1, 10**divisor_digits),
        )
        for digits in (1, 5, 24)
        for divisor_digits in (1, 5, 24)
        for _ in range(50)
    ]
    rows = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in cents]
    df = spark.createDataFrame(rows, "a decimal(38,2), b decimal(38,2)")
    actual = collect_rows(df, money.rounded_quotient(F.col("a"), F.col("b"), 2))
    for (a, b), (quotient,) in zip(cents, actual):
        exact = Fraction(a, b) * 100
        assert Fraction(quotient) * 100 == int(
            exact + Fraction(1 if exact > 0 else -1, 2)
        )


def test_safe_ratio_is_identical_for_equivalent_fractions(spark):
    rows = [(Decimal("0.10") * k, Decimal("0.30") * k) for k in range(1, 200)]
    df = spark.createDataFrame(rows, "paid decimal(38,2), billed decimal(38,2)")
    assert set(collect_rows(df, money.safe_ratio("paid", "billed"))) == {(1 / 3,)}
