"""Tests for column expressions against hand-computed values and exact fractions."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import struct

from tallymart.functions import dates, geo, money, text
from tallymart.schema.extracts import INTEGER, MONEY, TIME
from tests.support import settings


def evaluate(spark, schema, rows, expression):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def assert_maps(spark, expression, cases):
    results = evaluate(spark, "value string", [(value,) for value in cases], expression)
    assert dict(zip(cases, results)) == cases


def test_clean_text_trims_only_spaces_tabs_and_newlines(spark):
    cases = {" \ta b\r\n": "a b", "a\n": "a", "\r\n ": None, "": None, None: None}
    unchanged_cases = {value: value for value in ("\x0ba\x0b", "\xa0é", "!")}
    assert_maps(spark, text.clean_text("value"), cases | unchanged_cases)


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("text_format", "good", "malformed"),
    [
        (
            INTEGER,
            {"-007": -7, "\t5\r\n": 5},
            ["+5", "1.0", "1234567890", "٣", "5 ", "-", ""],
        ),
        (
            MONEY,
            {"75.5": Decimal("75.50"), "\n-99999999.99 ": Decimal("-99999999.99")},
            ["1e3", ".5", "5.", "1.005", "12,50", "100000000", "NaN"],
        ),
        (
            TIME,
            {
                "2017-10-15 00:30:00\t": datetime(2017, 10, 15, 0, 30),
                "0001-01-01 00:00:00": datetime(1, 1, 1),
            },
            ["2018", "2018-1-1 1:01:01", "2018-02-29 00:00:00", "2018-01-01 23:59:60"],
        ),
    ],
)
def test_parse_accepts_only_declared_format(spark, ansi, text_format, good, malformed):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(
            spark, text.parse("value", text_format), good | dict.fromkeys(malformed)
        )


def test_prefixes_are_padded_or_truncated_to_five_characters(spark):
    assert_maps(
        spark,
        text.pad_prefix("value"),
        {"1037": "01037", "01037123": "01037", None: None},
    )


def test_normalize_text_lowercases_strips_accents_and_collapses_spaces(spark):
    cases = {"São  JOÃO": "sao joao", "Açaí": "acai", "AÇAÍ": "acai", "a\tß": "a\tß"}
    assert_maps(spark, text.normalize_text("value"), cases)


def test_delivery_measures_ignore_session_time_zone(spark):
    rows = [
        (datetime(2017, 10, 14, 23, 59), datetime(2017, 10, 15, 0, 1)),
        (datetime(2017, 10, 15, 12), datetime(2017, 10, 14, 12)),
        (datetime(2017, 10, 15), None),
    ]
    measures = struct(
        dates.days_between("a", "b"),
        dates.seconds_between("a", "b"),
        dates.is_after("b", "a"),
        dates.date_key("b"),
    )
    assert evaluate(spark, "a timestamp_ntz, b timestamp_ntz", rows, measures) == [
        (1, 120, True, 20171015),
        (-1, -86400, False, 20171014),
        (None, None, False, None),
    ]


def test_converts_date_key_to_date(spark):
    assert evaluate(spark, "key int", [(20160229,)], dates.date_from_key("key")) == [
        date(2016, 2, 29)
    ]


def test_rounded_mean_avoids_double_rounding(spark):
    prices_df = spark.range(20001).selectExpr(
        "cast(if(id < 10000, 0.01, 0) AS decimal(10,2)) AS price"
    )
    assert prices_df.agg(money.rounded_mean("price", 2)).first()[0] == 0


def test_rounds_half_away_from_zero(spark):
    rows = [(-1,), (0,), (0,), (0,), (None,)]
    assert evaluate(spark, "days int", rows, money.rounded_mean("days", 1)) == [
        Decimal("-0.3")
    ]
    percentages = evaluate(
        spark, "a long, b long", [(1, 800), (0, 0)], money.percent("a", "b")
    )
    assert percentages == [Decimal("0.13"), None]


def test_pro_rata_shares_match_exact_fractions(spark):
    def compute_expected_share(amount, weight, weight_sum):
        if amount is None or (weight_sum and weight is None):
            return None
        exact = Fraction(amount) * (
            Fraction(weight) / Fraction(weight_sum) if weight_sum else 1
        )
        cents = math.floor(abs(exact) * 100 + Fraction(1, 2))
        return (
            Decimal(cents if exact >= 0 else -cents) / 100 if cents < 10**10 else None
        )

    rng = random.Random(1)

    def generate_amount(max_digits):
        limit = 10 ** rng.randint(0, max_digits) - 1
        value = Decimal(rng.randint(-limit, limit)) / 100
        return None if rng.random() < 0.05 else value

    rows = [
        (generate_amount(19), generate_amount(10), generate_amount(19))
        for _ in range(3000)
    ]
    # Rounding boundaries: exactly half a cent, and less than a millionth below it.
    rows += [
        tuple(map(Decimal, row))
        for row in (("0.06", "1", "12"), ("100", "1", "20000.01"))
    ]
    schema = "amount decimal(20,2), weight decimal(10,2), weight_sum decimal(20,2)"
    shares = evaluate(
        spark, schema, rows, money.pro_rata("amount", "weight", "weight_sum")
    )
    assert shares == [compute_expected_share(*row) for row in rows]


def test_great_circle_distances(spark):
    rows = [
        (-23.5, -46.6, -23.5, -46.6),
        (10.0, 20.0, -10.0, -160.0),
        (0.0, 179.5, 0.0, -179.5),
    ]
    schema = "a double, b double, c double, d double"
    half_circumference = math.pi * 6371
    rows.append((None, 0.0, 0.0, 0.0))
    distances = evaluate(spark, schema, rows, geo.great_circle_km(*"abcd"))
    assert distances == [
        0,
        pytest.approx(half_circumference),
        pytest.approx(half_circumference / 180),
        None,
    ]
