"""Tests for the parsing, text, money and geo column functions. All texts and URLs are synthetic."""

import math
import random
from collections.abc import Callable
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, when

from staylake.functions import geo, money, parsing, text
from staylake.operators.small_tables import create_local_table
from tests.comparison import collect_sorted_rows

PARSER_CASES = {
    parsing.parse_number: {
        "4.87": 4.87,
        " \t-1.5e3\n": -1500.0,
        "+.5": 0.5,
        "7.": 7.0,
        **dict.fromkeys(
            [
                "",
                " ",
                ".",
                "NaN",
                "Infinity",
                "1e999",
                "5d",
                "1f",
                "0x1p3",
                "1 2",
                "1,5",
                "٣",
                " 5",
            ]
        ),
    },
    parsing.parse_whole_number: {
        "3.7": 3,
        "-3.7": -3,
        "1e3": 1000,
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
        **dict.fromkeys(["2147483648", "-2147483649", "1e999", "NaN", "three"]),
    },
    parsing.parse_price: {
        "$1,234.50": 1234.5,
        "-$20.00": -20.0,
        "$0.00": 0.0,
        " $75.50 ": 75.5,
        "1,0$0": 100.0,
        "$1e2": 100.0,
        **dict.fromkeys(
            [
                "",
                "$",
                "$.",
                "1.234.00",
                "€80",
                "$80 / night",
                "$12 .00",
                "$NaN",
                "9" * 400,
            ]
        ),
    },
    parsing.parse_id: {
        "9007199254740993": 2**53 + 1,
        "-9223372036854775808": -(2**63),
        "+007": 7,
        **dict.fromkeys(["9223372036854775808", "6.0E+17", "12.0", " 12", "12\n", ""]),
    },
    parsing.parse_date: {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "2025-02-29",
                "0000-01-01",
                "2025-3-9",
                "2025-03",
                " 2025-03-09",
                "2025-03-09\n",
            ]
        ),
        **dict.fromkeys(["2025-03-09T10:00", "12025-03-09", "09/03/2025", ""]),
    },
    parsing.parse_flag: {
        "t": True,
        "T": True,
        **dict.fromkeys(["f", " t", "true", "?", ""], False),
    },
    parsing.parse_badge: {"t": True, "f": False, **dict.fromkeys(["T", "yes", ""])},
    parsing.parse_permit_number: {
        " AB-12 ": "ab-12",
        "É1": "É1",
        **dict.fromkeys(["Exempt", "", "٣"]),
    },
    parsing.parse_names: {
        '["Wifi", null, "Wifi", "wifi"]': ["Wifi", "wifi"],
        ' ["Caf\\u00e9", "TV 40\\""] ': ["Café", 'TV 40"'],
        "[]": [],
        **dict.fromkeys(
            [
                "Wifi",
                '["Wifi"',
                '["Wifi"] x',
                "['Wifi']",
                '["a" "b"]',
                '["a",]',
                '{"a": "b"}',
                "",
            ]
        ),
    },
    text.clean_text: {
        "See https://a.example/x?y=1 and www.b.example.": "See  and ",
        "Awww.sweet\tdog": "A\tdog",
        "http://a.example\nnext": " next",
        "one\r\ntwo": "one  two",
        'a "quoted" word': "a quoted word",
        'w"ww.a b': "www.a b",
        "http:// and www. and HTTP://A.example": "http:// and www. and HTTP://A.example",
        "www.a b c": " c",
        '"': "",
        "x" * 50_000 + " www.end.example": "x" * 50_000 + " ",
    },
    text.flatten_lines: {'a\r\n"b"\twww.c': 'a  "b"\twww.c'},
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("rule", PARSER_CASES, ids=lambda rule: rule.__name__)
def test_parsers_return_expected_values(spark, configure, rule, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {None: None, **PARSER_CASES[rule]}
    input_df = create_local_table(
        spark, [(value,) for value in expected], "value string"
    ).repartition(1)
    assert dict(input_df.select("value", rule(col("value"))).collect()) == expected


def _parse_or_none(parser: Callable[[str], object], value: str) -> object:
    try:
        return parser(value)
    except (ValueError, OverflowError):
        return None


def test_parsers_match_python_reference_on_fuzzed_input(spark):
    def parse_finite_float(value: str) -> float | None:
        return float(value) if math.isfinite(float(value)) else None

    def parse_int32(value: str) -> int | None:
        return (
            int(float(value)) if int(float(value)) in range(-(2**31), 2**31) else None
        )

    def parse_iso_date(value: str) -> date | None:
        return (
            date.fromisoformat(value)
            if str(date.fromisoformat(value)) == value
            else None
        )

    reference_parsers = {
        parsing.parse_number: parse_finite_float,
        parsing.parse_whole_number: parse_int32,
        parsing.parse_price: lambda value: parse_finite_float(
            value.replace("$", "").replace(",", "")
        ),
        parsing.parse_date: parse_iso_date,
    }
    rng = random.Random(0)
    values = {"2024-02-29", "0001-10-31", "$1,234.50", "-2147483648", "1.5e308"}
    while len(values) < 20_000:
        for value in rng.choices(sorted(values), k=len(values)):
            index = rng.randrange(len(value) + 1)
            values.add(
                value[:index]
                + rng.choice("0129+-.eE$, \t\n\v\0Tdfx")
                + value[index + rng.randrange(3) :]
            )

    input_df = create_local_table(
        spark, [(value,) for value in values], "value string"
    ).repartition(1)
    for value, *actual in input_df.select(
        "value", *(parser(col("value")) for parser in reference_parsers)
    ).collect():
        assert actual == [
            _parse_or_none(reference, value) for reference in reference_parsers.values()
        ], repr(value)


def _round_half_up(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_sums_and_means_match_decimal_arithmetic(spark):
    rng = random.Random(0)
    groups = {
        key: [Decimal(rng.randint(-500, 50_000)) / 100 for _ in range(key % 3 * 2 + 2)]
        for key in range(600)
    }
    rows = [
        (key, float(amount)) for key, amounts in groups.items() for amount in amounts
    ] + [(0, None)]
    amount = col("amount")
    totals_df = (
        create_local_table(spark, rows, "key int, amount double")
        .groupBy("key")
        .agg(
            money.exact_sum(amount).alias("total"),
            money.rounded_mean(amount).alias("mean"),
        )
    )
    assert collect_sorted_rows(totals_df) == [
        (key, float(sum(amounts)), _round_half_up(sum(amounts) / len(amounts)))
        for key, amounts in groups.items()
    ]


def test_mean_includes_amounts_beyond_exact_precision(spark):
    rows = [
        (1, 1e300),
        (1, 3e300),
        (2, 0.123456789),
        (2, 1.0),
        (3, None),
        *[(4, 9e10)] * 200,
    ]
    amounts_df = create_local_table(spark, rows, "key int, amount double")
    means_df = amounts_df.groupBy("key").agg(
        money.rounded_mean(col("amount")).alias("mean")
    )
    assert collect_sorted_rows(means_df) == [
        (1, 2e300),
        (2, 0.56),
        (3, None),
        (4, 9e10),
    ]


def test_percentages_round_half_up(spark):
    pairs = [
        (part, whole) for whole in (3, 160, 800, 4_000) for part in range(whole + 1)
    ]
    counts_df = create_local_table(spark, pairs, "part int, whole int")
    percentages_df = counts_df.withColumn(
        "percent", money.rounded_percent(col("part"), col("whole"))
    )
    assert collect_sorted_rows(percentages_df) == sorted(
        (part, whole, _round_half_up(Decimal(100 * part) / whole))
        for part, whole in pairs
    )


def test_eval_as_decimal_avoids_floating_point_error(spark):
    difference = money.eval_as_decimal(
        lambda a, b, c: a + b - c, lit(0.1), lit(0.2), lit(0.3)
    )
    assert spark.range(1).select(difference).first()[0] == 0


def test_great_circle_distance_from_equator_to_pole(spark):
    equator = geo.to_cartesian(lit(0), lit(40))
    pole = geo.to_cartesian(lit(90), lit(0))
    chord = sqrt(sum(F.pow(equator[axis] - pole[axis], 2) for axis in "xyz"))
    distance = spark.range(1).select(geo.chord_to_great_circle_m(chord)).first()[0]
    assert distance == pytest.approx(math.pi / 2 * geo.EARTH_RADIUS_M)


@pytest.mark.parametrize("rows", [2, 2_000_000])
def test_mean_rounds_half_up_regardless_of_total(spark, rows):
    amount = when(col("id") % 2 == 0, 9_999_999.00).otherwise(9_999_999.01)
    means_df = spark.range(rows).agg(
        money.rounded_mean(amount).alias("up"),
        money.rounded_mean(-amount).alias("down"),
    )
    assert collect_sorted_rows(means_df) == [(9_999_999.01, -9_999_999.01)]
