"""Test column expressions against plain Python equivalents."""

from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from meterline.functions.amounts import Ratio, signed_log_scale
from meterline.functions.dates import (
    next_year_month,
    month_index,
    year_month,
    index_to_year_month,
    workdays_between,
)
from meterline.functions.json_text import parse_object_members, string_value
from meterline.functions.text import (
    format_decimal,
    format_fixed_width,
    pad_right,
    format_percent,
    strip,
)
from meterline.periods import add_months, dates_between, month_number

RATIO_SCHEMA = "above decimal(30,6), below decimal(30,6)"


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def make_ratio():
    return Ratio.of(col("above"), col("below"))


@pytest.mark.parametrize(
    ("above", "below", "places", "text"),
    [
        ("1234567.565", 1, 2, "1,234,567.57"),
        ("-0.004", 1, 2, "0.00"),
        ("-1204", 1, 2, "-1,204.00"),
        ("1", 2, 2, "0.50"),
        ("1", -16, 3, "-0.063"),
        ("0.014999", 3, 2, "0.00"),
        ("123456789012345678.905", 1, 2, "123,456,789,012,345,678.91"),
    ],
)
def test_format_decimal_rounds_exactly(spark, above, below, places, text):
    df = spark.createDataFrame([(Decimal(above), Decimal(below))], RATIO_SCHEMA)
    assert values(df, format_decimal(make_ratio(), places)) == [text]


def test_format_percent_returns_na_for_zero_denominator(spark):
    df = spark.createDataFrame(
        [(Decimal("-9.55"), Decimal(1)), (Decimal(1), Decimal(0))], RATIO_SCHEMA
    )
    assert values(df, format_percent(make_ratio())) == ["-9.6%", "n/a"]


def test_format_fixed_width_preserves_sign_and_marks_overflow(spark):
    cases = {
        1204.5: "   1,204.50",
        -3.505: "      -3.51",
        -0.004: "       0.00",
        -999999.99: "-999,999.99",
    }
    cases |= {999999.995: " ###,###.##", -1e300: " ###,###.##", None: None}
    df = spark.createDataFrame([(number,) for number in cases], "x double")
    assert values(df, format_fixed_width(col("x"), "999,999.00")) == list(
        cases.values()
    )


def test_ratio_sort_key_is_exact_beyond_double_precision(spark):
    rng = Random(1)
    pairs = []
    for denominator in rng.choices([1, 3, 7, 30, 13 * 2**30], k=300):
        base_quotient = rng.choice([0, 1, -1, 10**12, -(10**12)])
        pairs.append(
            (
                Decimal(
                    f"{base_quotient * denominator * 10**6 + rng.randint(-9, 9)}e-6"
                ),
                Decimal(denominator),
            )
        )
    sorted_rows = (
        spark.createDataFrame(pairs, RATIO_SCHEMA)
        .orderBy(make_ratio().sort_key())
        .collect()
    )
    exact_ratios = [Fraction(row.above) / Fraction(row.below) for row in sorted_rows]
    assert exact_ratios == sorted(exact_ratios)


def test_signed_log_scale_is_finite_and_symmetric(spark):
    numbers = [-1e15, -1.0, 0.0, 1.0, 1e15]
    df = spark.createDataFrame([(number,) for number in numbers], "x double")
    assert values(df, signed_log_scale(col("x"))) == pytest.approx(np.arcsinh(numbers))


def test_pad_right_counts_code_points_and_never_truncates(spark):
    texts = ["", "ab", "🚀é", "longer than five"]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert values(df, pad_right(col("text"), 5)) == [text.ljust(5) for text in texts]


def test_strip_removes_only_whitespace(spark):
    text = "\t\N{NO-BREAK SPACE} \N{ZERO WIDTH SPACE}a b\N{IDEOGRAPHIC SPACE}\n"
    assert values(spark.range(1), strip(lit(text))) == ["\N{ZERO WIDTH SPACE}a b"]


def test_json_must_be_exactly_one_object(spark):
    cases = {
        ' {"a": "x"} ': "x",
        '{"a": 1}': None,
        '{"a": "x"} y': None,
        '{"a": "x"}, {}': None,
        "{'a': 'x'}": None,
    }
    cases |= {
        '[{"a": "x"}]': None,
        '{"a": "x"}]': None,
        '{"a": "x"': None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert values(
        df, string_value(parse_object_members(col("text"), "a")["a"])
    ) == list(cases.values())


def test_calendar_expressions(spark):
    days = dates_between(date(2023, 12, 18), date(2024, 1, 8))
    date_ranges = [(start, end) for start in days for end in days if start <= end]
    df = spark.createDataFrame(date_ranges, "first date, last date")
    expected_workdays = [
        sum(day.weekday() < 5 for day in dates_between(*date_range))
        for date_range in date_ranges
    ]
    expected_next_months = [
        month_number(add_months(start, 1)) for start, _ in date_ranges
    ]
    assert values(df, workdays_between(col("first"), col("last"))) == expected_workdays
    assert values(df, next_year_month(year_month("first"))) == expected_next_months
    assert (
        values(df, index_to_year_month(month_index("first") + 1))
        == expected_next_months
    )
