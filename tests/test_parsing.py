"""Tests for strict parsing of names, dates and numbers. Malformed values never raise."""

import datetime as dt
import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from epipanel.functions import numeric, parsing
from tests.support import session_setting, table


def evaluate(spark, expression, values, data_type="string"):
    return [
        row[0]
        for row in table(spark, f"v {data_type}", zip(values))
        .select(expression)
        .collect()
    ]


def assert_parses(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_parse_name_trims_only_surrounding_whitespace(spark):
    cases = {
        " Upper  Vale\t": "Upper  Vale",
        " \u3000Drávora\n ": "Drávora",
        "\u200bVale": "\u200bVale",
        "voilà": "voilà",
        " \r\n": None,
        "": None,
        None: None,
    }
    assert_parses(spark, parsing.parse_name("v"), cases)


def test_parse_name_and_parse_number_trim_same_whitespace(spark):
    characters = [
        chr(code_point)
        for code_point in range(1, 0x3100)
        if chr(code_point) not in "0123456789.+-"
    ]
    padded = [f"{character}7" for character in characters]
    names = evaluate(spark, parsing.parse_name("v"), padded)
    numbers = evaluate(spark, parsing.parse_number("v"), padded)
    assert {c for c, name in zip(characters, names) if name == "7"} == set(
        parsing.WHITE_SPACE
    )
    assert {c for c, number in zip(characters, numbers) if number} == set(
        parsing.WHITE_SPACE
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_finite_ascii_decimals(spark, ansi):
    numbers = {
        "+7": 7,
        "007": 7,
        "-7.5": -7.5,
        "7e1": 70,
        "7.": 7,
        ".5E-1": 0.05,
        "\t7 ": 7,
    }
    invalid = (
        "n/a",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "9" * 400,
        "<5",
        "1,204",
        "12d",
        "12f",
        ".",
    )
    with session_setting(spark, "spark.sql.ansi.enabled", ansi):
        cases = numbers | dict.fromkeys(
            (*invalid, "0x1p3", "1 2", "١٢", "1.2.3", "", None)
        )
        assert_parses(spark, parsing.parse_number("v"), cases)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("0123456789+-.eEdx ", max_size=6), min_size=100, max_size=200))
def test_parse_number_matches_python_float(spark, texts):
    def parse_with_python(text):
        is_decimal = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
        return float(text) if is_decimal and math.isfinite(float(text)) else None

    assert evaluate(spark, parsing.parse_number("v"), texts) == [
        parse_with_python(text) for text in texts
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_accepts_only_valid_iso_dates_with_optional_time(spark, ansi):
    valid = (
        "2024-02-29",
        " 2024-02-29\n",
        "2024-02-29 23:59:59",
        "2024-02-29T00:00:00",
    )
    out_of_range = ("2023-02-29", "2024-13-01", "0000-01-01", "2024-02-29 24:00:00")
    malformed = (
        "2024-2-9",
        "2024-02",
        "29/02/2024",
        "2024-02-29 approx",
        "2024-02-29T10:00:00Z",
        "",
    )
    cases = dict.fromkeys(valid, dt.date(2024, 2, 29)) | dict.fromkeys(
        (*out_of_range, *malformed, None)
    )
    with session_setting(spark, "spark.sql.ansi.enabled", ansi):
        assert_parses(spark, parsing.parse_date("v"), cases)


def test_parse_date_with_explicit_format_rejects_other_formats(spark):
    rejected = dict.fromkeys(
        ("31/04/2024", "3/4/2024", "2024-04-03", "03/04/2024 10:00:00", None)
    )
    cases = {" 03/04/2024": dt.date(2024, 4, 3), **rejected}
    assert_parses(spark, parsing.parse_date("v", "dd/MM/yyyy"), cases)


@pytest.mark.parametrize("date_format", ["dd/MM", "dd MMM yyyy", "yyyy-MM-dd-dd"])
def test_parse_date_raises_on_unsupported_format(spark, date_format):
    with pytest.raises(ValueError, match="date format"):
        parsing.parse_date("v", date_format)


def test_parsers_accept_already_typed_columns(spark):
    cases = {1.5e-12: 1.5e-12, -3.4e17: -3.4e17, math.inf: None}
    assert_parses(spark, parsing.parse_number("v"), cases, "double")
    assert_parses(
        spark,
        parsing.parse_date("v"),
        {dt.date(2024, 1, 2): dt.date(2024, 1, 2)},
        "date",
    )


def test_round_half_even_matches_numpy_on_ties(spark):
    values = np.arange(-4000, 4000) * 0.0005
    actual = evaluate(
        spark, numeric.round_half_even(col("v")), values.tolist(), "double"
    )
    assert actual == values.round(3).tolist()
    assert all(math.copysign(1, value) == 1 for value in actual if value == 0)


def test_undefined_ratios_are_null(spark):
    numerator, denominator = lit(6.0), col("v")
    assert_parses(
        spark,
        numeric.ratio(numerator, denominator),
        {-3.0: -2, 0.0: None, 1e-320: None},
        "double",
    )
    assert_parses(
        spark,
        numeric.guarded_ratio(numerator, denominator),
        {3.0: 2, -3.0: None, 0.0: None},
        "double",
    )
    assert_parses(
        spark,
        numeric.per_capita(numerator, denominator),
        {200_000.0: 3, 0.0: None},
        "double",
    )
    assert evaluate(
        spark, numeric.finite_or_null(denominator), [math.nan, -math.inf], "double"
    ) == [None, None]
