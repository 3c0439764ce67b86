"""Tests for column expressions, covering inputs that a plain cast or trim would mishandle."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from ordermill.functions.dates import next_month_start, parse_iso_date, utc_day
from ordermill.functions.logic import exceeds_percentage
from ordermill.functions.text import full_name, has_value, is_blank
from ordermill.session import overridden
from tests.support import make_df, collect_sorted_rows


def assert_expression_results(spark, expression, expected: dict) -> None:
    input_df = make_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(collect_sorted_rows(input_df.select("text", expression.alias("result"))))
        == expected
    )


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    expected = {
        None: True,
        "": True,
        "   ": True,
        "\t": False,
        "Null": False,
        " a ": False,
    }
    assert_expression_results(spark, is_blank("text"), expected)


def test_has_value_matches_null_markers_exactly(spark):
    missing = [None, "", "Null", "null", "NULL"]
    present = ["nULL", " Null", "N/A", " "]
    expected = dict.fromkeys(missing, False) | dict.fromkeys(present, True)
    assert_expression_results(spark, has_value(F.col("text")), expected)


def test_full_name_is_stripped_and_title_cased(spark):
    names = [
        ("ana", "vel", "Ana Vel"),
        ("BO", "KEEF", "Bo Keef"),
        ("  Cy  ", "  Roo  ", "Cy Roo"),
        ("ana-li", "o'VEL", "Ana-li O'vel"),
        ("éli  jo", "ØST", "Éli  Jo Øst"),
        ("ǆana", "a\tB", "ǅana A\tb"),
        ("Ana", None, None),
    ]
    df = make_df(spark, names, "fname string, lname string, expected string")
    for actual, expected in collect_sorted_rows(
        df.select(full_name("fname", "lname"), "expected")
    ):
        assert actual == expected


def test_parse_iso_date_requires_valid_date_in_exact_format(spark):
    invalid = [
        "2023-02-29",
        "2024-3-5",
        " 2024-03-05",
        "2024-03-05\n",
        "2024-03-05 10:00",
        "2024",
        None,
    ]
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    assert_expression_results(
        spark, parse_iso_date(F.col("text")), dict.fromkeys(invalid) | valid
    )


def test_date_arithmetic_ignores_session_time_zone(spark):
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        df = make_df(spark, [(datetime(2024, 1, 31, 23, tzinfo=UTC),)], "at timestamp")
        result_df = df.select(
            utc_day("at"), next_month_start(F.trunc(utc_day("at"), "month"))
        )
        assert collect_sorted_rows(result_df) == [
            (date(2024, 1, 31), datetime(2024, 2, 1, tzinfo=UTC))
        ]


@pytest.mark.parametrize(
    ("part", "whole", "limit", "exceeds"),
    [
        (1, 10, 10, False),
        (101, 1000, 10, True),
        (7, 100, 7, False),
        (3, 1000, 0.3, False),
        (0, 0, 0, False),
    ],
)
def test_exceeds_percentage_is_true_only_above_threshold(part, whole, limit, exceeds):
    assert exceeds_percentage(part, whole, limit) is exceeds
