"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions import (
    date_from_day_month,
    day_month_failure,
    db_boolean,
    fill_unknown,
    map_to_boolean,
    null_if_missing,
    parse_double,
    parse_int,
)


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens_are_exact(spark):
    got = one_col(spark, ["", "NA", "n/a", "-nan", "1.#QNAN", "na", " NA", "Unknown", None], null_if_missing)
    assert got == [None, None, None, None, None, "na", " NA", "Unknown", None]


def test_fill_unknown_keeps_other_text(spark):
    got = one_col(spark, ["unknown", "", "NA", None, "Unknown", " manager"], fill_unknown)
    assert got == ["unknown_group"] * 4 + ["Unknown", " manager"]


def test_outcome_is_exact_yes_or_no(spark):
    assert one_col(spark, ["yes", "no", "YES", "y", None], map_to_boolean) == [True, False, None, None, None]


def test_dates_from_day_and_month(spark):
    rows = [("5", "may"), ("05", "MAY"), ("31", "Dec"), ("29", "feb"), ("31", "apr"), ("5", "sept"), (None, "may"), ("0", "may"), ("5.0", "may")]
    df = spark.createDataFrame(rows, "day string, month string")
    got = [r[0] for r in df.select(date_from_day_month("day", "month")).collect()]
    fallback = dt.date(2024, 1, 1)
    assert got == [dt.date(1900, 5, 5), dt.date(1900, 5, 5), dt.date(1900, 12, 31)] + [fallback] * 6
    reasons = [r[0] for r in df.select(day_month_failure("day", "month")).collect()]
    assert reasons == [None, None, None, "invalid_date", "invalid_date", "bad_month", "missing_day", "invalid_date", "invalid_date"]


def test_database_booleans(spark):
    got = one_col(spark, ["yes", " Y ", "TRUE", "on", "1", "no", "f", "OFF", "0", None], lambda c: db_boolean(c))
    assert got == [True] * 5 + [False] * 4 + [None]
    assert one_col(spark, ["unknown"], lambda c: db_boolean(c, on_invalid=None)) == [None]
    with pytest.raises(Exception):
        one_col(spark, ["unknown"], lambda c: db_boolean(c))


def test_numbers_need_plain_decimal_text(spark):
    got = one_col(spark, ["1.5", "7", "-3e2", ".5", "5.", "..", "1,200", "NaN", "1d", "Infinity", "1e999", "", None], parse_double)
    assert got == [1.5, 7.0, -300.0, 0.5, 5.0] + [None] * 8
    assert one_col(spark, ["42", "-1", "4.0", "x", "99999999999"], parse_int) == [42, -1, None, None, None]
