"""Dates built from a day-of-month text and a month abbreviation.

The raw extracts carry no year with the call's day and month, so a valid pair is dated in
a fixed year (1900 by default) and an invalid pair gets a fallback date. The date is built
arithmetically from month number and day, so it needs no locale-dependent parser and stays
inside code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.tokens import _col, is_missing

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def month_number(month: Column | str) -> Column:
    """1-12 for an English three-letter abbreviation in any case, else null."""
    m = F.lower(_col(month))
    out = None
    for i, abbr in enumerate(MONTH_ABBREVIATIONS, start=1):
        out = (F.when(m == abbr, F.lit(i)) if out is None else out.when(m == abbr, F.lit(i)))
    return out


def _day_number(day: Column) -> Column:
    """1-31 for one or two digits (leading zero allowed), else null."""
    d = F.when(day.rlike(r"^[0-9]{1,2}\z"), day.try_cast("int"))
    return F.when((d >= 1) & (d <= 31), d)


def _valid_date(day: Column, month: Column, year: int) -> Column:
    d = _day_number(day)
    m = month_number(month)
    first = F.make_date(F.lit(year), m, F.lit(1))
    candidate = F.date_add(first, d - 1)
    return F.when(F.month(candidate) == m, candidate)


def date_from_day_month(
    day: Column | str,
    month: Column | str,
    year: int = 1900,
    fallback: str | _dt.date = "2024-01-01",
) -> Column:
    """Date of ``day``-``month`` in ``year``; ``fallback`` where they form no valid date
    (a missing day, an unknown abbreviation such as ``sept``, or 29 February of a common
    year)."""
    if isinstance(fallback, str):
        fallback = _dt.date.fromisoformat(fallback)
    return F.coalesce(_valid_date(_col(day), _col(month), year), F.lit(fallback))


def day_month_failure(day: Column | str, month: Column | str, year: int = 1900) -> Column:
    """Why a day and month form no date: ``missing_day``, ``bad_month`` or ``invalid_date``;
    null when they form one."""
    day, month = _col(day), _col(month)
    return (
        F.when(is_missing(day), F.lit("missing_day"))
        .when(month_number(month).isNull(), F.lit("bad_month"))
        .when(_valid_date(day, month, year).isNull(), F.lit("invalid_date"))
    )


def format_iso_date(c: Column | str) -> Column:
    """Render a date as ``YYYY-MM-DD`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")
