"""Lenient number parsing for raw text.

Spark's ``try_cast`` to double also accepts ``1d``, ``2f``, ``NaN`` and ``Infinity``, so
every parse here is guarded by a plain decimal pattern first: optional sign, digits with
an optional point, and an optional exponent. Anything else becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.tokens import _col

# A whole text that is a plain decimal number: sign, digits, point, exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Wide enough for any sum of cents-level amounts a warehouse column can hold.
WORK_DECIMAL = "decimal(38,10)"


def is_decimal_text(c: Column | str) -> Column:
    """True when the whole text is a plain decimal number (null stays null)."""
    return _col(c).rlike(DECIMAL_TEXT)


def parse_double(c: Column | str) -> Column:
    """Double of a plain decimal text; null for other text, infinities included."""
    c = _col(c)
    value = F.when(is_decimal_text(c), c.try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def parse_decimal(c: Column | str, type_: str = WORK_DECIMAL) -> Column:
    """Exact decimal of a plain decimal text; null for other text or overflow."""
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast(type_))


def parse_int(c: Column | str, type_: str = "int") -> Column:
    """Integer of a text made of an optional sign and digits; null otherwise, and null
    when the value does not fit the type."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast(type_))


def parse_wide(c: Column | str, type_: str = WORK_DECIMAL) -> Column:
    """Number of a plain decimal text in a type wide enough to check whether it fits its
    column. A number beyond even that type counts as that type's largest, so it is found
    by the checks instead of turning into null."""
    c = _col(c)
    precision, scale = (int(x) for x in type_[len("decimal(") : -1].split(","))
    largest = F.lit("9" * (precision - scale)).cast(type_)
    return F.when(is_decimal_text(c), F.coalesce(c.try_cast(type_), largest))


def strip_currency(c: Column | str) -> Column:
    """Remove every ``$`` and ``,`` from a currency or count text."""
    return F.regexp_replace(_col(c), r"[$,]", "")


def round_half_away(c: Column | str, scale: int = 0) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals is HALF_UP)."""
    return F.round(_col(c), scale)
