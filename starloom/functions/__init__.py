"""Column expressions used by the pipelines. Every function maps Columns to a Column and
stays inside Spark's code generation: no Python UDFs."""

from starloom.functions.tokens import MISSING_TOKENS, is_missing, null_if_missing
from starloom.functions.numbers import (
    DECIMAL_TEXT,
    is_decimal_text,
    parse_decimal,
    parse_double,
    parse_int,
    parse_wide,
    round_half_away,
    strip_currency,
)
from starloom.functions.text import (
    db_boolean,
    empty_to_null,
    fill_unknown,
    is_db_boolean_word,
    map_to_boolean,
)
from starloom.functions.dates import (
    MONTH_ABBREVIATIONS,
    date_from_day_month,
    day_month_failure,
    format_iso_date,
    month_number,
)

__all__ = [
    "MISSING_TOKENS",
    "is_missing",
    "null_if_missing",
    "DECIMAL_TEXT",
    "is_decimal_text",
    "parse_decimal",
    "parse_double",
    "parse_int",
    "parse_wide",
    "round_half_away",
    "strip_currency",
    "db_boolean",
    "empty_to_null",
    "fill_unknown",
    "is_db_boolean_word",
    "map_to_boolean",
    "MONTH_ABBREVIATIONS",
    "date_from_day_month",
    "day_month_failure",
    "format_iso_date",
    "month_number",
]
