"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.tokens import _col, is_missing

# Text a database accepts as a boolean, compared after trimming and lower-casing.
TRUE_WORDS = ("yes", "y", "true", "t", "on", "1")
FALSE_WORDS = ("no", "n", "false", "f", "off", "0")


def map_to_boolean(c: Column | str, true_text: str = "yes", false_text: str = "no") -> Column:
    """Exactly ``true_text`` is true, exactly ``false_text`` false, anything else null."""
    c = _col(c)
    return F.when(c == true_text, F.lit(True)).when(c == false_text, F.lit(False))


def fill_unknown(c: Column | str, unknown: str = "unknown", label: str = "unknown_group") -> Column:
    """Missing cells and the whole value ``unknown`` become ``label``; other text is kept."""
    c = _col(c)
    return F.when(is_missing(c) | (c == unknown), F.lit(label)).otherwise(c)


def empty_to_null(c: Column | str) -> Column:
    """An empty string becomes null."""
    return F.nullif(_col(c), F.lit(""))


def _boolean_word(c: Column) -> Column:
    return F.lower(F.trim(c))


def is_db_boolean_word(c: Column | str) -> Column:
    """True when the text is a boolean word (see ``db_boolean``); null stays null."""
    w = _boolean_word(_col(c))
    return w.isin(*TRUE_WORDS) | w.isin(*FALSE_WORDS)


def db_boolean(c: Column | str, on_invalid: str | None = "raise") -> Column:
    """Convert text to boolean the way a database column would store it.

    ``yes y true t on 1`` are true and ``no n false f off 0`` false, ignoring case and edge
    spaces; null stays null. Other text raises when ``on_invalid == 'raise'`` and becomes
    null otherwise.
    """
    c = _col(c)
    w = _boolean_word(c)
    out = F.when(w.isin(*TRUE_WORDS), F.lit(True)).when(w.isin(*FALSE_WORDS), F.lit(False))
    if on_invalid == "raise":
        msg = F.concat(F.lit("invalid boolean text: "), c)
        out = out.when(c.isNotNull(), F.raise_error(msg).cast("boolean"))
    return out
