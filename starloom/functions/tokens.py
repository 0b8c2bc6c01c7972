"""Missing-value tokens of raw text cells.

Raw files keep a cell verbatim, so a missing value may arrive either as a real null or as
one of the tokens below (the default missing-value markers of the common CSV readers).
A cell is missing when it is null or its whole text equals one token, case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell texts that mean "missing", compared exactly.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the cell is null or a whole missing token; never null itself."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """The cell's text, or null when it is missing."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)
