"""Projection helpers: header normalisation, checked selects and drops, measure discovery."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.tokens import null_if_missing


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and parentheses are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str):
    """Column by literal name, whatever characters it holds."""
    return F.col(quote(name))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case every header and turn ``.`` into ``_``; fails when two names collide."""
    names = [c.lower().replace(".", "_") for c in df.columns]
    _fail_on_collision(df.columns, names)
    return df.toDF(*names)


def sanitize_sink_columns(df: DataFrame) -> DataFrame:
    """Header rewrite for a relational sink: drop ``"`` and turn ``.`` into ``_``."""
    names = [c.replace('"', "").replace(".", "_") for c in df.columns]
    _fail_on_collision(df.columns, names)
    return df.toDF(*names)


def _fail_on_collision(before: Sequence[str], after: Sequence[str]) -> None:
    seen: dict[str, str] = {}
    for old, new in zip(before, after):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping; names absent from ``df`` are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project ``names`` in order, keeping duplicate rows; a missing name is an error."""
    require_columns(df, names)
    return df.select(*[col(n) for n in names])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop ``names``; unlike ``DataFrame.drop`` a missing name is an error."""
    require_columns(df, names)
    return df.drop(*names)


def measure_columns(df: DataFrame, id_columns: Sequence[str], exclude_prefix: str | None = None) -> list[str]:
    """Every column that is not an identifier, minus those starting with ``exclude_prefix``."""
    return [
        c
        for c in df.columns
        if c not in id_columns and not (exclude_prefix and c.startswith(exclude_prefix))
    ]


def add_constant(df: DataFrame, name: str, value) -> DataFrame:
    return df.withColumn(name, F.lit(value))


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``subset`` is null."""
    require_columns(df, subset)
    return df.dropna(how="any", subset=list(subset))


def nullify_missing_tokens(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn whole-cell missing tokens into nulls in the given (default: all string) columns."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    wanted = set(columns)
    return df.select(
        *[null_if_missing(col(c)).alias(c) if c in wanted else col(c) for c in df.columns]
    )
