"""Reshaping: unpivot (wide to long), pivot with a sum, and flattening nested documents.

All three are narrow or partially aggregated plans: unpivot and flatten are a ``Generate``
over each row (no shuffle), and the pivot is one hash aggregation with map-side combine
whose output columns are given by the caller rather than discovered by an extra job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.columns import col, require_columns


def unpivot(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str],
    variable_name: str = "variable",
    value_name: str = "value",
) -> DataFrame:
    """One row per input row and value column; the value columns are cast to string first
    so mixed types unpivot, and nulls are kept."""
    require_columns(df, list(ids) + list(values))
    if not values:
        raise ValueError("unpivot needs at least one value column")
    pairs = F.array(
        *[F.struct(F.lit(v).alias(variable_name), col(v).cast("string").alias(value_name)) for v in values]
    )
    return df.select(*[col(i) for i in ids], F.inline(pairs))


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    pivot_column: str,
    pivot_values: Sequence[str],
    value_column: str,
    drop_null_keys: bool = True,
) -> DataFrame:
    """Long to wide: one column per ``pivot_values`` entry holding the sum of
    ``value_column``; null when a key has no value for it. Rows with a null key are dropped
    when ``drop_null_keys`` (spreadsheet pivots do this)."""
    if drop_null_keys:
        df = df.dropna(subset=list(keys))
    aggs = [
        F.sum(F.when(col(pivot_column) == p, col(value_column))).alias(p) for p in pivot_values
    ]
    return df.groupBy(*[col(k) for k in keys]).agg(*aggs)


def flatten_nested(
    df: DataFrame,
    parent_columns: Sequence[str],
    outer_array: str,
    inner_array: str,
) -> DataFrame:
    """Explode two nested levels of arrays of structs into one row per inner element.

    ``outer_array`` is an array of structs one of whose fields is ``inner_array``, itself an
    array of structs. Parent columns and the outer struct's other fields are repeated on
    every row. A null or empty list at either level yields no rows.
    """
    outer = df.select(*[col(c) for c in parent_columns], F.inline(col(outer_array)))
    outer_fields = [c for c in outer.columns if c not in parent_columns and c != inner_array]
    return outer.select(
        *[col(c) for c in parent_columns],
        *[col(c) for c in outer_fields],
        F.inline(col(inner_array)),
    )


def array_of_structs(rows: Sequence[dict[str, Column]]) -> Column:
    """Build ``array(struct(...), ...)`` from dictionaries of aliased columns."""
    return F.array(*[F.struct(*[c.alias(k) for k, c in r.items()]) for r in rows])
