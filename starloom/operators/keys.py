"""Dense surrogate keys 1..n in a given order, computed in parallel.

A global ``row_number()`` window runs in a single task. Instead the rows are range-sorted
across partitions, tagged with ``monotonically_increasing_id`` (partition index in the
upper bits, row position in the lower 33 bits), and materialised as a table in the shared
checkpoint folder so that the sampled range bounds cannot change on recomputation. The per
partition row counts (one row per partition, so their size is bounded by the partition
count, not the data) become cumulative offsets that are broadcast back.

A random tie-breaker is the last sort key. Callers order by enough columns that tied
rows are identical, so the tie-breaker never changes the result; it only lets the range
partitioner split a value that holds a large share of the rows across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import materialize

_ROW_BITS = 33


def sort_key(c: Column, descending: bool = False) -> Column:
    """Ascending with nulls last (or descending with nulls last)."""
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def with_dense_key(df: DataFrame, key_name: str, order_by: Sequence[Column], seed: int = 17) -> DataFrame:
    """Prepend ``key_name`` = 1..n following ``order_by`` (Columns with their direction).

    The sorted, tagged rows are materialised once; an empty input gives an empty result.
    """
    columns = df.columns
    ordered = df.orderBy(*order_by, F.rand(seed))
    tagged = ordered.withColumn("_row_id", F.monotonically_increasing_id())
    snap = materialize(tagged, f"keys-{key_name}")
    part = F.shiftright(F.col("_row_id"), _ROW_BITS)
    counts = snap.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    position = F.col("_row_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    joined = snap.join(F.broadcast(offsets), part == F.col("_part"))
    return joined.select((F.col("_offset") + position + 1).alias(key_name), *[F.col(f"`{c}`") for c in columns])
