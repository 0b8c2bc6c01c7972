"""Reports on the quality of raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.tokens import MISSING_TOKENS
from starloom.operators.columns import col


#: Rows whose cells one task counts before they are shuffled.
ROWS_PER_TASK = 500_000


def column_profile(raw: DataFrame, table: str) -> DataFrame:
    """One row per flat column: rows, null cells, missing-value tokens (text columns) and
    exact number of distinct other values.

    The table is read once. Its cells become (column, value) pairs, which are counted
    before they are shuffled, so a value that fills a column travels once per task. Rows are
    first dealt over tasks in parts of bounded size, because a task holds a count for every
    distinct value that it meets.
    """
    texts = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)]

    def exact_text(name: str, kind: T.DataType):
        # Local time repeats an hour a year; microseconds tell all instants apart.
        return (F.unix_micros(col(name)) if isinstance(kind, T.TimestampType) else col(name)).cast("string")

    flat = [f for f in raw.schema.fields if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), exact_text(f.name, f.dataType).alias("value")) for f in flat])
    parts = -(-raw.count() // ROWS_PER_TASK)
    rows = raw.repartition(parts, F.monotonically_increasing_id()) if parts > 1 else raw
    counted = rows.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    token = col("value").isNotNull() & col("value").isin(*MISSING_TOKENS) & col("column_name").isin(*texts)
    found = counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(col("value").isNull(), col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(token, col("n"))), F.lit(0)).alias("tokens"),
        F.count_if(col("value").isNotNull() & ~token).alias("distinct_values"),
    )
    # An empty table has no cells but still has its columns.
    names = raw.sparkSession.createDataFrame([(f.name,) for f in flat], "column_name string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "tokens", "distinct_values")]
    return names.join(found, "column_name", "left").select(F.lit(table).alias("table_name"), "column_name", *counts)
