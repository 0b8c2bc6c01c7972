"""Replay-safe streaming sinks.

Aggregations run in ``update`` mode: each micro-batch emits the current value of every
key it touched. ``changelog_writer`` appends those rows tagged with the batch id, and
``latest_by_key`` reads the table back as the most recent row per key. A batch replayed
after a failure carries the same id and the same rows, so it changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.sinks import exists

BATCH_ID = "_batch_id"


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return write


def latest_by_key(spark: SparkSession, path: str, keys: Sequence[str], schema) -> DataFrame:
    """The latest row per key of a changelog folder (empty when nothing was written)."""
    columns = [f.name for f in schema.fields]
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(path)
    others = [c for c in columns if c not in keys]
    packed = F.max(F.struct(F.col(BATCH_ID), *[F.col(f"`{c}`") for c in others])).alias("_l")
    return log.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(packed).select(
        *[F.col(f"`{k}`") for k in keys], *[F.col("_l").getField(c).alias(c) for c in others]
    ).select(*[F.col(f"`{c}`") for c in columns])


def run_to_end(query) -> None:
    """Wait for a query started with ``trigger(availableNow=True)`` and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
