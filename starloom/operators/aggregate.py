"""Grouping operators: distinct dimensions, conversion metrics, the latest row per key
and dense ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.columns import col


def distinct_dimension(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows over ``columns`` with nulls equal to each other."""
    return df.select(*[col(c) for c in columns]).distinct()


def conversion_metrics(
    df: DataFrame,
    keys: Sequence[str],
    flag: str,
    drop_null_keys: bool = True,
    scale: int | None = 10,
) -> DataFrame:
    """Per group: ``total_contacts`` (every row, null flags included), ``total_subscribed``
    (true flags, 0 if none) and ``conversion_rate`` (mean of the non-null flags, rounded to
    ``scale`` places; null when the group has no non-null flag)."""
    if drop_null_keys:
        df = df.dropna(subset=list(keys))
    rate = F.avg(col(flag).cast("int"))
    if scale is not None:
        rate = F.round(rate, scale)
    return df.groupBy(*[col(k) for k in keys]).agg(
        F.count(F.lit(1)).cast("int").alias("total_contacts"),
        F.count_if(col(flag)).cast("int").alias("total_subscribed"),
        rate.alias("conversion_rate"),
    )


def outcome_counts(df: DataFrame, keys: Sequence[Column | str], outcome: Column) -> DataFrame:
    """``contacts``, ``subscribed`` (outcome exactly ``yes``) and ``conversion_rate``
    (subscribed over rows whose outcome is exactly ``yes`` or ``no``; null if none)."""
    decided = F.count_if(outcome.isin("yes", "no"))
    subscribed = F.count_if(outcome == "yes")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("contacts"),
        subscribed.alias("subscribed"),
        F.when(decided > 0, subscribed / decided).alias("conversion_rate"),
    )


def latest_per_key(df: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """The row with the largest ``order`` for each ``key``, projected to ``columns``.

    Written as an aggregate of ``max(struct(order, ...))`` rather than a window, so a key
    holding a large share of the rows is reduced map-side before the shuffle instead of
    landing whole in one task. Rows tied on (key, order) must be equal for the choice to
    be arbitrary-free; otherwise the largest struct wins, which is still deterministic.
    """
    others = [c for c in columns if c not in (key, order)]
    packed = F.max(F.struct(col(order).alias(order), *[col(c).alias(c) for c in others])).alias("_latest")
    out = df.groupBy(col(key)).agg(packed)
    return out.select(col(key), *[F.col("_latest").getField(c).alias(c) for c in [order] + others]).select(
        *[col(c) for c in columns]
    )


def rank_desc(df: DataFrame, partition: Sequence[str], value: str, name: str = "rank") -> DataFrame:
    """``1 +`` the number of rows in the partition with a strictly higher ``value``: ties
    share a rank and the next rank skips (SQL ``rank``)."""
    w = Window.partitionBy(*[col(p) for p in partition]).orderBy(col(value).desc())
    return df.withColumn(name, F.rank().over(w))
