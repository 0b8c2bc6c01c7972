"""Session helpers: the shared checkpoint folder and scratch locations inside it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder the cluster names.

    Uses the context's checkpoint directory, or the ``spark.checkpoint.dir`` setting when
    the context has none yet. Raises when neither is set: a machine-local fallback would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_location(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder (not created)."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/starloom/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts lineage like a reliable checkpoint (the copy survives the loss of an
    executor) but computes the plan only once: an RDD checkpoint of an uncached plan
    runs it twice, once to count and once to write. Parquet is also columnar and
    compressed, so later scans read only the columns they need.
    """
    path = scratch_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
