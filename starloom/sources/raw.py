"""Opening the raw sources.

Sources are stored one table per name under a location (``<location>/<name>.parquet``
for Parquet landings). ``extract_sources`` checks that all three exist before reading any,
so a missing file fails the job before a single row is read or written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.schemas import RAW_SOURCES


def table_path(location: str, name: str, suffix: str = ".parquet") -> str:
    return f"{location.rstrip('/')}/{name}{suffix}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system layer."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One raw Parquet source under its declared schema. The loan sheet may gain columns;
    those that are not declared follow as text."""
    path, schema = table_path(location, name), RAW_SOURCES[name]
    if name != "school_loans":
        return spark.read.schema(schema).parquet(path)
    stored = spark.read.parquet(path)
    added = [f for f in stored.schema.fields if f.name not in schema.names]
    rows = spark.read.schema(T.StructType([*schema.fields, *added])).parquet(path)
    return rows.withColumns({f.name: F.col(f"`{f.name}`").cast("string") for f in added}) if added else rows


def extract_sources(
    spark: SparkSession, location: str, names: Sequence[str] = tuple(RAW_SOURCES)
) -> dict[str, DataFrame]:
    """Open the named sources under ``location``; raise ``FileNotFoundError`` naming every
    missing one before anything is read."""
    missing = [n for n in names if not path_exists(spark, table_path(location, n))]
    if missing:
        raise FileNotFoundError(f"missing raw sources under {location}: {', '.join(missing)}")
    return {n: read_source(spark, location, n) for n in names}
