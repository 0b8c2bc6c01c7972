"""Warehouse sinks: a staged full refresh of Parquet tables and a JDBC writer.

A full refresh writes the new rows beside the target first (``_staging/<run>/<table>``)
and only then swaps them in with two renames through the cluster's file system: the
current folder moves to ``_previous/<table>-<run>`` and the staged folder takes its place.
A failure while computing or writing the new rows therefore leaves the old table intact.
The library never deletes a previous version (pruning them is an operator's decision);
it only removes the staging folder its own run created.

Renames are atomic per folder on HDFS-like file systems but not across several tables,
and object stores implement a rename as a copy, so a crash between two swaps can leave
some tables refreshed and others not. Running the load again converges, because every
run recomputes all tables from the sources.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.columns import sanitize_sink_columns

log = logging.getLogger(__name__)

FULL_REFRESH = "WRITE_TRUNCATE"


def file_system(spark: SparkSession, path: str):
    """The path's file system and the path itself, as the cluster sees them."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = file_system(spark, src)
    _, d = file_system(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def _delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging only)."""
    fs, p = file_system(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def restore_interrupted(spark: SparkSession, target: str) -> None:
    """Put the newest previous version back where a stop between the two renames of a
    refresh left no table."""
    parent, name = target.rstrip("/").rsplit("/", 1)
    fs, previous = file_system(spark, f"{parent}/_previous")
    if exists(spark, target) or not fs.exists(previous):
        return
    kept = [f for f in fs.listStatus(previous) if f.getPath().getName().rsplit("-", 1)[0] == name]
    if kept:
        newest = max(kept, key=lambda f: f.getModificationTime())
        log.warning("restoring %s after an interrupted refresh", name)
        _rename(spark, newest.getPath().toString(), target)


@dataclass
class StagedTable:
    name: str
    target: str
    staged: str | None
    rows: int

    @property
    def status(self) -> str:
        return "loaded" if self.rows > 0 else "skipped"


def check_disposition(disposition: str, table: str) -> None:
    if disposition != FULL_REFRESH:
        log.warning("unsupported write disposition %r for %s; doing a full refresh", disposition, table)


def stage_table(df: DataFrame, name: str, target: str, staging_root: str) -> StagedTable:
    """Write ``df`` under ``staging_root`` unless it is empty; count the staged rows. A
    table that an interrupted refresh left aside is first put back."""
    restore_interrupted(df.sparkSession, target)
    if df.isEmpty():
        log.warning("skipping load of empty input into %s; its old rows stay", name)
        return StagedTable(name, target, None, 0)
    staged = f"{staging_root.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(staged)
    rows = df.sparkSession.read.parquet(staged).count()
    return StagedTable(name, target, staged, rows)


def swap_in(spark: SparkSession, table: StagedTable, run_id: str) -> None:
    """Replace the target folder with the staged one; the old folder is kept aside."""
    if table.staged is None:
        return
    if exists(spark, table.target):
        parent = table.target.rstrip("/").rsplit("/", 1)[0]
        _rename(spark, table.target, f"{parent}/_previous/{table.name}-{run_id}")
    _rename(spark, table.staged, table.target)
    log.info("loaded %d rows into %s", table.rows, table.name)


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def refresh_table(
    df: DataFrame,
    target: str,
    name: str | None = None,
    disposition: str = FULL_REFRESH,
    run_id: str | None = None,
) -> StagedTable:
    """Full refresh of one Parquet table folder: staged write, then swap. An empty input
    is skipped and the old rows stay. Any other disposition warns and refreshes."""
    spark = df.sparkSession
    name = name or target.rstrip("/").rsplit("/", 1)[-1]
    check_disposition(disposition, name)
    run_id = run_id or new_run_id()
    parent = target.rstrip("/").rsplit("/", 1)[0]
    staging_root = f"{parent}/_staging/{run_id}"
    staged = stage_table(df, name, target, staging_root)
    swap_in(spark, staged, run_id)
    _delete_own(spark, staging_root)
    return staged


def load_tables(
    spark: SparkSession,
    tables: list[tuple[str, DataFrame]],
    target_root: str,
    disposition: str = FULL_REFRESH,
    on_swapped: Callable[[str], None] | None = None,
) -> list[StagedTable]:
    """Stage every table, then swap them in the given order. ``on_swapped(name)`` runs
    after each swap (progress reporting)."""
    run_id = new_run_id()
    root = target_root.rstrip("/")
    staging_root = f"{root}/_staging/{run_id}"
    staged = []
    for name, df in tables:
        check_disposition(disposition, name)
        staged.append(stage_table(df, name, f"{root}/{name}", staging_root))
    for t in staged:
        swap_in(spark, t, run_id)
        if on_swapped is not None:
            on_swapped(t.name)
    _delete_own(spark, staging_root)
    return staged


def write_report(df: DataFrame, warehouse: str, name: str) -> DataFrame:
    """Refresh a report or quarantine table beside the warehouse tables and return it as
    stored."""
    target = f"{warehouse.rstrip('/')}/reports/{name}"
    refresh_table(df, target, name)
    if exists(df.sparkSession, target):
        return df.sparkSession.read.parquet(target)
    return df.sparkSession.createDataFrame([], df.schema)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
) -> int:
    """Replace the rows of an existing database table over JDBC.

    Columns are matched by name after removing ``"`` and turning ``.`` into ``_``; Spark
    quotes identifiers such as ``default`` itself. The table is truncated (its definition
    kept) and rows are inserted in batches of ``batch_size``; with transactions off each
    batch commits on its own. An empty input is skipped. Errors are logged and re-raised.
    Returns the number of rows written.
    """
    if df.isEmpty():
        log.warning("skipping load of empty input into %s", table)
        return 0
    out = sanitize_sink_columns(df)
    opts = {"truncate": "true", "batchsize": str(batch_size), "isolationLevel": "NONE"}
    opts.update(properties or {})
    try:
        out.write.mode("overwrite").options(**opts).jdbc(url, table)
    except Exception:
        log.exception("insert into %s failed", table)
        raise
    rows = df.sparkSession.read.options(**(properties or {})).jdbc(url, table).count()
    log.info("loaded %d rows into %s", rows, table)
    return rows
