"""Loads from raw files, incremental loads, contact history and the merged contact table."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom.operators.columns import sanitize_sink_columns
from starloom.operators.contracts import ContractViolation
from starloom.plans import banking, incremental
from starloom.sources.raw import read_source
from starloom.sources.versions import StoredTables


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def small(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def contacts(spark, small):
    return read_source(spark, small, "bank_contacts").cache()


def load(spark, contacts, target: str, groups: list[list]) -> None:
    for times in groups:
        incremental.load_landings(spark, contacts.where(F.col("landed_at").isin(times)), target)


def test_incremental_load_ignores_grouping_and_replay(spark, contacts, scratch):
    times = [r[0] for r in contacts.select("landed_at").distinct().orderBy("landed_at").collect()]
    third = len(times) // 3
    load(spark, contacts, f"{scratch}/once", [times])
    load(spark, contacts, f"{scratch}/split", [times[:third], times[: third + 5], times[third + 5 :], times[:2]])
    once, split = (incremental.clients_with_contacts(spark, f"{scratch}/{t}") for t in ("once", "split"))
    assert same(once, split)
    assert once.agg(F.sum("contacts"), F.max("client_skey"), F.count("*")).first()[0] == contacts.count()
    want = banking.marketing_conversion_report(banking.clean_banking(contacts))
    report = incremental.conversion_report(spark, f"{scratch}/split").where("marital is not null")
    assert same(report, want)


def test_failed_and_interrupted_loads_change_nothing(spark, contacts, scratch, monkeypatch):
    times = [r[0] for r in contacts.select("landed_at").distinct().orderBy("landed_at").limit(6).collect()]
    load(spark, contacts, scratch, [times[:3]])
    before = incremental.clients_with_contacts(spark, scratch).collect()
    later = contacts.where(F.col("landed_at").isin(times[3:]))
    with pytest.raises(ContractViolation, match="duration"):
        incremental.load_landings(spark, later.withColumn("duration", F.lit("99999999999")), scratch)
    with monkeypatch.context() as stopped:
        stopped.setattr(StoredTables, "commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            incremental.load_landings(spark, later, scratch)
    assert sorted(incremental.clients_with_contacts(spark, scratch).collect()) == sorted(before)
    assert incremental.load_landings(spark, later, scratch) == times[3:]
    assert incremental.clients_with_contacts(spark, scratch).agg(F.sum("contacts")).first()[0] == contacts.where(F.col("landed_at").isin(times)).count()


def test_history_keeps_a_return_to_old_values(spark):
    # Deliveries made up for the test: the outcome changes and changes back.
    rows = [(1, day, y, f"{day}.csv") for day, y in ((1, "no"), (2, "no"), (3, "yes"), (4, "no"), (4, "no"))]
    clean = spark.createDataFrame(rows, "contact_id long, day int, y string, source_file string").select(
        "contact_id", F.make_timestamp(F.lit(2024), F.lit(1), "day", F.lit(2), F.lit(0), F.lit(0)).alias("landed_at"),
        *[F.lit(None).cast("string").alias(c) for c in banking.CLEAN_COLUMNS if c not in ("contact_id", "landed_at", "source_file", "subscribed")],
        (F.col("y") == "yes").alias("subscribed"), "source_file",
    )
    got = incremental.contact_history(clean).orderBy("version").collect()
    assert [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.deliveries, r.subscribed) for r in got] == [
        (1, 1, 3, 2, False), (2, 3, 4, 1, True), (3, 4, None, 1, False)
    ]


def test_history_covers_every_delivery(spark, contacts):
    history = incremental.contact_history(banking.clean_banking(contacts))
    assert history.agg(F.sum("deliveries")).first()[0] == contacts.select("contact_id", "landed_at").distinct().count()
    assert history.where("valid_to is null").count() == contacts.select("contact_id").distinct().count()


def bytes_read(spark) -> int:
    return sum(s.getBytesRead() for s in spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())


def test_sink_headers_lose_quotes_and_dots(spark):
    df = spark.createDataFrame([(1, 2, 3)], ['"a"', "b.c", "default"])
    assert sanitize_sink_columns(df).columns == ["a", "b_c", "default"]
    with pytest.raises(ValueError):
        sanitize_sink_columns(spark.createDataFrame([(1, 2)], ["b.c", "b_c"]))
