"""Model quality on held-out calls, and repeatability."""

from __future__ import annotations
from pyspark.sql import functions as F

from starloom.plans import banking, quality
from starloom.sources.raw import read_source


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_late_report_tells_rows_apart_without_moving_their_columns(spark, data_dir):
    raw = read_source(spark, f"{data_dir}/sf0.001", "bank_contacts")
    # Rows made up for the test: they differ only in which of two cells is null.
    row = raw.limit(1).localCheckpoint()
    left, right = (row.withColumns({a: F.lit("x"), b: F.lit(None).cast("string")}) for a, b in (("job", "education"), ("education", "job")))
    report = banking.late_contact_report(left.unionByName(right).unionByName(right))
    assert [(r.rows, r.repeated_rows) for r in report.collect()] == [(3, 1)]
    plan = banking.late_contact_report(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [" in line and "balance" in line]


def test_profile_counts_a_bounded_number_of_rows_per_task(spark, data_dir, monkeypatch):
    raw = read_source(spark, f"{data_dir}/sf0.001", "bank_contacts")
    whole = quality.column_profile(raw, "t").localCheckpoint()
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 1000)
    dealt = quality.column_profile(raw, "t")
    assert "Repartition" in dealt._jdf.queryExecution().optimizedPlan().toString()
    assert same(dealt, whole)
