"""Dense keys under any partitioning, table checks, staged refresh, and plan shape."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starloom.operators.contracts import ColumnSpec, TableSpec, check_unique, not_null_violations
from starloom.operators.keys import sort_key, with_dense_key
from starloom.operators.reshape import pivot_sum, unpivot
from starloom.plans import banking, jobs
from starloom.sources.sinks import refresh_table


def test_dense_keys_follow_order_under_any_partitioning(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", None]), rnd.randint(0, 5)) for _ in range(500)]
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1]))
    for parts in (1, 7, 23):
        df = spark.createDataFrame(rows, "s string, n int").repartition(parts)
        keyed = with_dense_key(df, "k", [sort_key(F.col("s")), sort_key(F.col("n"))]).orderBy("k").collect()
        assert [r.k for r in keyed] == list(range(1, 501))
        assert [(r.s, r.n) for r in keyed] == expected


def test_dense_keys_split_a_hot_value(spark):
    df = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("v"))
    keyed = with_dense_key(df, "k", [sort_key(F.col("v"))])
    assert keyed.select(F.min("k"), F.max("k"), F.count_distinct("k")).first() == (1, 3000, 3000)


def test_unpivot_then_pivot_keeps_sums(spark):
    df = spark.createDataFrame([("x", 1.0, 2.0), ("x", 3.0, None), ("y", None, 5.0)], "id string, a double, b double")
    long = unpivot(df, ["id"], ["a", "b"], "m", "v").withColumn("v", F.col("v").cast("double"))
    wide = {r.id: (r.a, r.b) for r in pivot_sum(long, ["id"], "m", ["a", "b"], "v").collect()}
    assert wide == {"x": (4.0, 2.0), "y": (None, 5.0)}


def test_unique_check_ignores_keys_with_nulls(spark):
    spec = TableSpec("t", (ColumnSpec("a", "string", nullable=False), ColumnSpec("b", "string")), unique=(("a", "b"),))
    df = spark.createDataFrame([("x", None), ("x", None), ("y", "1"), ("y", "1"), (None, "2")], "a string, b string")
    r = check_unique({"t": (df, spec)}).collect()[0]
    assert (r.rows, r.duplicated_keys, r.duplicate_rows) == (5, 1, 2)
    assert not_null_violations(df, spec).collect()[0].violations == 1


def test_refresh_is_idempotent_and_skips_empty(spark, scratch):
    target = f"{scratch}/wh/t"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert refresh_table(df, target).status == "loaded"
    assert refresh_table(df, target).status == "loaded"
    assert refresh_table(spark.createDataFrame([], df.schema), target).status == "skipped"
    back = spark.read.parquet(target)
    assert sorted(back.collect()) == sorted(df.collect())


def test_run_etl_loads_all_tables(spark, data_dir, scratch):
    out = {r.table_name: (r.rows, r.status) for r in jobs.run_etl_into(spark, f"{data_dir}/sf0.001", f"{scratch}/wh").collect()}
    assert len(out) == 8 and all(s == "loaded" and n > 0 for n, s in out.values())
    assert out["fact_banking_campaign"][0] == spark.read.parquet(f"{data_dir}/sf0.001/bank_contacts.parquet").count()


def test_missing_source_fails_before_reading(spark, scratch):
    import pytest

    with pytest.raises(FileNotFoundError):
        jobs.extract_sources(spark, f"{scratch}/nothing-here")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_is_native_and_partially_aggregated(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/bank_contacts.parquet")
    plan = plan_text(banking.marketing_conversion_report(banking.clean_banking(raw)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "partial_" in plan
    read_schema = plan.split("ReadSchema:", 1)[1].split("\n", 1)[0]
    assert "housing" not in read_schema and "job" in read_schema
