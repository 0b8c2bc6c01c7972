"""Values that break a table's rules fail the load, and loads and streams recover.

The altered rows are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.functions.numbers import parse_int
from starloom.operators.contracts import ColumnSpec, ContractViolation, TableSpec, conform
from starloom.plans import jobs
from starloom.sources import sinks

SOURCES = ("bank_contacts", "school_loans", "country_indicators")


def _altered(spark, data_dir, folder: str, table: str, changes: dict) -> str:
    """A copy of the smallest sources with some columns of one table replaced."""
    for name in SOURCES:
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        rows.withColumns(changes if name == table else {}).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    ("table", "column", "value", "found"),
    [
        ("bank_contacts", "balance", "12345678901234567890", "fact_banking_campaign.balance"),
        ("bank_contacts", "duration", "98765432109", "fact_banking_campaign.duration"),
        ("bank_contacts", "default", "maybe", "dim_banking_client.default"),
        ("country_indicators", "country_code", "QQQQ", "dim_country.country_code"),
    ],
)
def test_a_value_that_does_not_fit_stops_both_loads(spark, data_dir, scratch, table, column, value, found):
    key = {"bank_contacts": "contact_id", "country_indicators": "country_name"}[table]
    changed = F.when(F.xxhash64(key) % 5 == 0, F.lit(value)).otherwise(F.col(column))
    source = _altered(spark, data_dir, f"{scratch}/in", table, {column: changed})
    counts = {f"{r.table_name}.{r.column_name}": r.violations for r in jobs.check_value_fits(spark, source).collect()}
    assert counts[found] > 0
    for load in (jobs.run_etl_into, jobs.load_warehouse_into):
        with pytest.raises(ContractViolation, match=found):
            load(spark, source, f"{scratch}/out")
        assert not sinks.exists(spark, f"{scratch}/out")


def test_padding_never_shortens_and_numbers_are_whole_texts(spark):
    spec = TableSpec("t", (ColumnSpec("code", "string", pad_to=3),))
    codes = spark.createDataFrame([("AB",), ("ABCD",), (None,)], "code string")
    assert [r.code for r in conform(codes, spec).collect()] == ["AB ", "ABCD", None]
    assert spark.range(1).select(parse_int(F.lit("7\n"))).first()[0] is None


def test_added_sheet_columns_are_read(spark, data_dir, scratch):
    source = _altered(spark, data_dir, f"{scratch}/q5", "school_loans", {"recipients_q5": F.lit("5")})
    assert jobs.clean_student_loans(spark, source).where("quarter_n = 5 and recipients_n >= 5").count() > 0
    source = _altered(spark, data_dir, f"{scratch}/total", "school_loans", {"total": F.lit(5)})
    with pytest.raises(Exception, match="no quarter suffix"):
        jobs.clean_student_loans(spark, source).count()


def test_an_interrupted_refresh_recovers(spark, scratch):
    target = f"{scratch}/w/t"
    sinks.refresh_table(spark.range(5).toDF("a"), target)
    sinks._rename(spark, target, f"{scratch}/w/_previous/t-0123456789ab")
    assert sinks.refresh_table(spark.range(0).toDF("a"), target).status == "skipped"
    assert spark.read.parquet(target).count() == 5
