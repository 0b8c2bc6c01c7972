"""Each job with an expected-result statement returns the same multiset of rows as DuckDB.

Runs on the small tables and on the copy with nulls, repeated rows and repeated keys.
On that copy some warehouse tables break their contract (a country code with two names,
a quarter with only some of its metrics); the job must then fail, and the check jobs
must report the violation.
"""

from __future__ import annotations

import pytest

from starloom.operators.contracts import ContractViolation
from starloom.plans import jobs
from starloom.plans.expected_sql import expected_sql
from tests.compare import diff, duckdb_rows, same_rows, spark_rows

STATEMENTS = expected_sql()


def _violations_reported(spark, location: str) -> int:
    total = 0
    for check in (jobs.check_not_null, jobs.check_value_fits):
        total += sum(r.violations for r in check(spark, location).collect())
    total += sum(r.duplicated_keys for r in jobs.check_unique(spark, location).collect())
    return total


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_expected_sql(spark, data_dir, name, folder):
    location = f"{data_dir}/{folder}"
    try:
        got = spark_rows(getattr(jobs, name)(spark, location))
    except ContractViolation:
        assert folder == "odd", "a contract failure on the clean tables"
        assert _violations_reported(spark, location) > 0
        return
    want = duckdb_rows(STATEMENTS[name], location)
    assert sum(got.values()) == sum(want.values()), diff(got, want)
    assert same_rows(got, want), diff(got, want)
