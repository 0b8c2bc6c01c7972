"""Pipeline rules on small hand-built inputs.

School names, codes and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.operators.aggregate import conversion_metrics, latest_per_key
from starloom.operators.contracts import ContractViolation
from starloom.plans import banking, indicators, loans
from starloom.sources.schemas import BANK_CONTACTS, COUNTRY_INDICATORS, SCHOOL_LOANS


def contacts(spark, rows):
    """Raw contacts from dicts; unspecified cells take ordinary values."""
    base = {
        "contact_id": 1, "age": "35", "job": "manager", "marital": "married", "education": "tertiary",
        "default": "no", "balance": "100", "housing": "no", "loan": "no", "contact": "cellular", "day": "5",
        "month": "may", "duration": "60", "campaign": "1", "pdays": "-1", "previous": "0", "poutcome": "unknown",
        "y": "no", "emp_var_rate": "1.1", "contacted_at": dt.datetime(2024, 5, 5, 10), "landed_at": dt.datetime(2024, 5, 6, 2),
        "source_file": "contacts_20240506.csv",
    }
    return spark.createDataFrame([{**base, **r} for r in rows], BANK_CONTACTS)


def test_report_rates_and_null_marital(spark):
    raw = contacts(spark, [
        {"job": "a", "y": "yes"}, {"job": "a", "y": "no"}, {"job": "a", "y": "no"},
        {"job": "b", "y": "yes"}, {"job": "b", "y": "no"}, {"job": "b", "y": "YES"},
        {"job": "c", "y": "maybe"}, {"job": "d", "marital": "NA"},
    ])
    report = {r.job: r for r in banking.marketing_conversion_report(banking.clean_banking(raw)).collect()}
    assert (report["a"].total_contacts, report["a"].total_subscribed, report["a"].conversion_rate) == (3, 1, 0.3333333333)
    assert (report["b"].total_contacts, report["b"].total_subscribed, report["b"].conversion_rate) == (3, 1, 0.5)
    assert (report["c"].total_contacts, report["c"].total_subscribed, report["c"].conversion_rate) == (1, 0, None)
    assert "d" not in report


def test_clean_keeps_every_row_and_headers(spark):
    raw = contacts(spark, [{"job": "unknown"}, {"job": "unknown"}]).withColumnRenamed("age", "Age")
    clean = banking.clean_banking(raw)
    assert clean.count() == 2
    assert clean.columns[:2] == ["contact_id", "age"]
    assert {r.job for r in clean.collect()} == {"unknown_group"}


def test_client_dimension_rules(spark):
    raw = contacts(spark, [{"age": "40"}, {"age": "40"}, {"age": "30", "default": "yes"}])
    dim = banking.dim_banking_client(banking.clean_banking(raw)).orderBy("client_skey").collect()
    assert [(r.client_skey, r.age, r.default) for r in dim] == [(1, 30, True), (2, 40, False)]
    with pytest.raises(Exception):
        banking.dim_banking_client(banking.clean_banking(contacts(spark, [{"default": "unknown"}])))
    with pytest.raises(ContractViolation):
        banking.dim_banking_client(banking.clean_banking(contacts(spark, [{"default": "yes"}, {"default": "y"}])))


def test_campaign_fact_has_unfilled_columns_and_dense_keys(spark):
    raw = contacts(spark, [{}, {}, {"duration": "5"}])
    fact = banking.fact_banking_campaign(banking.clean_banking(raw)).orderBy("campaign_skey").collect()
    assert [r.campaign_skey for r in fact] == [1, 2, 3]
    assert fact[0].duration == 5
    assert all(r.client_skey is None and r.contact_method is None for r in fact)


def test_latest_per_key_prefers_later_landing(spark):
    raw = contacts(spark, [
        {"contact_id": 1, "y": "no", "landed_at": dt.datetime(2024, 5, 6, 2)},
        {"contact_id": 1, "y": "yes", "landed_at": dt.datetime(2024, 5, 9, 2)},
        {"contact_id": 2, "y": "no"},
    ])
    got = {r.contact_id: r.y for r in latest_per_key(raw, "contact_id", "landed_at", ["contact_id", "landed_at", "y"]).collect()}
    assert got == {1: "yes", 2: "no"}


def sheet(spark, rows):
    base = {c.name: None for c in SCHOOL_LOANS.fields}
    base.update({"ope_id": "00100200", "school": 'Made-up "College", Main\nCampus', "state": "ZZ", "zip_code": "01234", "school_type": "Public"})
    return spark.createDataFrame([{**base, **r} for r in rows], SCHOOL_LOANS)


def test_loan_quarters_parse_sum_and_drop(spark):
    q1 = {"recipients_q1": "1,200", "loans_originated_q1": "1,300", "loan_amount_usd_q1": "$10,000.50", "disbursement_amount_usd_q1": "$9,000"}
    q2 = {"recipients_q2": "-", "loans_originated_q2": "(1,200)", "loan_amount_usd_q2": "1d", "disbursement_amount_usd_q2": ""}
    q3 = {"disbursements_q3": "5", "notes": "figures revised"}
    out = loans.clean_student_loans(sheet(spark, [{**q1, **q2, **q3}, {**q1, **q2, **q3}])).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.ope_id, r.zip_code, r.quarter_n) == ("00100200", "01234", 1)
    assert (r.recipients_n, r.loans_originated_n) == (2400, 2600)
    assert (r.loan_amount_usd, r.disbursement_amount_usd) == (Decimal("20001.00"), Decimal("18000.00"))
    assert r.school_name.endswith("Main\nCampus")


def test_loan_rows_with_null_identifier_are_dropped(spark):
    q1 = {"recipients_q1": "1", "loans_originated_q1": "1", "loan_amount_usd_q1": "$1", "disbursement_amount_usd_q1": "$1"}
    assert loans.clean_student_loans(sheet(spark, [{**q1, "state": None}])).count() == 0


def test_loan_measure_without_quarter_holding_a_number_fails(spark):
    df = sheet(spark, [{"recipients_q1": "1"}]).withColumn("total", F.lit("5"))
    with pytest.raises(Exception):
        loans.clean_student_loans(df).collect()
    ok = sheet(spark, [{"recipients_q1": "1"}]).withColumn("remarks", F.lit("text only"))
    assert loans.clean_student_loans(ok).count() == 1


def docs(spark, rows):
    return spark.createDataFrame(rows, COUNTRY_INDICATORS)


def test_flatten_counts_every_entry_and_cleans(spark):
    d = docs(spark, [
        ("AAA", "Aland", [("X.1", "Made-up", [("2000", "1.5"), ("2001", "7"), ("2002", ""), ("2003", None), ("2004", ".."), ("2005", "1,200"), ("2001.0", "0")]),
                          ("X.2", "Empty", []), ("X.3", "Null", None), (None, "No code", [("2000", "1")])]),
        ("BBB", "Bland", None),
        ("CCC", "Cland", []),
    ])
    leaves = indicators.flatten_indicator_leaves(d)
    assert leaves.count() == 8
    flat = indicators.flatten_indicators(leaves).orderBy("year").collect()
    assert [(r.year, r.value) for r in flat] == [(2000, 1.5), (2001, 7.0), (2001, 0.0)]
    reasons = {(r.reason, r.raw_value): r.n_leaves for r in indicators.rejected_indicator_leaves(leaves).collect()}
    assert reasons == {("missing_value", None): 2, ("unparseable_value", ".."): 1, ("unparseable_value", "1,200"): 1, ("missing_indicator_code", None): 1}


def test_year_that_is_no_number_fails(spark):
    d = docs(spark, [("AAA", "Aland", [("X.1", "Made-up", [("", "1.5")])])])
    with pytest.raises(Exception):
        indicators.flatten_indicators(indicators.flatten_indicator_leaves(d)).collect()


def test_country_with_two_names_fails_dimension(spark):
    d = docs(spark, [("AAA", "Aland", [("X.1", "M", [("2000", "1")])]), ("AAA", "Other", [("X.1", "M", [("2001", "2")])])])
    flat = indicators.flatten_indicators(indicators.flatten_indicator_leaves(d))
    with pytest.raises(ContractViolation):
        indicators.dim_country(flat)
    assert [r.country_code for r in indicators.fact_indicator_value(flat).collect()] == ["AAA", "AAA"]


def test_conversion_metrics_counts_null_flags(spark):
    df = spark.createDataFrame([("a", True), ("a", None), ("a", False)], "k string, f boolean")
    r = conversion_metrics(df, ["k"], "f").collect()[0]
    assert (r.total_contacts, r.total_subscribed, r.conversion_rate) == (3, 1, 0.5)
