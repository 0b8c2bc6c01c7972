"""Approximate reports against brute-force answers computed from the same rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from starloom.plans import banking, jobs, loans
from starloom.sources.raw import read_source


def _rank_ok(sorted_values, value, q, tolerance_rows):
    """``value`` occurs in ``sorted_values`` at a rank within ``tolerance_rows`` of q*n."""
    n = len(sorted_values)
    target = q * n
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(tolerance_rows, 1) + 1


def test_distinct_profile_estimates_within_five_percent(spark, data_dir):
    loc = f"{data_dir}/odd"
    clean = banking.clean_banking(read_source(spark, loc, "bank_contacts"))
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in clean.select("job", "age", "marital", "education", "default").collect():
        exact[r.job].add((r.age, r.marital, r.education, r.default))
        rows[r.job] += 1
    for r in jobs.approx_distinct_profiles(spark, loc).collect():
        assert r.rows == rows[r.job]
        assert abs(r.profiles_estimate - len(exact[r.job])) <= 0.05 * len(exact[r.job])


def test_balance_quantiles_within_rank_error(spark, data_dir):
    loc = f"{data_dir}/sf0.01"
    clean = banking.clean_banking(read_source(spark, loc, "bank_contacts"))
    values = defaultdict(list)
    for r in clean.where("balance is not null").select("job", "balance").collect():
        values[r.job].append(r.balance)
    for r in jobs.approx_balance_quantiles(spark, loc).collect():
        v = sorted(values[r.job])
        assert r.n == len(v)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            assert _rank_ok(v, got, q, 0.01 * len(v)), (r.job, q, got)


def test_loan_quantiles_within_rank_error(spark, data_dir):
    loc = f"{data_dir}/sf0.01"
    clean = loans.clean_student_loans(read_source(spark, loc, "school_loans"))
    per_school = defaultdict(Decimal)
    state_of = {}
    for r in clean.select("ope_id", "state_code", "loan_amount_usd").collect():
        per_school[r.ope_id] += r.loan_amount_usd
        state_of[r.ope_id] = r.state_code
    by_state = defaultdict(list)
    for ope, total in per_school.items():
        by_state[state_of[ope]].append(total)
    for r in jobs.approx_loan_amount_quantiles(spark, loc).collect():
        v = sorted(by_state[r.state_code])
        assert r.schools == len(v)
        assert _rank_ok(v, r.p50, 0.5, 0.01 * len(v))
        assert _rank_ok(v, r.p90, 0.9, 0.01 * len(v))
