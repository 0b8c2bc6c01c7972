"""The wide school loan sheet: one row per school with quarters spread over columns.

The clean turns it into one row per school and quarter with four summed metrics. The
quarter of a measure column is read from its header (``<metric>_q<n>``), so the pivot's
output columns are known before any data is read: each row becomes one struct per quarter
(a ``Generate``, no shuffle), and one aggregation with map-side combine sums repeats.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import null_if_missing, parse_decimal, strip_currency
from starloom.operators.columns import col, measure_columns
from starloom.operators.contracts import ColumnSpec, TableSpec, assert_valid, conform
from starloom.operators.keys import sort_key, with_dense_key
from starloom.operators.reshape import unpivot

ID_COLUMNS = ("ope_id", "school", "state", "zip_code", "school_type")
ID_RENAMES = {"ope_id": "ope_id", "school": "school_name", "state": "state_code", "zip_code": "zip_code", "school_type": "school_type"}
EXCLUDED_PREFIX = "disbursements_q"
QUARTER_SUFFIX = re.compile(r"^(.*)_q([0-9]+)$")

# Metric names in the sheet and in the warehouse; counts are whole numbers, amounts cents.
METRICS = {
    "recipients": "recipients_n",
    "loans_originated": "loans_originated_n",
    "loan_amount_usd": "loan_amount_usd",
    "disbursement_amount_usd": "disbursement_amount_usd",
}
COUNT_METRICS = ("recipients_n", "loans_originated_n")
AMOUNT_METRICS = ("loan_amount_usd", "disbursement_amount_usd")
ACADEMIC_YEAR = "2009-2010"
SCHOOL_COLUMNS = ("ope_id", "school_name", "state_code", "zip_code", "school_type")


def loan_measure_columns(raw: DataFrame) -> list[str]:
    """Every non-identifier column except the disbursement counts."""
    return measure_columns(raw, ID_COLUMNS, EXCLUDED_PREFIX)


def quarter_cell_columns(raw: DataFrame) -> list[str]:
    """Measure columns whose name carries a quarter suffix."""
    return [c for c in loan_measure_columns(raw) if QUARTER_SUFFIX.match(c)]


def unpivot_loan_metrics(raw: DataFrame) -> DataFrame:
    """Wide to long: one row per sheet row and measure column, cells unchanged."""
    return unpivot(raw, ID_COLUMNS, loan_measure_columns(raw), "metric_quarter", "value")


def parse_cell(c):
    """A quarter cell as an exact decimal: null when missing or not a number once every
    ``$`` and ``,`` is removed (so ``-`` and ``(1,200)`` are dropped)."""
    return parse_decimal(strip_currency(null_if_missing(c)))


def clean_student_loans(raw: DataFrame, academic_year: str = ACADEMIC_YEAR, final_types: bool = True) -> DataFrame:
    """One row per school (all five identifiers) and quarter having a number, each metric
    the sum of its numbers; rows with a null identifier are dropped. A measure column
    without a quarter suffix that holds a number fails the job. ``final_types=False`` keeps
    the wide sums (for fit checks)."""
    by_quarter: dict[int, dict[str, str]] = {}
    unquartered: list[str] = []
    for name in loan_measure_columns(raw):
        m = QUARTER_SUFFIX.match(name)
        if m:
            by_quarter.setdefault(int(m.group(2)), {})[m.group(1)] = name
        else:
            unquartered.append(name)
    metrics = [m for m in METRICS if any(m in cols for cols in by_quarter.values())]

    guard = F.lit(True)
    for name in unquartered:
        bad = parse_cell(col(name)).isNotNull()
        msg = F.lit(f"measure column {name!r} has no quarter suffix but holds a number")
        guard = guard & F.coalesce(F.when(bad, F.raise_error(msg).cast("boolean")), F.lit(True))

    cells = F.array(
        *[
            F.struct(
                F.lit(q).alias("quarter_n"),
                *[
                    (parse_cell(col(cols[m])) if m in cols else F.lit(None).cast("decimal(38,10)")).alias(METRICS[m])
                    for m in metrics
                ],
            )
            for q, cols in sorted(by_quarter.items())
        ]
    )
    ids = [col(c).alias(ID_RENAMES[c]) for c in ID_COLUMNS]
    long = raw.where(guard).select(*ids, F.inline(cells))
    has_number = F.lit(False)
    for m in metrics:
        has_number = has_number | col(METRICS[m]).isNotNull()
    kept = long.where(has_number).dropna(subset=list(SCHOOL_COLUMNS))
    sums = kept.groupBy(*SCHOOL_COLUMNS, "quarter_n").agg(*[F.sum(METRICS[m]).alias(METRICS[m]) for m in metrics])

    def finish(name: str):
        c = col(name)
        if not final_types:
            return c.alias(name)
        if name in COUNT_METRICS:
            return F.round(c, 0).cast("bigint").alias(name)
        return F.round(c, 2).cast("decimal(18,2)").alias(name)

    return sums.select(
        *SCHOOL_COLUMNS,
        col("quarter_n").cast("int").alias("quarter_n"),
        F.lit(academic_year).alias("academic_year"),
        *[finish(METRICS[m]) for m in METRICS if m in metrics],
    )


DIM_SCHOOL = TableSpec(
    name="dim_school",
    columns=(
        ColumnSpec("school_skey", "bigint", nullable=False),
        ColumnSpec("ope_id", "string", nullable=False, max_length=10),
        ColumnSpec("school_name", "string", nullable=False, max_length=255),
        ColumnSpec("school_type", "string", max_length=50),
        ColumnSpec("zip_code", "string", max_length=10),
        ColumnSpec("state_code", "string", max_length=10),
    ),
    unique=(("ope_id",),),
    surrogate_key="school_skey",
)

FACT_STUDENT_LOAN = TableSpec(
    name="fact_student_loan",
    columns=(
        ColumnSpec("loan_agg_skey", "bigint", nullable=False),
        ColumnSpec("ope_id", "string", nullable=False, max_length=10),
        ColumnSpec("academic_year", "string", nullable=False, max_length=10),
        ColumnSpec("quarter_n", "int", nullable=False),
        ColumnSpec("recipients_n", "bigint", nullable=False),
        ColumnSpec("loans_originated_n", "bigint", nullable=False),
        ColumnSpec("loan_amount_usd", "decimal(18,2)", nullable=False),
        ColumnSpec("disbursement_amount_usd", "decimal(18,2)", nullable=False),
    ),
    unique=(("ope_id", "academic_year", "quarter_n"),),
    surrogate_key="loan_agg_skey",
    fit_columns=(
        "ope_id", "academic_year", "quarter_n", "recipients_n", "loans_originated_n", "loan_amount_usd", "disbursement_amount_usd",
    ),
)

FACT_LOAN_COLUMNS = ("ope_id", "academic_year", "quarter_n") + tuple(METRICS.values())


def school_rows(clean: DataFrame) -> DataFrame:
    """Distinct schools of the clean rows, before keys."""
    return clean.select(*DIM_SCHOOL.names[1:]).distinct()


def dim_school(clean: DataFrame, validate: bool = True) -> DataFrame:
    """Schools with at least one quarter, keyed 1..n by ope_id; fails on a repeated or
    over-long id or over-long text."""
    keyed = with_dense_key(school_rows(clean), "school_skey", [sort_key(col("ope_id"))])
    if validate:
        assert_valid({"dim_school": (keyed, DIM_SCHOOL)})
    return conform(keyed, DIM_SCHOOL)


def loan_rows(clean: DataFrame) -> DataFrame:
    return clean.select(*FACT_LOAN_COLUMNS)


def fact_student_loan(clean: DataFrame, validate: bool = True) -> DataFrame:
    """One row per clean row keyed 1..n by (ope_id, academic_year, quarter_n); fails on a
    missing metric, a repeated key or a value that does not fit."""
    keyed = with_dense_key(loan_rows(clean), "loan_agg_skey", [sort_key(col(c)) for c in ("ope_id", "academic_year", "quarter_n")])
    if validate:
        assert_valid({"fact_student_loan": (keyed, FACT_STUDENT_LOAN)})
    return conform(keyed, FACT_STUDENT_LOAN)


# --- reports ---------------------------------------------------------------------------
# The loan fact and school dimension are both projections of the clean rows, and the
# dimension's ope_id is unique once validated, so "fact joined to dimension on ope_id" is
# the clean rows themselves. The reports read them directly and skip that join.

def _money(c, precision: int = 28):
    return c.cast(f"decimal({precision},2)")


def loan_totals_by_state(clean: DataFrame) -> DataFrame:
    return clean.groupBy("state_code", "quarter_n").agg(
        F.count_distinct("ope_id").alias("schools"),
        F.sum("recipients_n").alias("recipients_n"),
        F.sum("loans_originated_n").alias("loans_originated_n"),
        _money(F.sum("loan_amount_usd")).alias("loan_amount_usd"),
        _money(F.sum("disbursement_amount_usd")).alias("disbursement_amount_usd"),
    )


def loan_totals_by_school_type(clean: DataFrame) -> DataFrame:
    g = clean.groupBy("school_type").agg(
        F.count_distinct("ope_id").alias("schools"),
        F.sum("loans_originated_n").alias("loans_originated_n"),
        _money(F.sum("loan_amount_usd")).alias("loan_amount_usd"),
    )
    avg = F.when(col("loans_originated_n") != 0, F.round(col("loan_amount_usd") / col("loans_originated_n"), 2))
    return g.select("school_type", "schools", "loans_originated_n", "loan_amount_usd", _money(avg).alias("avg_loan_usd"))


def school_quarter_change(clean: DataFrame) -> DataFrame:
    """Change in loan amount from each school's nearest earlier quarter present. A window
    per school holds at most one row per quarter."""
    w = Window.partitionBy("ope_id").orderBy("quarter_n")
    prev_q = F.lag("quarter_n").over(w)
    prev_amt = F.lag("loan_amount_usd").over(w)
    rows = clean.select("ope_id", "quarter_n", "loan_amount_usd").select(
        "ope_id", "quarter_n", "loan_amount_usd", prev_q.alias("prev_quarter_n"), prev_amt.alias("prev_loan_amount_usd")
    )
    change = (col("loan_amount_usd") - col("prev_loan_amount_usd")).cast("decimal(19,2)")
    pct = F.when(col("prev_loan_amount_usd") != 0, change.cast("double") / col("prev_loan_amount_usd").cast("double"))
    return rows.where(col("prev_quarter_n").isNotNull()).select(
        "ope_id", "quarter_n", "prev_quarter_n", "loan_amount_usd", "prev_loan_amount_usd",
        change.alias("change_usd"), pct.alias("change_pct"),
    )


def school_totals(clean: DataFrame) -> DataFrame:
    """Loan amount per school summed over its quarters."""
    return clean.groupBy("ope_id", "school_name", "state_code").agg(_money(F.sum("loan_amount_usd")).alias("loan_amount_usd"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence, k: int, buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their position as ``rank``.

    Two rounds so a group holding most rows is not ranked in one task: rows are first cut
    to the top ``k`` within (group, hash bucket), then the at most ``k * buckets`` survivors
    of each group are ranked.
    """
    bucket = F.pmod(F.xxhash64(*[col(c) for c in df.columns]), F.lit(buckets))
    local = Window.partitionBy(*[col(g) for g in group], col("_bucket")).orderBy(*order)
    trimmed = df.withColumn("_bucket", bucket).withColumn("_r", F.row_number().over(local)).where(col("_r") <= k)
    final = Window.partitionBy(*[col(g) for g in group]).orderBy(*order)
    ranked = trimmed.withColumn("rank", F.row_number().over(final)).where(col("rank") <= k)
    return ranked.drop("_bucket", "_r")


def top_schools_by_state(clean: DataFrame, k: int = 5) -> DataFrame:
    totals = school_totals(clean)
    top = top_k_per_group(totals, ["state_code"], [col("loan_amount_usd").desc(), col("ope_id").asc()], k)
    return top.select("state_code", col("rank").cast("int").alias("rank"), "ope_id", "school_name", "loan_amount_usd")


def state_quarter_pivot(clean: DataFrame, quarters: Sequence[int] = (1, 2, 3, 4)) -> DataFrame:
    """Loan amount per state with one column per quarter (null when the state has no row
    in that quarter) and the total."""
    per_q = [
        _money(F.sum(F.when(col("quarter_n") == q, col("loan_amount_usd")))).alias(f"q{q}_amount") for q in quarters
    ]
    return clean.groupBy("state_code").agg(*per_q, _money(F.sum("loan_amount_usd")).alias("total_amount"))


def loan_amount_outliers(clean: DataFrame, threshold: float = 3.0) -> DataFrame:
    """School quarters whose loan amount is more than ``threshold`` population standard
    deviations from their (state, quarter) mean. The per-group statistics are a small
    aggregate joined back; adaptive execution broadcasts it when its runtime size allows."""
    amount = col("loan_amount_usd").cast("double")
    stats = clean.groupBy("state_code", "quarter_n").agg(F.avg(amount).alias("_mean"), F.stddev_pop(amount).alias("_sd"))
    z = (amount - col("_mean")) / col("_sd")
    return (
        clean.select("state_code", "quarter_n", "ope_id", "loan_amount_usd")
        .join(stats, ["state_code", "quarter_n"])
        .where(col("_sd") > 0)
        .select("state_code", "quarter_n", "ope_id", "loan_amount_usd", z.alias("z"))
        .where(F.abs(col("z")) > threshold)
    )


def approx_loan_amount_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    totals = school_totals(clean)
    q = F.percentile_approx("loan_amount_usd", [0.5, 0.9], accuracy)
    g = totals.groupBy("state_code").agg(F.count(F.lit(1)).alias("schools"), q.alias("_q"))
    return g.select("state_code", "schools", _money(col("_q")[0]).alias("p50"), _money(col("_q")[1]).alias("p90"))


def rejected_loan_cells(raw: DataFrame) -> DataFrame:
    """Quarter cells the clean throws away: text that is no number (``unparseable``), and
    numbers in rows with a null identifier (``missing_identifier``), counted per
    (ope_id, column, raw text, reason)."""
    cells = unpivot(raw, ID_COLUMNS, quarter_cell_columns(raw), "column_name", "raw_value")
    missing_text = null_if_missing(col("raw_value")).isNull()
    number = parse_cell(col("raw_value")).isNotNull()
    null_id = F.lit(False)
    for c in ID_COLUMNS:
        null_id = null_id | col(c).isNull()
    reason = F.when(~missing_text & ~number, F.lit("unparseable")).when(number & null_id, F.lit("missing_identifier"))
    return (
        cells.select("ope_id", "column_name", "raw_value", reason.alias("reason"))
        .where(col("reason").isNotNull())
        .groupBy("ope_id", "column_name", "raw_value", "reason")
        .agg(F.count(F.lit(1)).alias("n_cells"))
    )
