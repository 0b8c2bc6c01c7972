"""Campaign contacts: cleaning, the client dimension, the campaign fact and conversion
reports.

Most reports work on *current contacts*: a contact id can be delivered again in a later
landing file (sometimes correcting the outcome), so the latest landing of each id is the
one that counts. That step is an aggregation with map-side combine, not a window, so a
contact id with many deliveries is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import (
    date_from_day_month,
    day_month_failure,
    db_boolean,
    fill_unknown,
    map_to_boolean,
    null_if_missing,
    parse_decimal,
    parse_int,
    parse_wide,
)
from starloom.operators.aggregate import conversion_metrics, latest_per_key, outcome_counts, rank_desc
from starloom.operators.columns import col, normalize_column_names
from starloom.operators.contracts import ColumnSpec, TableSpec, assert_valid, conform
from starloom.operators.keys import sort_key, with_dense_key

FILLED_COLUMNS = ("job", "education", "contact", "poutcome")
PROFILE_COLUMNS = ("age", "job", "marital", "education", "default")
CAMPAIGN_MEASURES = ("contact_date", "balance", "contact", "duration", "campaign", "poutcome", "previous", "pdays", "subscribed")
DROPPED_COLUMNS = ("day", "month", "housing", "loan", "y")

CLEAN_COLUMNS = (
    "contact_id", "age", "job", "marital", "education", "default", "balance", "contact", "duration",
    "campaign", "pdays", "previous", "poutcome", "subscribed", "emp_var_rate", "contacted_at",
    "landed_at", "source_file", "contact_date",
)


def clean_banking(
    raw: DataFrame, year: int = 1900, fallback_date: str = "2024-01-01", final_types: bool = True
) -> DataFrame:
    """Clean raw contacts, keeping every row.

    Headers are lower-cased with ``.`` turned into ``_``; missing tokens become nulls;
    ``job``, ``education``, ``contact`` and ``poutcome`` fill missing or ``unknown`` with
    ``unknown_group``; ``y`` becomes the boolean ``subscribed``; day and month become
    ``contact_date`` in ``year`` (``fallback_date`` where they form no date); numbers are
    parsed; ``default`` stays text. day, month, housing, loan and y are dropped. Columns
    this step does not know pass through after the known ones. With ``final_types=False``
    numbers stay wide, so that the table checks see those that do not fit their column;
    otherwise such a number is null.
    """
    df = normalize_column_names(raw)

    def text(name: str) -> Column:
        return null_if_missing(col(name))

    def whole(name: str) -> Column:
        if final_types:
            return parse_int(text(name))
        return F.when(text(name).rlike(r"^[+-]?[0-9]+\z"), parse_wide(text(name), "decimal(38,0)"))

    known = {
        "contact_id": col("contact_id").cast("bigint"),
        "age": whole("age"),
        "job": fill_unknown(col("job")),
        "marital": text("marital"),
        "education": fill_unknown(col("education")),
        "default": text("default"),
        "balance": parse_decimal(text("balance"), "decimal(18,2)") if final_types else parse_wide(text("balance")),
        "contact": fill_unknown(col("contact")),
        "duration": whole("duration"),
        "campaign": whole("campaign"),
        "pdays": whole("pdays"),
        "previous": whole("previous"),
        "poutcome": fill_unknown(col("poutcome")),
        "subscribed": map_to_boolean(col("y")),
        "emp_var_rate": text("emp_var_rate"),
        "contacted_at": col("contacted_at"),
        "landed_at": col("landed_at"),
        "source_file": col("source_file"),
        "contact_date": date_from_day_month(text("day"), col("month"), year, fallback_date),
    }
    extra = [c for c in df.columns if c not in known and c not in DROPPED_COLUMNS]
    return df.select(*[v.alias(k) for k, v in known.items()], *[col(c) for c in extra])


# --- the report and the question it answers -------------------------------------------

def marketing_conversion_report(clean: DataFrame) -> DataFrame:
    """Contacts, subscriptions and conversion rate per (job, marital); rows with a null
    marital are left out, and the rate is over non-null outcomes, rounded to 10 places."""
    return conversion_metrics(clean, ["job", "marital"], "subscribed", drop_null_keys=False).where(
        col("marital").isNotNull()
    )


def best_segment(report: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` segments with the highest conversion rate (ties to the smallest job, then
    marital); segments without a rate are never chosen."""
    return (
        report.where(col("conversion_rate").isNotNull())
        .orderBy(col("conversion_rate").desc(), col("job").asc(), col("marital").asc())
        .limit(k)
    )


def segment_conversion_rank(report: DataFrame) -> DataFrame:
    """Rank of each job's conversion rate within its marital status (ties share a rank)."""
    rated = report.where(col("conversion_rate").isNotNull()).select("marital", "job", "conversion_rate")
    return rank_desc(rated, ["marital"], "conversion_rate").select(
        "marital", "job", "conversion_rate", F.col("rank").cast("int").alias("rank")
    )


# --- client dimension ------------------------------------------------------------------

DIM_BANKING_CLIENT = TableSpec(
    name="dim_banking_client",
    columns=(
        ColumnSpec("client_skey", "bigint", nullable=False),
        ColumnSpec("age", "int", nullable=False),
        ColumnSpec("job", "string", nullable=False, max_length=50),
        ColumnSpec("marital", "string", nullable=False, max_length=15),
        ColumnSpec("education", "string", max_length=20),
        ColumnSpec("default", "boolean"),
    ),
    unique=(PROFILE_COLUMNS,),
    surrogate_key="client_skey",
    fit_columns=("age", "job", "marital", "education", "default"),
)


def client_profiles(clean: DataFrame) -> DataFrame:
    """Distinct (age, job, marital, education, default) with the raw default text."""
    return clean.select(*[col(c) for c in PROFILE_COLUMNS]).distinct()


def with_boolean_default(df: DataFrame, on_invalid: str | None = "raise") -> DataFrame:
    return df.withColumn("default", db_boolean(col("default"), on_invalid))


def dim_banking_client(clean: DataFrame, validate: bool = True) -> DataFrame:
    """The client dimension: one row per demographic profile with ``client_skey`` 1..n in
    profile order (nulls last, false before true). Fails on null, over-long, non-boolean
    or duplicate profiles.

    Keys are assigned first (which materialises the profiles once); the checks then read
    that small checkpointed table instead of cleaning the contacts again.
    """
    profiles = client_profiles(clean).withColumn("_default_text", col("default"))
    typed = with_boolean_default(profiles, None)
    keyed = with_dense_key(typed, "client_skey", [sort_key(col(c)) for c in PROFILE_COLUMNS])
    if validate:
        # Length, boolean-text and null rules apply to the raw text; uniqueness after the
        # default becomes boolean (so "yes" and "y" collide).
        raw_text = keyed.select(*[col(c) for c in PROFILE_COLUMNS[:-1]], col("_default_text").alias("default"))
        assert_valid(
            {
                "raw": (raw_text, _without_unique(DIM_BANKING_CLIENT)),
                "converted": (keyed.drop("_default_text"), _only_unique(DIM_BANKING_CLIENT)),
            }
        )
    return keyed.select("client_skey", col("age").cast("int").alias("age"), *[col(c) for c in PROFILE_COLUMNS[1:]])


def _without_unique(spec: TableSpec) -> TableSpec:
    return TableSpec(spec.name, spec.columns, (), spec.surrogate_key, spec.fit_columns)


def _only_unique(spec: TableSpec) -> TableSpec:
    cols = tuple(ColumnSpec(c.name, c.type) for c in spec.columns)
    return TableSpec(spec.name, cols, spec.unique, spec.surrogate_key, ())


# --- campaign fact ---------------------------------------------------------------------

FACT_BANKING_CAMPAIGN = TableSpec(
    name="fact_banking_campaign",
    columns=(
        ColumnSpec("campaign_skey", "bigint", nullable=False),
        ColumnSpec("client_skey", "bigint"),
        ColumnSpec("contact_date", "date", nullable=False),
        ColumnSpec("duration_seconds", "int"),
        ColumnSpec("campaign_contacts", "smallint"),
        ColumnSpec("pdays_since_last_contact", "int"),
        ColumnSpec("previous_contacts", "smallint"),
        ColumnSpec("target_subscribed", "boolean"),
        ColumnSpec("contact_method", "string", max_length=15),
        ColumnSpec("poutcome_result", "string", max_length=50),
        ColumnSpec("balance", "decimal(18,2)"),
        ColumnSpec("contact", "string", max_length=20),
        ColumnSpec("duration", "int"),
        ColumnSpec("campaign", "int"),
        ColumnSpec("poutcome", "string", max_length=50),
        ColumnSpec("previous", "int"),
        ColumnSpec("pdays", "int"),
        ColumnSpec("subscribed", "boolean", nullable=False, default=False),
    ),
    surrogate_key="campaign_skey",
    fit_columns=(
        "balance", "contact", "duration", "campaign", "poutcome", "previous", "pdays", "duration_seconds", "campaign_contacts",
        "pdays_since_last_contact", "previous_contacts", "contact_method", "poutcome_result",
    ),
)


def campaign_rows(clean: DataFrame) -> DataFrame:
    """The nine loaded measures of each contact, before keys (balance to cents)."""
    return clean.select(
        *[F.round(col(c), 2).alias(c) if c == "balance" else col(c) for c in CAMPAIGN_MEASURES]
    )


def fact_banking_campaign(clean: DataFrame, validate: bool = True) -> DataFrame:
    """One row per contact: the nine loaded measures, eight declared columns left null and
    ``campaign_skey`` 1..n ordered by the measures (tied rows are identical)."""
    keyed = with_dense_key(campaign_rows(clean), "campaign_skey", [sort_key(col(c)) for c in CAMPAIGN_MEASURES])
    if validate:
        assert_valid({"fact": (keyed, FACT_BANKING_CAMPAIGN)})
    return conform(keyed, FACT_BANKING_CAMPAIGN)


def link_client_key(clean: DataFrame, dim: DataFrame) -> DataFrame:
    """Campaign rows with ``client_skey`` looked up in the client dimension (null-safe on
    all five attributes, default converted as in the dimension). Fails where the campaign
    fact does: on a missing date or outcome and on values that do not fit.

    Adaptive execution broadcasts the dimension when its bytes allow it, and otherwise
    splits a hot profile of the shuffled join.
    """
    profile = clean.select(
        *[F.round(col(c), 2).alias(c) if c == "balance" else col(c) for c in CAMPAIGN_MEASURES],
        *[col(c).alias(f"_p_{c}") for c in PROFILE_COLUMNS],
    ).withColumn("_p_default", db_boolean(col("_p_default")))
    lookup = dim.select("client_skey", *[col(c).alias(f"_d_{c}") for c in PROFILE_COLUMNS])
    cond = [col(f"_p_{c}").eqNullSafe(col(f"_d_{c}")) for c in PROFILE_COLUMNS]
    joined = profile.join(lookup, cond, "left").select(*CAMPAIGN_MEASURES, "client_skey")
    order = [sort_key(col(c)) for c in CAMPAIGN_MEASURES] + [sort_key(col("client_skey"))]
    keyed = with_dense_key(joined, "campaign_skey", order)
    assert_valid({"fact": (keyed, FACT_BANKING_CAMPAIGN)})
    return conform(keyed, FACT_BANKING_CAMPAIGN).select("campaign_skey", "client_skey", *CAMPAIGN_MEASURES)


def client_profile_conversion(linked: DataFrame) -> DataFrame:
    """Contacts, subscriptions and rate per client profile key."""
    return linked.groupBy("client_skey").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(col("subscribed")).alias("subscribed"),
        (F.count_if(col("subscribed")) / F.count(F.lit(1))).alias("conversion_rate"),
    )


# --- current contacts and their reports -------------------------------------------------

def current_contacts(raw: DataFrame, columns: list[str]) -> DataFrame:
    """The latest landing of each contact id, projected to ``columns``."""
    wanted = ["contact_id", "landed_at"] + [c for c in columns if c not in ("contact_id", "landed_at")]
    return latest_per_key(raw, "contact_id", "landed_at", wanted)


def conversion_by_month(raw: DataFrame) -> DataFrame:
    cur = current_contacts(raw, ["contacted_at", "y"])
    return outcome_counts(cur, [F.month("contacted_at").alias("contact_month")], col("y"))


def conversion_by_channel_outcome(raw: DataFrame) -> DataFrame:
    cur = current_contacts(raw, ["contact", "poutcome", "y"])
    keys = [fill_unknown(col("contact")).alias("contact"), fill_unknown(col("poutcome")).alias("poutcome")]
    return outcome_counts(cur, keys, col("y"))


# Age bands as (label, lowest age, highest age); the last is open-ended.
AGE_BANDS = (("18-24", 18, 24), ("25-34", 25, 34), ("35-44", 35, 44), ("45-54", 45, 54), ("55-64", 55, 64), ("65+", 65, None))


def age_band(age: Column) -> Column:
    out = None
    for label, lo, hi in AGE_BANDS:
        cond = (age >= lo) if hi is None else ((age >= lo) & (age <= hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def conversion_by_age_band(raw: DataFrame) -> DataFrame:
    cur = current_contacts(raw, ["age", "y"])
    band = age_band(parse_int(null_if_missing(col("age")))).alias("age_band")
    return outcome_counts(cur, [band], col("y"))


def campaign_effort_curve(raw: DataFrame) -> DataFrame:
    """Conversion per number of calls in the campaign, with the cumulative share of
    contacts called at most that often. The running share is a window over the grouped
    rows (one per distinct call count), not over contacts."""
    cur = current_contacts(raw, ["campaign", "y"])
    grouped = outcome_counts(cur, [parse_int(null_if_missing(col("campaign"))).alias("campaign")], col("y"))
    running = Window.orderBy(col("campaign").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(F.lit(1))
    known = F.when(col("campaign").isNotNull(), col("contacts"))
    share = F.sum(known).over(running) / F.sum(known).over(everything)
    return grouped.select(
        "campaign", "contacts", "subscribed", "conversion_rate",
        F.when(col("campaign").isNotNull(), share).alias("cumulative_share"),
    )


def banking_date_fallbacks(raw: DataFrame, year: int = 1900) -> DataFrame:
    """Raw (day, month) pairs that form no date and so get the fallback date, with the
    reason and the number of rows holding them."""
    reason = day_month_failure(col("day"), col("month"), year)
    return (
        raw.select("day", "month", reason.alias("reason"))
        .where(col("reason").isNotNull())
        .groupBy("day", "month", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def late_contact_report(raw: DataFrame, late_after_seconds: int = 3 * 86400) -> DataFrame:
    """Per landing file: rows, rows landing more than ``late_after_seconds`` after the
    call, rows re-delivering a contact first landed earlier, and exact repeats.

    Rows are first reduced to distinct rows with a multiplicity (map-side combined), then
    to one row per (contact, landing time). A contact's rows of one file are told apart by a
    hash of all columns, so that the columns themselves stay where they are. A contact's rows in the window that finds its
    first landing are therefore bounded by the number of landings, however many rows it
    has, and no step joins the raw rows back.
    """
    late = (F.unix_timestamp(col("landed_at")) - F.unix_timestamp(col("contacted_at"))) > late_after_seconds
    # The hash passes over nulls, so their places are hashed too.
    row = F.xxhash64(*[col(c) for c in raw.columns], *[col(c).isNull() for c in raw.columns])
    keyed = raw.select("contact_id", "landed_at", "source_file", late.alias("_late"), row.alias("_row"))
    distinct_rows = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_file = distinct_rows.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(col("_late"), col("_n"))), F.lit(0)).alias("late_rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
    )
    per_landing = distinct_rows.groupBy("contact_id", "landed_at").agg(F.sum("_n").alias("_n"))
    first = F.min("landed_at").over(Window.partitionBy("contact_id"))
    redelivered = (
        per_landing.withColumn("_first", first)
        .where(col("landed_at") > col("_first"))
        .groupBy("landed_at")
        .agg(F.sum("_n").alias("redelivered_rows"))
    )
    return per_file.join(redelivered, "landed_at", "left").select(
        "source_file",
        "landed_at",
        col("rows").cast("bigint").alias("rows"),
        col("late_rows").cast("bigint").alias("late_rows"),
        F.coalesce(col("redelivered_rows"), F.lit(0)).cast("bigint").alias("redelivered_rows"),
        col("repeated_rows").cast("bigint").alias("repeated_rows"),
    )


def approx_distinct_profiles(clean: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per job: exact rows and a HyperLogLog++ estimate of distinct (age, marital,
    education, default), nulls counting as a value."""
    profile = F.xxhash64(*[F.coalesce(col(c).cast("string"), F.lit("\u0000null")) for c in ("age", "marital", "education", "default")],
                         *[col(c).isNull() for c in ("age", "marital", "education", "default")])
    return clean.groupBy("job").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(profile, relative_error).alias("profiles_estimate"),
    )


def approx_balance_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per job: exact count of known balances and approximate 25th, 50th, 75th and 99th
    percentiles (Greenwald-Khanna sketches merged across tasks)."""
    qs = F.percentile_approx("balance", [0.25, 0.5, 0.75, 0.99], accuracy)
    g = clean.where(col("balance").isNotNull()).groupBy("job").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return g.select("job", "n", *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])])
