"""Every job as a function of (spark, source location).

Each job opens the raw sources it needs under ``location`` (``<name>.parquet``) with
their declared schemas and returns a DataFrame; jobs that must store their result
(warehouse loads, reports written beside the warehouse) write under a fresh folder inside
the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import banking, incremental, indicators, loans, quality, warehouse
from starloom.session import scratch_location
from starloom.sources.files import open_files
from starloom.sources.raw import extract_sources as _extract
from starloom.sources.raw import read_source
from starloom.sources.sinks import write_report


def _contacts(spark: SparkSession, location: str) -> DataFrame:
    return read_source(spark, location, "bank_contacts")


def _clean_contacts(spark: SparkSession, location: str) -> DataFrame:
    return banking.clean_banking(_contacts(spark, location))


def _wide_contacts(spark: SparkSession, location: str) -> DataFrame:
    """Clean contacts whose numbers the table checks still see in full."""
    return banking.clean_banking(_contacts(spark, location), final_types=False)


def _sheet(spark: SparkSession, location: str) -> DataFrame:
    return read_source(spark, location, "school_loans")


def _clean_loans(spark: SparkSession, location: str) -> DataFrame:
    return loans.clean_student_loans(_sheet(spark, location))


def _documents(spark: SparkSession, location: str) -> DataFrame:
    return read_source(spark, location, "country_indicators")


def _leaves(spark: SparkSession, location: str) -> DataFrame:
    return indicators.flatten_indicator_leaves(_documents(spark, location))


def _flat(spark: SparkSession, location: str) -> DataFrame:
    return indicators.flatten_indicators(_leaves(spark, location))


def _fact_series(spark: SparkSession, location: str) -> DataFrame:
    return indicators.fact_indicator_value(_flat(spark, location), validate=False)


# --- contacts ----------------------------------------------------------------------------

def clean_banking(spark: SparkSession, location: str) -> DataFrame:
    return _clean_contacts(spark, location)


def marketing_conversion_report(spark: SparkSession, location: str) -> DataFrame:
    return banking.marketing_conversion_report(_clean_contacts(spark, location))


def best_segment(spark: SparkSession, location: str) -> DataFrame:
    return banking.best_segment(marketing_conversion_report(spark, location))


def segment_conversion_rank(spark: SparkSession, location: str) -> DataFrame:
    return banking.segment_conversion_rank(marketing_conversion_report(spark, location))


def dim_banking_client(spark: SparkSession, location: str) -> DataFrame:
    return banking.dim_banking_client(_wide_contacts(spark, location))


def fact_banking_campaign(spark: SparkSession, location: str) -> DataFrame:
    return banking.fact_banking_campaign(_wide_contacts(spark, location))


def link_client_key(spark: SparkSession, location: str) -> DataFrame:
    clean = _wide_contacts(spark, location)
    return banking.link_client_key(clean, banking.dim_banking_client(clean))


def client_profile_conversion(spark: SparkSession, location: str) -> DataFrame:
    return banking.client_profile_conversion(link_client_key(spark, location))


def conversion_by_month(spark: SparkSession, location: str) -> DataFrame:
    return banking.conversion_by_month(_contacts(spark, location))


def conversion_by_channel_outcome(spark: SparkSession, location: str) -> DataFrame:
    return banking.conversion_by_channel_outcome(_contacts(spark, location))


def conversion_by_age_band(spark: SparkSession, location: str) -> DataFrame:
    return banking.conversion_by_age_band(_contacts(spark, location))


def campaign_effort_curve(spark: SparkSession, location: str) -> DataFrame:
    return banking.campaign_effort_curve(_contacts(spark, location))


def late_contact_report(spark: SparkSession, location: str) -> DataFrame:
    return banking.late_contact_report(_contacts(spark, location))


def banking_date_fallbacks(spark: SparkSession, location: str) -> DataFrame:
    report = banking.banking_date_fallbacks(_contacts(spark, location))
    return write_report(report, scratch_location(spark, "warehouse"), "banking_date_fallbacks")


def approx_distinct_profiles(spark: SparkSession, location: str) -> DataFrame:
    return banking.approx_distinct_profiles(_clean_contacts(spark, location))


def approx_balance_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return banking.approx_balance_quantiles(_clean_contacts(spark, location))


# --- loans -------------------------------------------------------------------------------

def clean_student_loans(spark: SparkSession, location: str) -> DataFrame:
    return _clean_loans(spark, location)


def unpivot_loan_metrics(spark: SparkSession, location: str) -> DataFrame:
    return loans.unpivot_loan_metrics(_sheet(spark, location))


def dim_school(spark: SparkSession, location: str) -> DataFrame:
    return loans.dim_school(_clean_loans(spark, location))


def fact_student_loan(spark: SparkSession, location: str) -> DataFrame:
    return loans.fact_student_loan(_clean_loans(spark, location))


def loan_totals_by_state(spark: SparkSession, location: str) -> DataFrame:
    return loans.loan_totals_by_state(_clean_loans(spark, location))


def loan_totals_by_school_type(spark: SparkSession, location: str) -> DataFrame:
    return loans.loan_totals_by_school_type(_clean_loans(spark, location))


def school_quarter_change(spark: SparkSession, location: str) -> DataFrame:
    return loans.school_quarter_change(_clean_loans(spark, location))


def top_schools_by_state(spark: SparkSession, location: str) -> DataFrame:
    return loans.top_schools_by_state(_clean_loans(spark, location))


def state_quarter_pivot(spark: SparkSession, location: str) -> DataFrame:
    return loans.state_quarter_pivot(_clean_loans(spark, location))


def loan_amount_outliers(spark: SparkSession, location: str) -> DataFrame:
    return loans.loan_amount_outliers(_clean_loans(spark, location))


def approx_loan_amount_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return loans.approx_loan_amount_quantiles(_clean_loans(spark, location))


def rejected_loan_cells(spark: SparkSession, location: str) -> DataFrame:
    report = loans.rejected_loan_cells(_sheet(spark, location))
    return write_report(report, scratch_location(spark, "warehouse"), "rejected_loan_cells")


# --- indicators --------------------------------------------------------------------------

def flatten_indicator_leaves(spark: SparkSession, location: str) -> DataFrame:
    return _leaves(spark, location)


def flatten_indicators(spark: SparkSession, location: str) -> DataFrame:
    return _flat(spark, location)


def dim_country(spark: SparkSession, location: str) -> DataFrame:
    return indicators.dim_country(_flat(spark, location))


def dim_indicator(spark: SparkSession, location: str) -> DataFrame:
    return indicators.dim_indicator(_flat(spark, location))


def fact_indicator_value(spark: SparkSession, location: str) -> DataFrame:
    leaves = indicators.flatten_indicators(_leaves(spark, location), final_types=False)
    return indicators.fact_indicator_value(leaves)


def rejected_indicator_leaves(spark: SparkSession, location: str) -> DataFrame:
    report = indicators.rejected_indicator_leaves(_leaves(spark, location))
    return write_report(report, scratch_location(spark, "warehouse"), "rejected_indicator_leaves")


def indicator_year_change(spark: SparkSession, location: str) -> DataFrame:
    return indicators.indicator_year_change(_fact_series(spark, location))


def indicator_country_rank(spark: SparkSession, location: str) -> DataFrame:
    return indicators.indicator_country_rank(_fact_series(spark, location))


def country_peers(spark: SparkSession, location: str) -> DataFrame:
    return indicators.country_peers(indicator_country_rank(spark, location))


def indicator_latest_value(spark: SparkSession, location: str) -> DataFrame:
    return indicators.indicator_latest_value(_fact_series(spark, location))


def indicator_conflicting_values(spark: SparkSession, location: str) -> DataFrame:
    return indicators.indicator_conflicting_values(_fact_series(spark, location))


def indicator_coverage(spark: SparkSession, location: str) -> DataFrame:
    return indicators.indicator_coverage(_fact_series(spark, location))


def indicator_gap_fill(spark: SparkSession, location: str) -> DataFrame:
    return indicators.indicator_gap_fill(_fact_series(spark, location))


def indicator_linear_trend(spark: SparkSession, location: str) -> DataFrame:
    return indicators.indicator_linear_trend(_fact_series(spark, location))


# --- the warehouse -----------------------------------------------------------------------

def extract_sources(spark: SparkSession, location: str) -> DataFrame:
    """Open the three sources (failing first if any is missing) and count their records."""
    sources = _extract(spark, location)
    frames = [df.agg(F.count(F.lit(1)).alias("records")).select(F.lit(n).alias("source"), "records") for n, df in sources.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _clean_all(spark: SparkSession, location: str) -> warehouse.CleanSources:
    return warehouse.clean_sources(_extract(spark, location))


def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    return warehouse.check_not_null(_clean_all(spark, location))


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    return warehouse.check_unique(_clean_all(spark, location))


def check_value_fits(spark: SparkSession, location: str) -> DataFrame:
    return warehouse.check_value_fits(_clean_all(spark, location))


def check_fact_keys(spark: SparkSession, location: str) -> DataFrame:
    """Fact rows whose key finds no dimension row, for the four fact-to-dimension links."""
    c = _clean_all(spark, location).materialized()
    school = loans.dim_school(c.loans)
    country = indicators.dim_country(c.leaves)
    indicator = indicators.dim_indicator(c.leaves)
    client = banking.dim_banking_client(c.contacts)
    linked = banking.link_client_key(c.contacts, client)
    fact_loan = loans.fact_student_loan(c.loans)
    fact_ind = indicators.fact_indicator_value(c.leaves)

    def orphans(fact: DataFrame, fcol: str, dim: DataFrame, dcol: str, name: str) -> DataFrame:
        keys = dim.select(F.col(dcol).alias("_k")).distinct()
        flagged = fact.select(F.col(fcol).alias("_f")).join(keys, F.col("_f") == F.col("_k"), "left")
        return flagged.agg(
            F.lit(name).alias("relation"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_k").isNull()).alias("orphans"),
        )

    parts = [
        orphans(fact_loan, "ope_id", school, "ope_id", "fact_student_loan.ope_id->dim_school.ope_id"),
        orphans(fact_ind, "country_code", country, "country_code", "fact_indicator_value.country_code->dim_country.country_code"),
        orphans(fact_ind, "indicator_code", indicator, "indicator_code", "fact_indicator_value.indicator_code->dim_indicator.indicator_code"),
        orphans(linked, "client_skey", client, "client_skey", "link_client_key.client_skey->dim_banking_client.client_skey"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_etl_into(spark: SparkSession, location: str, target: str, on_swapped=None, from_files: bool = False) -> DataFrame:
    """The whole nightly job from raw sources to a refreshed warehouse at ``target``:
    open the sources (failing first if one is missing), clean them once, check all eight
    tables, then stage and swap them in order. Returns table_name, rows, status.

    The sources are Parquet tables or, with ``from_files``, the raw CSV and JSON files (see
    ``starloom.sources.files.open_files``)."""
    sources = open_files(spark, location) if from_files else _extract(spark, location)
    tables = warehouse.checked_tables(warehouse.clean_sources(sources).materialized())
    loaded = warehouse.load_warehouse(spark, tables, target, on_swapped=on_swapped, validate_first=False)
    rows = F.when(F.col("status") == "skipped", 0).otherwise(F.col("rows")).cast("bigint")
    return loaded.select("table_name", rows.alias("rows"), "status")


def load_warehouse_into(spark: SparkSession, location: str, target: str, on_swapped=None) -> DataFrame:
    """Compute the eight tables as their own jobs define them, check them all, then
    refresh them in order at ``target``."""
    tables = warehouse.checked_tables(_clean_all(spark, location).materialized())
    return warehouse.load_warehouse(spark, tables, target, on_swapped=on_swapped, validate_first=False)


def run_etl(spark: SparkSession, location: str) -> DataFrame:
    return run_etl_into(spark, location, scratch_location(spark, "warehouse"))


def load_warehouse(spark: SparkSession, location: str) -> DataFrame:
    return load_warehouse_into(spark, location, scratch_location(spark, "warehouse"))


def column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Nulls, missing-value tokens and distinct values of every flat raw column."""
    contacts = quality.column_profile(_contacts(spark, location), "bank_contacts")
    return contacts.unionByName(quality.column_profile(_sheet(spark, location), "school_loans"))


def contact_history(spark: SparkSession, location: str) -> DataFrame:
    """Every version of every contact, stored beside the warehouse."""
    history = incremental.contact_history(_clean_contacts(spark, location))
    return write_report(history, scratch_location(spark, "warehouse"), "contact_history")


def incremental_contact_load(spark: SparkSession, location: str, loads: int = 3) -> DataFrame:
    """Load the contact landings one group of days after the other into stored campaign
    tables, and return the client dimension with each profile's contacts."""
    raw, target = _contacts(spark, location), scratch_location(spark, "campaign-warehouse")
    times = [r[0] for r in raw.select("landed_at").distinct().orderBy("landed_at").collect()]
    for i in range(loads):
        days = times[i * len(times) // loads : (i + 1) * len(times) // loads]
        if days:
            incremental.load_landings(spark, raw.where(F.col("landed_at").between(days[0], days[-1])), target)
    return incremental.clients_with_contacts(spark, target)


# --- models ------------------------------------------------------------------------------

def subscription_propensity(spark: SparkSession, location: str) -> DataFrame:
    """Scores of calls from the cut-off on; the fitted model is stored beside them."""
    from starloom.plans import models

    base = scratch_location(spark, "propensity")
    scores, _ = models.subscription_propensity(_contacts(spark, location), model_path=f"{base}/model")
    scores.write.parquet(f"{base}/scores")
    return spark.read.parquet(f"{base}/scores")


def client_segments(spark: SparkSession, location: str) -> DataFrame:
    from starloom.plans import models

    return models.client_segments(_contacts(spark, location))


def call_priority(spark: SparkSession, location: str) -> DataFrame:
    """Subscriptions kept by calling the likeliest contacts first; the ordered call list is
    stored beside the report."""
    from starloom.plans import models

    order = write_report(models.call_priority(_contacts(spark, location)), scratch_location(spark, "warehouse"), "call_order")
    return models.subscriptions_by_tenth(order)


def contact_value_by_segment(spark: SparkSession, location: str) -> DataFrame:
    """Subscriptions and mean measures per client segment. The segments' model is stored,
    and read back to be applied."""
    from pyspark.ml import PipelineModel

    from starloom.plans import models

    clean = models.segment_contacts(_contacts(spark, location))
    path = scratch_location(spark, "client-segments")
    models.fit_segments(clean).write().save(path)
    return models.contact_value_by_segment(models.apply_segments(PipelineModel.load(path), clean))
