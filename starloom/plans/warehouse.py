"""The warehouse: eight tables computed from the three cleaned sources, checked together
and refreshed in a fixed order.

The cleaned contacts, loan quarters and indicator leaves each feed several tables, so the
full load materialises them once with a reliable checkpoint (it survives the loss of an
executor, unlike a cache) before the checks and the writes read them again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import contracts
from starloom.operators.contracts import ColumnSpec, TableSpec
from starloom.plans import banking, indicators, loans
from starloom.session import materialize
from starloom.sources.sinks import FULL_REFRESH, exists, load_tables

REPORT_MARKETING_METRICS = TableSpec(
    name="report_marketing_metrics",
    columns=(
        ColumnSpec("job", "string", max_length=50),
        ColumnSpec("marital", "string", max_length=15),
        ColumnSpec("total_contacts", "int"),
        ColumnSpec("total_subscribed", "int"),
        ColumnSpec("conversion_rate", "double"),
    ),
)

# Refresh order of the eight tables.
LOAD_ORDER = (
    "dim_country",
    "dim_indicator",
    "dim_school",
    "dim_banking_client",
    "fact_banking_campaign",
    "fact_student_loan",
    "fact_indicator_value",
    "report_marketing_metrics",
)

SPECS = {
    "dim_country": indicators.DIM_COUNTRY,
    "dim_indicator": indicators.DIM_INDICATOR,
    "dim_school": loans.DIM_SCHOOL,
    "dim_banking_client": banking.DIM_BANKING_CLIENT,
    "fact_banking_campaign": banking.FACT_BANKING_CAMPAIGN,
    "fact_student_loan": loans.FACT_STUDENT_LOAN,
    "fact_indicator_value": indicators.FACT_INDICATOR_VALUE,
    "report_marketing_metrics": REPORT_MARKETING_METRICS,
}


@dataclass
class CleanSources:
    contacts: DataFrame
    loans: DataFrame
    leaves: DataFrame

    def materialized(self) -> "CleanSources":
        """Each cleaned source written once to the shared checkpoint folder and read back."""
        return CleanSources(
            materialize(self.contacts, "clean-contacts"),
            materialize(self.loans, "clean-loans"),
            materialize(self.leaves, "clean-leaves"),
        )


def clean_sources(sources: dict[str, DataFrame]) -> CleanSources:
    """The cleaned sources with wide numbers: ``validate`` finds those that do not fit, and
    ``warehouse_tables`` narrows them afterwards."""
    leaves = indicators.flatten_indicators(indicators.flatten_indicator_leaves(sources["country_indicators"]), final_types=False)
    return CleanSources(
        contacts=banking.clean_banking(sources["bank_contacts"], final_types=False),
        loans=loans.clean_student_loans(sources["school_loans"], final_types=False),
        leaves=leaves,
    )


def unchecked_tables(c: CleanSources) -> dict[str, tuple[DataFrame, TableSpec]]:
    """The eight tables as computed, before keys and before their failure rules, each
    with its spec (the client dimension keeps its raw default text)."""
    return {
        "dim_country": (indicators.country_rows(c.leaves), indicators.DIM_COUNTRY),
        "dim_indicator": (indicators.indicator_rows(c.leaves), indicators.DIM_INDICATOR),
        "dim_school": (loans.school_rows(c.loans), loans.DIM_SCHOOL),
        "dim_banking_client": (banking.client_profiles(c.contacts), banking.DIM_BANKING_CLIENT),
        "fact_banking_campaign": (banking.campaign_rows(c.contacts), banking.FACT_BANKING_CAMPAIGN),
        "fact_student_loan": (loans.loan_rows(c.loans), loans.FACT_STUDENT_LOAN),
        "fact_indicator_value": (indicators.indicator_value_rows(c.leaves), indicators.FACT_INDICATOR_VALUE),
        "report_marketing_metrics": (banking.marketing_conversion_report(c.contacts), REPORT_MARKETING_METRICS),
    }


def _for_unique(tables: dict[str, tuple[DataFrame, TableSpec]]) -> dict[str, tuple[DataFrame, TableSpec]]:
    """Uniqueness is decided after conversion: the client default as a boolean."""
    out = dict(tables)
    df, spec = out["dim_banking_client"]
    out["dim_banking_client"] = (banking.with_boolean_default(df, None), spec)
    return out


def check_not_null(c: CleanSources) -> DataFrame:
    return contracts.check_not_null(unchecked_tables(c))


def check_unique(c: CleanSources) -> DataFrame:
    return contracts.check_unique(_for_unique(unchecked_tables(c)))


def check_value_fits(c: CleanSources) -> DataFrame:
    return contracts.check_value_fits(unchecked_tables(c))


def validate(c: CleanSources) -> None:
    """Fail when a row breaks a not-null or fit rule of any table made from it: one pass
    over each cleaned source."""
    # The report leaves contacts without a marital status out, so it may be missing there.
    report = TableSpec(REPORT_MARKETING_METRICS.name, REPORT_MARKETING_METRICS.columns[:2])
    contracts.assert_rows_fit(c.contacts, [banking.DIM_BANKING_CLIENT, banking.FACT_BANKING_CAMPAIGN, report])
    contracts.assert_rows_fit(c.loans, [loans.DIM_SCHOOL, loans.FACT_STUDENT_LOAN])
    contracts.assert_rows_fit(c.leaves, [indicators.DIM_COUNTRY, indicators.DIM_INDICATOR, indicators.FACT_INDICATOR_VALUE])


def checked_tables(c: CleanSources) -> dict[str, DataFrame]:
    """The eight tables, every rule of theirs checked, before anything is refreshed.

    Rows are checked as they are in the sources; keys must be unique in the keyed tables,
    which are stored already and much smaller, so no source is grouped a second time.
    """
    validate(c)
    tables = warehouse_tables(c)
    keyed = {n: (df, SPECS[n]) for n, df in tables.items() if SPECS[n].unique}
    found = contracts.check_unique(keyed).where("duplicated_keys > 0").collect()
    if found:
        raise contracts.ContractViolation("; ".join(f"{r.table_name} ({r.key_columns}): {r.duplicated_keys} duplicated keys" for r in found))
    return tables


def warehouse_tables(c: CleanSources) -> dict[str, DataFrame]:
    """The eight final tables: keys assigned, types conformed, rules not checked."""
    return {
        "dim_country": indicators.dim_country(c.leaves, validate=False),
        "dim_indicator": indicators.dim_indicator(c.leaves, validate=False),
        "dim_school": loans.dim_school(c.loans, validate=False),
        "dim_banking_client": banking.dim_banking_client(c.contacts, validate=False),
        "fact_banking_campaign": banking.fact_banking_campaign(c.contacts, validate=False),
        "fact_student_loan": loans.fact_student_loan(c.loans, validate=False),
        "fact_indicator_value": indicators.fact_indicator_value(c.leaves, validate=False),
        "report_marketing_metrics": contracts.conform(banking.marketing_conversion_report(c.contacts), REPORT_MARKETING_METRICS),
    }


def load_warehouse(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    target: str,
    disposition: str = FULL_REFRESH,
    on_swapped: Callable[[str], None] | None = None,
    validate_first: bool = True,
) -> DataFrame:
    """Check all eight tables, then refresh them in ``LOAD_ORDER``; returns one row per
    table read back from storage: load_order, table_name, rows, status."""
    if validate_first:
        checked = {n: (tables[n], SPECS[n]) for n in LOAD_ORDER}
        contracts.assert_valid(checked)
    staged = load_tables(spark, [(n, tables[n]) for n in LOAD_ORDER], target, disposition, on_swapped)
    return stored_counts(spark, target, [(t.name, t.status) for t in staged])


def stored_counts(spark: SparkSession, target: str, statuses: list[tuple[str, str]]) -> DataFrame:
    """One row per table with the rows stored under ``target`` (0 when the table does not
    exist yet) and its load status."""
    frames: list[DataFrame] = []
    for i, (name, status) in enumerate(statuses, start=1):
        path = f"{target.rstrip('/')}/{name}"
        if exists(spark, path):
            counted = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
        else:
            counted = spark.range(1).select(F.lit(0).cast("bigint").alias("rows"))
        frames.append(
            counted.select(
                F.lit(i).cast("int").alias("load_order"), F.lit(name).alias("table_name"), "rows", F.lit(status).alias("status")
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
