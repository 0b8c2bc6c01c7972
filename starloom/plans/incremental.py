"""The campaign part of the warehouse, loaded day by day instead of rebuilt.

Stored together (see ``starloom.sources.versions``):

* ``dim_banking_client`` - profiles with the key each was given when it first landed;
* ``fact_banking_campaign`` - one row per contact with its ``client_skey``, only added to;
* ``report_marketing_metrics`` - the conversion report over all loaded rows, with the
  number of decided outcomes that merging needs.

A landing is the rows that share ``landed_at``. Landings that were loaded before are left
out by their time alone, so their files are neither read nor counted again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import db_boolean
from starloom.operators import contracts
from starloom.operators.columns import col
from starloom.operators.keys import sort_key, with_dense_key
from starloom.plans import banking
from starloom.session import materialize
from starloom.sources.versions import StoredTables

DIM, FACT, REPORT = "dim_banking_client", "fact_banking_campaign", "report_marketing_metrics"
_PROFILE = banking.PROFILE_COLUMNS


def _same_profile(left: DataFrame, right: DataFrame):
    cond = F.lit(True)
    for c in _PROFILE:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def _checked(raw: DataFrame) -> DataFrame:
    """Clean rows, stored once; fails on values that the dimension or the fact rejects."""
    clean = materialize(banking.clean_banking(raw, final_types=False), "new-contacts")
    contracts.assert_rows_fit(clean, [banking.DIM_BANKING_CLIENT, banking.FACT_BANKING_CAMPAIGN])
    return clean.withColumn("age", col("age").cast("int")).withColumn("default", db_boolean(col("default")))


def _new_clients(clean: DataFrame, known: DataFrame | None) -> DataFrame:
    """Profiles seen for the first time, numbered on from the last key in order of their
    first landing, then of the dimension."""
    profiles = clean.groupBy(*[col(c) for c in _PROFILE]).agg(F.min("landed_at").alias("first_landed_at"))
    last = 0
    if known is not None:
        profiles = profiles.join(known, _same_profile(profiles, known), "left_anti")
        last = known.agg(F.max("client_skey")).first()[0]
    keyed = with_dense_key(profiles, "client_skey", [sort_key(col(c)) for c in ("first_landed_at", *_PROFILE)])
    return keyed.withColumn("client_skey", col("client_skey") + last)


def _report(clean: DataFrame, before: DataFrame | None) -> DataFrame:
    """Contacts, subscriptions and decided outcomes per job and marital status so far."""
    counts = {"total_contacts": F.count(F.lit(1)), "total_subscribed": F.count_if("subscribed"), "decided": F.count("subscribed")}
    rows = clean.groupBy("job", "marital").agg(*[v.alias(k) for k, v in counts.items()])
    if before is not None:
        rows = rows.unionByName(before.select("job", "marital", *counts)).groupBy("job", "marital").agg(*[F.sum(c).alias(c) for c in counts])
    rate = F.when(col("decided") > 0, F.round(col("total_subscribed") / col("decided"), 10))
    return rows.withColumn("conversion_rate", rate)


def load_landings(spark: SparkSession, raw: DataFrame, target: str) -> list[dt.datetime]:
    """Add the landings of ``raw`` that were not loaded yet; returns their times.

    Load landings in the order of their times: how they are grouped into loads then makes
    no difference, and loading one again changes nothing. A null, over-long or unfitting
    value fails the load with ``ContractViolation`` and leaves all tables as they were, and
    so does a stop at any point; run the load again then.
    """
    store = StoredTables(spark, target)
    before = store.current()
    loaded = set(before.notes.get("landings", []))
    times = [r[0] for r in raw.select("landed_at").distinct().orderBy("landed_at").collect()]
    new = [t for t in times if str(t) not in loaded]
    if not new:
        return []
    clean = _checked(raw.where(col("landed_at").isin(new)))
    known = store.read(before, DIM)
    name = f"{before.number + 1:09d}"
    parts = {table: dict(before.parts.get(table, {})) for table in (DIM, FACT)}
    clients = store.write(_new_clients(clean, known), DIM)
    parts[DIM][name] = clients
    added = spark.read.parquet(clients)
    everyone = (added if known is None else known.unionByName(added)).select("client_skey", *[col(c).alias(c) for c in _PROFILE])
    facts = clean.join(everyone, _same_profile(clean, everyone)).select(
        everyone["client_skey"], "landed_at", *[clean[c] for c in banking.CAMPAIGN_MEASURES]
    )
    types = {c: banking.FACT_BANKING_CAMPAIGN.column(c).type for c in banking.CAMPAIGN_MEASURES}
    rounded = {c: (F.round(col(c), 2) if c == "balance" else col(c)).cast(t) for c, t in types.items()}
    parts[FACT][name] = store.write(facts.withColumns(rounded), FACT)
    parts[REPORT] = {"all": store.write(_report(clean, store.read(before, REPORT)), REPORT)}
    store.commit(before, parts, {"landings": sorted(loaded | {str(t) for t in new})})
    return new


def conversion_report(spark: SparkSession, target: str) -> DataFrame:
    """The stored conversion report over all loaded rows."""
    store = StoredTables(spark, target)
    rows = store.read(store.current(), REPORT)
    return rows.select("job", "marital", col("total_contacts").cast("int").alias("total_contacts"), col("total_subscribed").cast("int").alias("total_subscribed"), "conversion_rate")


def clients_with_contacts(spark: SparkSession, target: str) -> DataFrame:
    """The stored client dimension with the contacts and subscriptions of each profile."""
    store = StoredTables(spark, target)
    now = store.current()
    counts = store.read(now, FACT).groupBy("client_skey").agg(F.count(F.lit(1)).alias("contacts"), F.count_if("subscribed").alias("subscribed"))
    return store.read(now, DIM).join(counts, "client_skey").select("client_skey", *_PROFILE, "first_landed_at", "contacts", "subscribed")


# --- every version of a contact -----------------------------------------------------------

_NOT_COMPARED = ("contact_id", "landed_at", "source_file")


def contact_history(clean: DataFrame) -> DataFrame:
    """Every version of a contact with the time from which and up to which it held.

    Deliveries equal in contact and landing time are copies and count once. A version is a
    run of deliveries that differ in nothing but landing time and file, so values that
    return later are a new version. The rows are dealt by contact once; a contact has at
    most one delivery per landing, which bounds its window.
    """
    values = [c for c in banking.CLEAN_COLUMNS if c not in _NOT_COMPARED]
    once = (
        clean.select("contact_id", "landed_at", F.struct(*[col(c) for c in values]).alias("now"))
        .repartition("contact_id")
        .groupBy("contact_id", "landed_at")
        .agg(F.min("now").alias("now"))
    )
    order = Window.partitionBy("contact_id").orderBy("landed_at")
    begins = F.when(F.row_number().over(order) == 1, 1).otherwise((~F.lag("now").over(order).eqNullSafe(col("now"))).cast("int"))
    numbered = once.withColumn("begins", begins).withColumn("version", F.sum("begins").over(order).cast("int"))
    versions = numbered.groupBy("contact_id", "version").agg(
        F.min("landed_at").alias("valid_from"), F.count(F.lit(1)).cast("int").alias("deliveries"), F.min("now").alias("now")
    )
    until = F.lead("valid_from").over(Window.partitionBy("contact_id").orderBy("version"))
    return versions.select("contact_id", "version", "valid_from", until.alias("valid_to"), "deliveries", "now.*")
