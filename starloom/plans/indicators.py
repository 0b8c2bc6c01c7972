"""Nested country documents: each holds indicator series, each series a list of
(year, value) entries, all as text.

Flattening is two chained ``inline`` generators (no shuffle); a null or empty list at
either level yields no rows. Series reports first reduce the fact to one mean per
(country, indicator, year), so a window over a series holds at most one row per year,
however many documents repeat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import empty_to_null, parse_double
from starloom.operators.columns import col
from starloom.operators.contracts import ColumnSpec, TableSpec, assert_valid, conform
from starloom.operators.keys import sort_key, with_dense_key
from starloom.operators.reshape import flatten_nested
from starloom.session import materialize

LEAF_COLUMNS = ("country_code", "country_name", "indicator_code", "indicator_name", "year", "value")
SERIES = ("country_code", "indicator_code")


def flatten_indicator_leaves(docs: DataFrame) -> DataFrame:
    """One row per year entry with its document's and series' fields, text unchanged."""
    return flatten_nested(docs, ["country_code", "country_name"], "indicators", "years").select(*LEAF_COLUMNS)


def flatten_indicators(leaves: DataFrame, final_types: bool = True) -> DataFrame:
    """Parsed leaves: ``value`` a double when the whole text is a plain decimal number
    (else null, as for ``..``, ``1,200.5`` and ``NaN``); rows missing year, value or a code
    are dropped; ``year`` is the integer part of its text. A surviving year that is no
    number fails the job. Repeated leaves stay. With ``final_types=False`` years stay wide,
    so that the table checks see those beyond 32 bits."""
    parsed = leaves.select(
        "country_code", "country_name", "indicator_code", "indicator_name", "year",
        parse_double(empty_to_null(col("value"))).alias("value"),
    )
    kept = parsed.dropna(subset=["year", "value", "country_code", "indicator_code"])
    year_number = parse_double(col("year"))
    msg = F.concat(F.lit("indicator year is not a number: '"), col("year"), F.lit("'"))
    wide = F.greatest(F.least(year_number, F.lit(2.0**62)), F.lit(-(2.0**62))).cast("bigint")
    year = F.when(year_number.isNull(), F.raise_error(msg).cast("bigint")).otherwise(wide)
    if final_types:
        year = year.cast("int")
    return kept.select("country_code", "country_name", "indicator_code", "indicator_name", year.alias("year"), "value")


def rejected_indicator_leaves(leaves: DataFrame) -> DataFrame:
    """Year entries the clean drops, counted by the first reason that applies and, for
    unparseable values, the raw text."""
    value = col("value")
    reason = (
        F.when(col("country_code").isNull(), F.lit("missing_country_code"))
        .when(col("indicator_code").isNull(), F.lit("missing_indicator_code"))
        .when(col("year").isNull(), F.lit("missing_year"))
        .when(empty_to_null(value).isNull(), F.lit("missing_value"))
        .when(parse_double(value).isNull(), F.lit("unparseable_value"))
    )
    raw_value = F.when(reason == "unparseable_value", value)
    return (
        leaves.select(reason.alias("reason"), raw_value.alias("raw_value"))
        .where(col("reason").isNotNull())
        .groupBy("reason", "raw_value")
        .agg(F.count(F.lit(1)).alias("n_leaves"))
    )


DIM_COUNTRY = TableSpec(
    name="dim_country",
    columns=(
        ColumnSpec("country_skey", "bigint", nullable=False),
        ColumnSpec("country_code", "string", nullable=False, max_length=3, pad_to=3),
        ColumnSpec("country_name", "string", nullable=False, max_length=100),
    ),
    unique=(("country_code",),),
    surrogate_key="country_skey",
)

DIM_INDICATOR = TableSpec(
    name="dim_indicator",
    columns=(
        ColumnSpec("indicator_skey", "bigint", nullable=False),
        ColumnSpec("indicator_code", "string", nullable=False, max_length=50),
        ColumnSpec("indicator_name", "string", nullable=False, max_length=255),
    ),
    unique=(("indicator_code",),),
    surrogate_key="indicator_skey",
)

FACT_INDICATOR_VALUE = TableSpec(
    name="fact_indicator_value",
    columns=(
        ColumnSpec("country_code", "string", nullable=False, max_length=3, pad_to=3),
        ColumnSpec("indicator_code", "string", nullable=False, max_length=50),
        ColumnSpec("year", "int", nullable=False),
        ColumnSpec("value", "double", nullable=False),
    ),
)


def country_rows(flat: DataFrame) -> DataFrame:
    return flat.select("country_code", "country_name").distinct()


def indicator_rows(flat: DataFrame) -> DataFrame:
    return flat.select("indicator_code", "indicator_name").distinct()


def _dimension(rows: DataFrame, spec: TableSpec, code: str, validate: bool) -> DataFrame:
    keyed = with_dense_key(rows, spec.surrogate_key, [sort_key(col(code))])
    if validate:
        assert_valid({spec.name: (keyed, spec)})
    return conform(keyed, spec)


def dim_country(flat: DataFrame, validate: bool = True) -> DataFrame:
    """Countries with a surviving value, code padded to 3, keyed 1..n by code; fails when
    a code has two names, or on null or over-long text."""
    return _dimension(country_rows(flat), DIM_COUNTRY, "country_code", validate)


def dim_indicator(flat: DataFrame, validate: bool = True) -> DataFrame:
    """Indicators with a surviving value, keyed 1..n by code; fails when a code has two
    names, or on null or over-long text."""
    return _dimension(indicator_rows(flat), DIM_INDICATOR, "indicator_code", validate)


def indicator_value_rows(flat: DataFrame) -> DataFrame:
    return flat.select("country_code", "indicator_code", "year", "value")


def fact_indicator_value(flat: DataFrame, validate: bool = True) -> DataFrame:
    """Every surviving leaf as (country_code padded to 3, indicator_code, year, value),
    duplicates kept. The documents are read once: the checks run on the rows as written."""
    rows = indicator_value_rows(flat)
    if validate:
        rows = materialize(rows, "indicator-values")
        assert_valid({FACT_INDICATOR_VALUE.name: (rows, FACT_INDICATOR_VALUE)})
    return conform(rows, FACT_INDICATOR_VALUE)


# --- series reports --------------------------------------------------------------------

def fact_series(fact: DataFrame) -> DataFrame:
    """Fact rows with the country code's padding trimmed."""
    return fact.select(F.rtrim("country_code").alias("country_code"), "indicator_code", "year", "value")


def yearly_means(fact: DataFrame) -> DataFrame:
    """One row per (country, indicator, year): mean value and number of rows."""
    return fact_series(fact).groupBy(*SERIES, "year").agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n_values"))


def indicator_year_change(fact: DataFrame) -> DataFrame:
    w = Window.partitionBy(*SERIES).orderBy("year")
    m = yearly_means(fact).select(
        *SERIES, "year", "value", F.lag("year").over(w).alias("prev_year"), F.lag("value").over(w).alias("prev_value")
    )
    change = col("value") - col("prev_value")
    return m.where(col("prev_year").isNotNull()).select(
        *SERIES, "year", "prev_year", "value", "prev_value", change.alias("change"),
        F.when(col("prev_value") != 0, change / F.abs(col("prev_value"))).alias("pct_change"),
    )


def indicator_country_rank(fact: DataFrame) -> DataFrame:
    """Rank of each country on an indicator in a year (ties share a rank); a (indicator,
    year) window holds one row per country."""
    w = Window.partitionBy("indicator_code", "year")
    m = yearly_means(fact)
    return m.select(
        "indicator_code", "year", "country_code", "value",
        F.rank().over(w.orderBy(col("value").desc())).cast("int").alias("rank"),
        F.count(F.lit(1)).over(w).cast("int").alias("countries"),
    )


def country_peers(ranks: DataFrame, k: int = 5, least_shared: int = 10) -> DataFrame:
    """The ``k`` countries closest to each country by where both stand on the indicators
    that they share.

    A country's position on an indicator in a year is 0 for the first and 1 for the last of
    at least two ranked countries. The distance of two countries is the mean difference of
    their positions wherever both have one, in at least ``least_shared`` places; ties go to
    the smaller code. Positions are gathered per indicator and year, at most one for each
    country, and their differences are summed up per pair of countries before any shuffle,
    so what is shuffled depends on the number of countries alone.
    """
    position = ((col("rank") - 1) / (col("countries") - 1)).alias("position")
    placed = ranks.where(col("countries") > 1).select("indicator_code", "year", "country_code", position)
    lists = placed.groupBy("indicator_code", "year").agg(F.sort_array(F.collect_list(F.struct("country_code", "position"))).alias("p"))
    pairs = F.expr(
        "flatten(transform(p, (a, i) -> transform(slice(p, i + 2, size(p)),"
        " b -> named_struct('country_code', a.country_code, 'peer_code', b.country_code, 'gap', abs(a.position - b.position)))))"
    )
    half = lists.select(F.inline(pairs)).groupBy("country_code", "peer_code").agg(F.count(F.lit(1)).alias("shared"), F.round(F.avg("gap"), 10).alias("distance"))
    both = F.array(F.struct("country_code", "peer_code"), F.struct(col("peer_code").alias("country_code"), col("country_code").alias("peer_code")))
    candidates = half.where(col("shared") >= least_shared).select("shared", "distance", F.inline(both))
    place = F.row_number().over(Window.partitionBy("country_code").orderBy("distance", "peer_code"))
    return candidates.withColumn("rank", place).where(col("rank") <= k).select("country_code", col("rank").cast("int").alias("rank"), "peer_code", "shared", "distance")


def indicator_latest_value(fact: DataFrame) -> DataFrame:
    latest = F.max(F.struct("year", "value", "n_values"))
    g = yearly_means(fact).groupBy(*SERIES).agg(latest.alias("_l"))
    return g.select(
        *SERIES,
        F.col("_l").getField("year").alias("latest_year"),
        F.col("_l").getField("value").alias("value"),
        F.col("_l").getField("n_values").alias("n_values"),
    )


def indicator_conflicting_values(fact: DataFrame) -> DataFrame:
    g = fact_series(fact).groupBy(*SERIES, "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("value").alias("n_distinct"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return g.where(col("n_rows") > 1)


def indicator_coverage(fact: DataFrame) -> DataFrame:
    g = fact_series(fact).groupBy(*SERIES).agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count_distinct("year").alias("n_years")
    )
    missing = (col("last_year") - col("first_year") + 1 - col("n_years")).cast("bigint")
    return g.select(*SERIES, "first_year", "last_year", "n_years", missing.alias("missing_years"))


def indicator_gap_fill(fact: DataFrame) -> DataFrame:
    """Missing years strictly inside each series, valued on the straight line between the
    nearest earlier and later years present (each year's value is its mean)."""
    w = Window.partitionBy(*SERIES).orderBy("year")
    m = yearly_means(fact).select(
        *SERIES, "year", "value", F.lead("year").over(w).alias("_next_year"), F.lead("value").over(w).alias("_next_value")
    )
    gaps = m.where(col("_next_year") - col("year") > 1)
    filled = gaps.select(
        *SERIES, "year", "value", "_next_year", "_next_value",
        F.explode(F.sequence(col("year") + 1, col("_next_year") - 1)).alias("_y"),
    )
    frac = (col("_y") - col("year")).cast("double") / (col("_next_year") - col("year")).cast("double")
    value = col("value") + (col("_next_value") - col("value")) * frac
    return filled.select(*SERIES, col("_y").alias("year"), value.alias("value"))


def indicator_linear_trend(fact: DataFrame) -> DataFrame:
    """Least-squares slope of value on year per series with at least two distinct years,
    every row (duplicates included) a point."""
    g = fact_series(fact).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.regr_slope(col("value"), col("year").cast("double")).alias("slope"),
    )
    return g.where(col("first_year") < col("last_year")).select(*SERIES, "n_points", "first_year", "last_year", "slope")


