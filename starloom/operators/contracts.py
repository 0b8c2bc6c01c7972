"""Table contracts: a declared schema per warehouse table and the checks a relational
database would make on insert (not-null, unique keys, values that fit their column).

Parquet files enforce none of these, so they run as aggregations before anything is
written. Each check returns a small DataFrame of violation counts (one row per column or
key), and ``assert_valid`` fails the job when any count is above zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import db_boolean, is_db_boolean_word
from starloom.operators.columns import col


class ContractViolation(RuntimeError):
    """Raised when a table breaks its declared contract; nothing has been written."""


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    nullable: bool = True
    max_length: int | None = None
    pad_to: int | None = None
    default: object = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    surrogate_key: str | None = None
    fit_columns: tuple[str, ...] | None = None
    extra: dict = field(default_factory=dict)

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, T._parse_datatype_string(c.type), c.nullable) for c in self.columns]
        )


def _int_bounds(type_: str) -> tuple[int, int] | None:
    return {t: (-(2 ** (b - 1)), 2 ** (b - 1) - 1) for t, b in (("smallint", 16), ("int", 32), ("bigint", 64))}.get(type_)


def _decimal_limit(type_: str) -> int | None:
    if type_.startswith("decimal("):
        p, s = [int(x) for x in type_[len("decimal(") : -1].split(",")]
        return p - s
    return None


def _fit_violation(df: DataFrame, spec: ColumnSpec) -> Column | None:
    """A predicate true for non-null values of ``spec.name`` that would not fit."""
    if spec.name not in df.columns:
        return None
    c = col(spec.name)
    actual = df.schema[spec.name].dataType
    if spec.max_length is not None:
        return F.length(F.rtrim(c.cast("string"))) > spec.max_length
    digits = _decimal_limit(spec.type)
    if digits is not None:
        return F.abs(c.cast("double")) >= F.lit(10.0**digits)
    bounds = _int_bounds(spec.type)
    if bounds is not None:
        if isinstance(actual, T.StringType):
            wide = c.try_cast("double")
            return wide.isNull() | (wide < bounds[0]) | (wide > bounds[1])
        return (c < bounds[0]) | (c > bounds[1])
    if spec.type == "boolean" and isinstance(actual, T.StringType):
        return ~is_db_boolean_word(c)
    return None


def fit_columns(spec: TableSpec) -> list[ColumnSpec]:
    """Columns with a limit: text length, decimal precision, integer width, boolean text."""
    if spec.fit_columns is not None:
        return [spec.column(n) for n in spec.fit_columns]
    return [
        c
        for c in spec.columns
        if c.name != spec.surrogate_key
        and (c.max_length is not None or _decimal_limit(c.type) is not None or _int_bounds(c.type) is not None)
    ]


def _long_counts(df: DataFrame, table: str, counts: Sequence[tuple[str, Column]]) -> DataFrame:
    """One aggregate over ``df`` turned into rows (table_name, column_name, violations)."""
    spark = df.sparkSession
    if not counts:
        return spark.createDataFrame([], "table_name string, column_name string, violations bigint")
    agg = df.agg(*[c.alias(f"_v{i}") for i, (_, c) in enumerate(counts)])
    pairs = F.array(
        *[F.struct(F.lit(n).alias("column_name"), F.col(f"_v{i}").alias("violations")) for i, (n, _) in enumerate(counts)]
    )
    return agg.select(F.lit(table).alias("table_name"), F.inline(pairs))


def _null_counts(df: DataFrame, spec: TableSpec) -> list[tuple[str, Column]]:
    required = [c.name for c in spec.columns if not c.nullable and c.name != spec.surrogate_key]
    return [(n, F.count_if(col(n).isNull()) if n in df.columns else F.count(F.lit(1))) for n in required]


def _fit_counts(df: DataFrame, spec: TableSpec) -> list[tuple[str, Column]]:
    counts = []
    for c in fit_columns(spec):
        pred = _fit_violation(df, c)
        broken = F.lit(False) if pred is None else F.coalesce(col(c.name).isNotNull() & pred, F.lit(False))
        counts.append((c.name, F.count_if(broken)))
    return counts


def not_null_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Nulls in each required column other than the surrogate key."""
    return _long_counts(df, spec.name, _null_counts(df, spec))


def fit_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Non-null values that would not fit their column; 0 for declared columns that the
    table does not fill."""
    return _long_counts(df, spec.name, _fit_counts(df, spec))


def assert_rows_fit(df: DataFrame, specs: Sequence[TableSpec]) -> None:
    """Fail with ``ContractViolation`` when a row of ``df`` breaks a not-null or fit rule of
    one of the tables made from it.

    All rules of all tables are counted in one pass over ``df``. Columns that a table gets
    only later (totals, constants) are left to the check of that table.
    """
    counts = []
    for spec in specs:
        here = TableSpec(spec.name, tuple(c for c in spec.columns if c.name in df.columns), surrogate_key=spec.surrogate_key)
        wanted = {c.name for c in fit_columns(spec)}
        here = TableSpec(here.name, here.columns, surrogate_key=here.surrogate_key, fit_columns=tuple(n for n in here.names if n in wanted))
        counts += [(f"{spec.name}.{n}: nulls", c) for n, c in _null_counts(df, here)]
        counts += [(f"{spec.name}.{n}: values that do not fit", c) for n, c in _fit_counts(df, here)]
    found = df.agg(*[c.alias(f"_v{i}") for i, (_, c) in enumerate(counts)]).first()
    problems = [f"{name}, in {n} rows" for (name, _), n in zip(counts, found, strict=True) if n]
    if problems:
        raise ContractViolation("; ".join(problems))


def unique_violations(df: DataFrame, spec: TableSpec, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row (a key with a null part never conflicts), and
    the rows holding them, next to the table's row count. One grouping on the key, then a
    global aggregate of its (already reduced) counts."""
    complete = reduce(lambda a, b: a & b, [col(k).isNotNull() for k in key])
    keyed = df.groupBy(*[col(k) for k in key]).agg(
        F.count(F.lit(1)).alias("_n"), F.first(complete).alias("_complete")
    )
    dup = F.col("_complete") & (F.col("_n") > 1)
    return keyed.agg(
        F.lit(spec.name).alias("table_name"),
        F.lit(",".join(key)).alias("key_columns"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if(dup).alias("duplicated_keys"),
        F.coalesce(F.sum(F.when(dup, F.col("_n"))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null(tables: Mapping[str, tuple[DataFrame, TableSpec]]) -> DataFrame:
    return _union([not_null_violations(df, spec) for df, spec in tables.values()])


def check_value_fits(tables: Mapping[str, tuple[DataFrame, TableSpec]]) -> DataFrame:
    return _union([fit_violations(df, spec) for df, spec in tables.values()])


def check_unique(tables: Mapping[str, tuple[DataFrame, TableSpec]]) -> DataFrame:
    frames = [unique_violations(df, spec, key) for df, spec in tables.values() for key in spec.unique]
    return _union(frames)


def assert_valid(tables: Mapping[str, tuple[DataFrame, TableSpec]]) -> None:
    """Fail with ``ContractViolation`` when any table breaks a not-null, fit or unique rule.

    Collects only the violation counts (a row per checked column or key), never table rows.
    """
    problems: list[str] = []
    counted = [_long_counts(df, spec.name, _null_counts(df, spec) + _fit_counts(df, spec)) for df, spec in tables.values()]
    for r in _union(counted).where("violations > 0").collect():
        problems.append(f"{r.table_name}.{r.column_name}: {r.violations} violating values")
    if any(spec.unique for _, spec in tables.values()):
        for r in check_unique(tables).where("duplicated_keys > 0").collect():
            problems.append(f"{r.table_name} ({r.key_columns}): {r.duplicated_keys} duplicated keys")
    if problems:
        raise ContractViolation("; ".join(problems))


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project ``df`` onto the spec: convert present columns to their declared type
    (rounding into decimals and integers, boolean words to booleans, padding fixed-width
    text) and fill absent columns with their default, as a typed literal."""
    out = []
    for c in spec.columns:
        if c.name not in df.columns:
            out.append(F.lit(c.default).cast(c.type).alias(c.name))
            continue
        v = col(c.name)
        actual = df.schema[c.name].dataType
        if c.type == "boolean" and isinstance(actual, T.StringType):
            v = db_boolean(v)
        elif _decimal_limit(c.type) is not None and not isinstance(actual, T.DecimalType):
            v = v.cast(c.type)
        elif _decimal_limit(c.type) is not None:
            scale = int(c.type[:-1].split(",")[1])
            v = F.round(v, scale).cast(c.type)
        elif c.type in ("int", "smallint", "bigint") and isinstance(actual, (T.DecimalType, T.DoubleType, T.FloatType)):
            v = F.round(v, 0).cast(c.type)
        else:
            v = v.cast(c.type)
        if c.pad_to is not None:
            v = F.when(F.length(v) < c.pad_to, F.rpad(v, c.pad_to, " ")).otherwise(v)
        out.append(v.alias(c.name))
    return df.select(*out)
