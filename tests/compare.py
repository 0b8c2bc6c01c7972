"""Order-insensitive comparison of Spark results with DuckDB results.

Rows are compared as multisets. Floating-point values are first rounded to nine
significant digits; rows that still differ are paired on their other fields and accepted
when every float agrees within a relative tolerance (sums and means may add in a
different order).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter, defaultdict

import duckdb

RAW_TABLES = ("bank_contacts", "school_loans", "country_indicators")


def normalise(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, int):
        return float(v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(normalise(x) for x in r) for r in df.collect())


def duckdb_connection(folder: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duckdb_rows(sql: str, folder: str) -> Counter:
    return Counter(tuple(normalise(x) for x in r) for r in duckdb_connection(folder).execute(sql).fetchall())


def _split(row):
    exact = tuple(x if not isinstance(x, float) or x.is_integer() else "~" for x in row)
    approx = [x for x in row if isinstance(x, float) and not x.is_integer()]
    return exact, approx


def same_rows(a: Counter, b: Counter, rel: float = 1e-6) -> bool:
    if a == b:
        return True
    left, right = a - b, b - a
    if sum(left.values()) != sum(right.values()):
        return False
    pool = defaultdict(list)
    for row in right.elements():
        exact, approx = _split(row)
        pool[exact].append(approx)
    for row in left.elements():
        exact, approx = _split(row)
        candidates = pool.get(exact, [])
        for i, other in enumerate(candidates):
            if len(other) == len(approx) and all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-9) for x, y in zip(approx, other)):
                candidates.pop(i)
                break
        else:
            return False
    return True


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {only_a}\nduckdb-only {only_b}"
