"""Comparison of a Spark result with a DuckDB reference result, as multisets."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

from tessera.plans.reference_sql import VIEWS, reference_sql


def duck(tabs_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{tabs_dir}/{v}.parquet')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def diff(df, tabs_dir: str, name: str, sql: str | None = None):
    """Returns (spark_only, duck_only) rows; both empty when the results agree."""
    columns = df.columns
    a = rows_of_spark(df, columns)
    b = rows_of_duck(duck(tabs_dir), sql or reference_sql(name), columns)
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    left, right = sorted((ca - cb).elements(), key=_key), sorted((cb - ca).elements(), key=_key)
    if len(left) == len(right) and all(_close(x, y) for x, y in zip(left, right)):
        return [], []
    return left, right


def _close(x, y) -> bool:
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif u != v:
            return False
    return True
