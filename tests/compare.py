"""Helpers that compare a Spark result with a DuckDB statement of the same job."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("sessions", "hotels", "flights", "users")


def duckdb_rows(folder: str, sql: str, tables=TABLES):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-12):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _sort_key(row, cols):
    return tuple((row[c] is None, str(_norm(row[c]))) for c in cols)


def diff_rows(spark_rows, duck_rows, cols, rel=1e-9):
    """Return a list of human-readable differences (empty when equal as multisets)."""
    s = sorted(spark_rows, key=lambda r: _sort_key(r, cols))
    d = sorted(duck_rows, key=lambda r: _sort_key(r, cols))
    problems = []
    if len(s) != len(d):
        problems.append(f"row count {len(s)} != {len(d)}")
    for i, (a, b) in enumerate(zip(s, d)):
        for c in cols:
            if not _close(a[c], b[c], rel=rel):
                problems.append(f"row {i} col {c}: spark={a[c]!r} duckdb={b[c]!r}")
                break
        if len(problems) > 10:
            break
    return problems


def compare(df, folder: str, sql: str, key: list[str] | None = None, rel=1e-9):
    """Compare a Spark DataFrame with a DuckDB statement; returns the problems found."""
    cols = df.columns
    dcols, drows = duckdb_rows(folder, sql)
    if [c.lower() for c in dcols] != [c.lower() for c in cols]:
        return [f"columns differ: {cols} vs {dcols}"]
    drows = [{c: r[dc] for c, dc in zip(cols, dcols)} for r in drows]
    srows = [r.asDict() for r in df.collect()]
    order = key or cols
    return diff_rows(srows, drows, order + [c for c in cols if c not in order], rel=rel)
