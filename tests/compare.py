"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "listings",
    "csv_uploads",
    "web_pages",
    "office_files",
    "pdf_text",
    "model_responses",
    "ui_requests",
]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits + 3}g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def normalized_rows(rows, columns, digits: int):
    out = [tuple(_norm(r[c], digits) for c in columns) for r in rows]
    try:
        return sorted(out, key=_key)
    except TypeError:
        return sorted(out, key=repr)


def spark_rows(df):
    return [r.asDict(recursive=False) for r in df.collect()]


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()], names


def assert_same(df, con, sql: str, digits: int = 6):
    expected, names = duck_rows(con, sql)
    actual = spark_rows(df)
    assert sorted(df.columns) == sorted(names), (df.columns, names)
    a = normalized_rows(actual, names, digits)
    e = normalized_rows(expected, names, digits)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        assert _close(x, y), f"first difference:\n spark {x}\n duckdb {y}"


def _close(x, y) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-6)
    return x == y
