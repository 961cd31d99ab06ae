"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["purchase_lines", "invoice_headers", "supplier_contacts", "student_records",
          "invoice_dumps", "scan_files", "scan_lines"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_equal(got, want, ordered: bool = False) -> tuple[bool, str]:
    g = [tuple(_norm(x) for x in r) for r in got]
    w = [tuple(_norm(x) for x in r) for r in want]
    if len(g) != len(w):
        return False, f"row counts differ: {len(g)} vs {len(w)}"
    if not ordered:
        key = lambda r: tuple((x is None, str(type(x)), str(x)) for x in r)
        g, w = sorted(g, key=key), sorted(w, key=key)
    for i, (a, b) in enumerate(zip(g, w)):
        if not _close(a, b):
            return False, f"row {i} differs: {a} vs {b}"
    return True, ""


def assert_matches_sql(df, folder: str, sql: str, ordered: bool = False):
    got = [tuple(r) for r in df.collect()]
    want = duck(folder).execute(sql).fetchall()
    ok, why = rows_equal(got, want, ordered)
    assert ok, why
