"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

VIEWS = ("claim_records", "provider_records", "diagnosis_codes", "procedure_costs", "patient_records",
         "role_permissions", "record_accesses", "share_consents", "api_requests", "policy_files", "embeddings")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.9e}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def rows_of(df) -> Counter:
    cols = df.columns
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(con, sql: str, columns) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out[tuple(_norm(d[c]) for c in columns)] += 1
    return out


def _close(a, b) -> bool:
    """Equal, or floats one unit apart in the sixth decimal: a value on a rounding
    boundary can round either way depending on the order of a floating-point sum."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1.01e-6)
    return a == b


def _pair_off(missing: Counter, extra: Counter) -> None:
    """Remove pairs of leftover rows that differ only by float rounding."""
    for row in list(missing.elements()):
        match = next((e for e in extra if extra[e] > 0 and _close(row, e)), None)
        if match is not None:
            missing[row] -= 1
            extra[match] -= 1
    missing += Counter()
    extra += Counter()


def assert_same(df, con, sql: str) -> None:
    got = rows_of(df)
    want = duck_rows(con, sql, df.columns)
    missing = want - got
    extra = got - want
    _pair_off(missing, extra)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected;"
        f" e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}")
