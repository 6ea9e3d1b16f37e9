"""Compare a Spark DataFrame with a DuckDB statement over the same tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "call_records", "roaming_records", "position_samples", "rail_timetable", "station_km", "dpi_flows",
    "asset_scans", "advisories", "log_lines", "assets", "asset_changes", "app_runs",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        # Structs and maps both compare as their sorted (key, value) pairs.
        return tuple(sorted(((k, _norm(x, digits)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql: str, digits: int = 6):
    """Rows are sorted on values rounded to ``digits`` decimals, then compared with a relative tolerance."""
    cols_spark = df.columns
    rel = con.execute(sql)
    cols_duck = [d[0] for d in rel.description]
    assert cols_spark == cols_duck, f"columns differ:\n{cols_spark}\n{cols_duck}"
    exact_got = [tuple(_norm(v, 15) for v in r) for r in df.collect()]
    exact_want = [tuple(_norm(v, 15) for v in r) for r in rel.fetchall()]
    got = sorted(exact_got, key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
    want = sorted(exact_want, key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
