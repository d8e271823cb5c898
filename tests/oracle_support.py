"""Helpers to compare a job's DataFrame with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = (
    "repos", "traffic_fragments", "prior_traffic", "top_snapshots", "star_events", "fork_events",
    "star_samples", "stored_star_daily", "api_payloads", "snapshot_files",
)


def duck_for(root: str, time_zone: str = "UTC") -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{time_zone}'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return _cell(v.tolist())
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def canonical_rows(rows, columns) -> Counter:
    return Counter(tuple(_cell(r[c]) for c in columns) for r in rows)


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, canonical_rows([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    raw = rel.fetchall()
    dicts = [dict(zip(names, r)) for r in raw]
    return canonical_rows(dicts, columns)


def compare(df, con, sql: str) -> tuple[bool, str]:
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    if got == want:
        return True, f"{sum(got.values())} rows"
    extra = list((got - want).elements())[:3]
    missing = list((want - got).elements())[:3]
    return False, f"spark {sum(got.values())} vs sql {sum(want.values())}; spark only {extra}; sql only {missing}"
