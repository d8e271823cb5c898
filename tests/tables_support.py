"""Write small landed tables, built by a test, in the layout the jobs read."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from snapseries.sources.tables import SCHEMAS

_ARROW = {
    T.StringType: pa.string(),
    T.LongType: pa.int64(),
    T.IntegerType: pa.int32(),
    T.BooleanType: pa.bool_(),
    T.TimestampType: pa.timestamp("us", tz="UTC"),
}


def arrow_schema(name: str) -> pa.Schema:
    return pa.schema([(f.name, _ARROW[type(f.dataType)]) for f in SCHEMAS[name].fields])


def write_table(root: str, name: str, rows: list[dict]) -> None:
    """One ``<root>/<name>.parquet`` file; missing columns are null."""
    schema = arrow_schema(name)
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
    os.makedirs(root, exist_ok=True)
    pq.write_table(pa.table(cols, schema=schema), os.path.join(root, f"{name}.parquet"))


def write_empty_tables(root: str, except_: tuple[str, ...] = ()) -> None:
    for name in SCHEMAS:
        if name not in except_ and not os.path.exists(os.path.join(root, f"{name}.parquet")):
            write_table(root, name, [])


def ts(text: str) -> dt.datetime:
    """A UTC instant from ``YYYY-MM-DD[ HH:MM[:SS]]``."""
    fmt = {10: "%Y-%m-%d", 16: "%Y-%m-%d %H:%M", 19: "%Y-%m-%d %H:%M:%S"}[len(text)]
    return dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc)


def utc(value: dt.datetime) -> dt.datetime:
    """A collected timestamp (naive, session time zone UTC) as an aware UTC instant."""
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value.astimezone(dt.timezone.utc)
