"""Helpers to build small topic tables and to compare results."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb
import pandas as pd

from keyedstreams.sources.topics import TOPIC_SCHEMA

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    """An instant the given seconds after 2024-01-01T00:00:00Z."""
    return EPOCH + dt.timedelta(seconds=seconds)


def iso(seconds: float) -> str:
    return at(seconds).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"


def person_json(name="p", age=30, birth=None, event=None, **extra) -> bytes:
    obj = {"name": name, "age": age}
    if birth is not None:
        obj["birthDate"] = birth
    if event is not None:
        obj["timestamp"] = event
    obj.update(extra)
    return json.dumps(obj).encode()


def write_topic(spark, folder: str, name: str, rows: list[tuple], topic: str = "t") -> None:
    """Write rows of (key, value, partition, offset, timestamp) as table ``name``."""
    data = [(None if k is None else (k.encode() if isinstance(k, str) else k), v, topic, p, o, ts)
            for k, v, p, o, ts in rows]
    spark.createDataFrame(data, TOPIC_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet"))


def duck(data_dir: str, sql: str, tables: list[str]) -> pd.DataFrame:
    """Run SQL in DuckDB over the named Parquet tables of a folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def normalize(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    """Rows as sorted tuples of plain values, with instants as epoch milliseconds."""
    out = []
    for row in df[cols].itertuples(index=False):
        vals = []
        for v in row:
            if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and pd.isna(v)):
                vals.append(None)
            elif isinstance(v, (pd.Timestamp, dt.datetime)):
                ts = pd.Timestamp(v)
                if ts.tzinfo is None:
                    ts = ts.tz_localize("UTC")
                vals.append(int(ts.value // 1_000_000))
            elif isinstance(v, (bytes, bytearray, memoryview)):
                vals.append(bytes(v))
            elif hasattr(v, "item"):
                vals.append(v.item())
            else:
                vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def spark_rows(df, cols: list[str]) -> list[tuple]:
    pdf = pd.DataFrame([r.asDict() for r in df.select(*cols).collect()], columns=cols)
    return normalize(pdf, cols)
