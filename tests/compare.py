"""Helpers that compare a Spark result with a DuckDB statement as bags of rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb
import numpy as np
import pandas as pd

TABLES = ("training_lines", "feed_polls", "headline_lines", "scored_headlines", "model_outputs", "stop_terms")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return "nan"
        return round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if v is pd.NaT:
        return None
    return v


def rows_of_pandas(df: pd.DataFrame, digits: int) -> Counter:
    out = Counter()
    for rec in df.itertuples(index=False, name=None):
        out[tuple(_norm(None if (not isinstance(x, (list, np.ndarray)) and pd.isna(x)) else x, digits) for x in rec)] += 1
    return out


def spark_rows(df, digits: int = 6) -> Counter:
    out = Counter()
    for r in df.toLocalIterator():
        out[tuple(_norm(x, digits) for x in r)] += 1
    return out


def duck_rows(con, sql: str, digits: int = 6) -> Counter:
    rel = con.sql(sql)
    out = Counter()
    for r in rel.fetchall():
        out[tuple(_norm(x, digits) for x in r)] += 1
    return out


def diff(a: Counter, b: Counter, k: int = 5) -> str:
    only_a = list((a - b).items())[:k]
    only_b = list((b - a).items())[:k]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
