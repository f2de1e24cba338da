"""Compare a Spark DataFrame with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ("kline_rows", "bar_files", "api_responses")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item() if not isinstance(v, np.datetime64) else pd.Timestamp(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, bool | int | str):
        return v
    if isinstance(v, pd.Timestamp | dt.datetime):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]")
    if isinstance(v, dt.date):
        return np.datetime64(v, "us")
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm_value(v.item())
    if isinstance(v, np.ndarray | list | tuple):
        return tuple(_norm_value(x) for x in v)
    return v


def normalized_rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame([tuple(r) for r in sdf.collect()], columns=sdf.columns)


def compare(sdf, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    s = spark_rows(sdf)
    rel = con.sql(sql)
    d = pd.DataFrame(rel.fetchall(), columns=rel.columns)
    if list(s.columns) != list(d.columns):
        return False, f"columns differ: {list(s.columns)} vs {list(d.columns)}"
    if len(s) != len(d):
        return False, f"row counts differ: spark {len(s)} vs duckdb {len(d)}"
    a, b = normalized_rows(s), normalized_rows(d)
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return False, f"row {i} differs: {x} vs {y}"
    return True, f"{len(s)} rows equal"
