"""Compare a Spark DataFrame with the same result computed by DuckDB over parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _plain(v):
    """One comparable Python value: missing -> None, floats rounded, times as timestamps."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else round(float(v), 6)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (datetime.date, np.datetime64)):
        return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)
    return v


def rows(df: pd.DataFrame, key: list[str]) -> list[tuple]:
    cols = list(df.columns)
    out = [tuple(_plain(v) for v in r) for r in df.itertuples(index=False, name=None)]
    idx = [cols.index(k) for k in key]
    return sorted(out, key=lambda r: tuple((r[i] is not None, str(r[i]) if r[i] is not None else "") for i in idx))


def assert_same(spark_df, folder: str, sql: str, key: list[str]) -> None:
    got = spark_df.toPandas()
    want = duckdb_result(folder, sql)[list(got.columns)]
    g, w = rows(got, key), rows(want, key)
    assert len(g) == len(w), (len(g), len(w))
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
