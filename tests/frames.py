"""Helpers that run reference SQL in DuckDB and compare result frames with tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, name)}')")
    return con


def _value(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(_value)
            if df[c].map(lambda v: isinstance(v, dt.date)).any():
                df[c] = pd.to_datetime(df[c])
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
    return df.sort_values(list(df.columns), na_position="last").reset_index(drop=True)


def _missing(v) -> bool:
    if v is None:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def same(a, b, rel: float = 1e-6) -> bool:
    if _missing(a) or _missing(b):
        return _missing(a) and _missing(b)
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=rel)
    return a == b


def differences(left: pd.DataFrame, right: pd.DataFrame, limit: int = 5) -> list[str]:
    """Human-readable differences between two frames (empty when they match)."""
    if list(left.columns) != list(right.columns):
        return [f"columns {list(left.columns)} != {list(right.columns)}"]
    if len(left) != len(right):
        return [f"rows {len(left)} != {len(right)}"]
    a, b = normalise(left), normalise(right)
    out = []
    for i in range(len(a)):
        for c in a.columns:
            if not same(a.at[i, c], b.at[i, c]):
                out.append(f"row {i} column {c}: {a.at[i, c]!r} != {b.at[i, c]!r}")
                if len(out) >= limit:
                    return out
    return out
