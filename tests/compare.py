"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, np.datetime64):
        v = pd.Timestamp(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if v is pd.NaT or (not isinstance(v, (str, bytes, list, tuple)) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(pdf: pd.DataFrame, columns, digits: int):
    return Counter(tuple(_norm(v, digits) for v in rec) for rec in pdf[list(columns)].itertuples(index=False))


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, ignore=("loaded_at", "loaded_at_df"), digits: int = 5):
    cols = [c for c in spark_df.columns if c not in ignore]
    got = rows_of(spark_df.toPandas(), cols, digits)
    want = rows_of(duck_pdf, cols, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]} unexpected {list(extra)[:2]}")
