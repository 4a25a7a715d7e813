"""Helpers to compare Spark results with DuckDB results regardless of row order and time zones."""

from __future__ import annotations

import math

import pandas as pd


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype(str)
        elif s.dtype == object:
            df[c] = s.map(_scalar)
        elif pd.api.types.is_float_dtype(s):
            df[c] = s.round(9)
    df = df.astype(object).where(pd.notna(df), None)
    return df.sort_values(list(df.columns), key=_order).reset_index(drop=True)


def _order(col: pd.Series) -> pd.Series:
    return col.map(lambda v: (v is None, str(v)))


def _scalar(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, float):
        return round(v, 9)
    return str(v)


def assert_same(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns)
    a, b = normalize(got), normalize(want)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    diff = a.merge(b, how="outer", indicator=True)
    bad = diff[diff["_merge"] != "both"]
    assert bad.empty, bad.head(10).to_string()
