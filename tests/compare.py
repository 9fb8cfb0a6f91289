"""Comparing a Spark result with expected rows, order-free, doubles with tolerance."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, cols=None, rel=1e-9):
    cols = cols or list(want.columns)
    g = sorted(rows_of(got, cols), key=_key)
    w = sorted(rows_of(want, cols), key=_key)
    assert len(g) == len(w), f"row counts differ: {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert _close(a, b, rel), f"row differs:\n got  {a}\n want {b}"
