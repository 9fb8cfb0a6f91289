"""Row-by-row reference implementations used to check the Spark operators."""

from __future__ import annotations

import math

import pandas as pd

PERIODS = [2 ** (i + 1) for i in range(10)]
LATE_US = 50 * 60 * 1_000_000


def prepared(quotes: pd.DataFrame) -> pd.DataFrame:
    df = quotes.copy()
    df = df[df.comp_code.notna() & (df.comp_code.str.len() > 0)]
    df = df[df.price.notna() & df.price.map(lambda x: math.isfinite(x)) & (df.price >= 0.01)]
    df = df.drop_duplicates(["source_file", "row_id"])
    p = df.price

    def fix_high(h, p):
        return p if (h is None or pd.isna(h) or h < 0.01 or h < p or h > 2 * p) else h

    def fix_low(lo, p):
        return p if (lo is None or pd.isna(lo) or lo < 0.01 or lo < p / 2 or lo > p) else lo

    df["high_price"] = [fix_high(h, x) for h, x in zip(df.high_price, p)]
    df["low_price"] = [fix_low(lo, x) for lo, x in zip(df.low_price, p)]
    return df


def step(state, p, h, lo):
    """One feature row from the previous state (None for a first row)."""
    if state is None:
        return {"p": p, "h": h, "l": lo, "flags": [0, 0, 0, 0], "scale": 1.0,
                "price": [p] * 10, "high": [h] * 10, "low": [lo] * 10,
                "up": [p - lo] * 10, "down": [p - h] * 10}
    pp = state["p"]
    r = p / pp - 1
    flags = [int(r > t / 100 or r < 1 / (t / 100 + 1) - 1) for t in (10, 20, 40, 80)]
    scale = state["scale"] * (pp / p) if flags[3] else state["scale"]
    a = p * scale
    out = {"p": p, "h": h, "l": lo, "flags": flags, "scale": scale,
           "price": [], "high": [], "low": [], "up": [], "down": []}
    for i, n in enumerate(PERIODS):
        d = 1 - 1 / n
        out["price"].append(a / n + state["price"][i] * d)
        out["high"].append(max(h, h / n + state["high"][i] * d))
        out["low"].append(min(lo, lo / n + state["low"][i] * d))
        out["up"].append(max(a - state["low"][i], state["up"][i] * d))
        out["down"].append(min(a - state["high"][i], state["down"][i] * d))
    return out


def features(quotes: pd.DataFrame, mode: str = "arrival", seeds: dict | None = None):
    """Feature rows as dicts; arrival mode applies the lateness rules."""
    df = prepared(quotes)
    order = (["captured_at", "source_file", "row_id"] if mode == "arrival"
             else ["quote_dt", "captured_at", "source_file", "row_id"])
    df = df.sort_values(["comp_code", *order], kind="mergesort")
    rows = []
    for code, g in df.groupby("comp_code", sort=True):
        state, newest = None, None
        if seeds and code in seeds:
            state, newest = seeds[code]
        emitted = {}
        for rec in g.itertuples(index=False):
            q = pd.Timestamp(rec.quote_dt).value // 1000
            advance = True
            if state is not None and mode == "arrival":
                if q <= newest - LATE_US:
                    continue
                advance = q >= newest
            out = step(state, rec.price, rec.high_price, rec.low_price)
            out.update(comp_code=code, quote_dt=rec.quote_dt, source_file=rec.source_file,
                       row_id=rec.row_id)
            if advance:
                state = out
                newest = q if newest is None else max(newest, q)
            if mode == "arrival":
                emitted.pop(q, None)
                emitted[q] = out
            else:
                rows.append(out)
        rows.extend(emitted.values())
    return rows
