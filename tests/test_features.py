"""Indicator scan: worked cases, brute-force agreement, SQL agreement."""

from __future__ import annotations

import datetime as dt

import brute
import pandas as pd
import pytest
from compare import assert_same_rows
from duck_tables import duck

from quoteflow.operators import features as fe
from quoteflow.operators import prepare as pr
from quoteflow.plans import runs
from quoteflow.schemas import QUOTES


def _quotes(spark, rows):
    """Quotes built for a test: (quote_dt, price, high, low[, captured_at, file, row_id])."""
    out = []
    for i, r in enumerate(rows):
        t, p, h, lo = r[:4]
        cap = r[4] if len(r) > 4 else dt.datetime(2023, 1, 3, 12, 0) + dt.timedelta(hours=i)
        src = r[5] if len(r) > 5 else f"clean/date=20230103/s_{i:04d}_0.csv"
        rid = r[6] if len(r) > 6 else 1
        out.append((rid, t, "ABC", p, lo, h, src,
                    cap.replace(tzinfo=dt.timezone.utc)))
    return spark.createDataFrame(out, QUOTES)


def day(h, m=0):
    return dt.datetime(2023, 1, 3, h, m)


def test_worked_features_at_n2(spark):
    q = _quotes(spark, [(day(9, 30), 10.0, 11.0, 9.0), (day(10, 30), 12.0, 12.5, 11.5),
                        (day(16, 30), 6.0, 6.5, 5.5)])
    got = fe.build_features(q).orderBy("quote_dt").collect()
    want = [  # flags, scale, price2, high2, low2, jumpup2, jumpdown2
        ((0, 0, 0, 0), 1.0, 10.0, 11.0, 9.0, 1.0, -1.0),
        ((1, 0, 0, 0), 1.0, 11.0, 12.5, 10.25, 3.0, -0.5),
        ((1, 1, 1, 1), 2.0, 11.5, 9.5, 5.5, 1.75, -0.5),
    ]
    for row, (flags, scale, p2, h2, l2, u2, d2) in zip(got, want):
        assert (row.ch_gt_10, row.ch_gt_20, row.ch_gt_40, row.ch_gt_80) == flags
        assert row.scale == pytest.approx(scale)
        assert row.price_n[0] == pytest.approx(p2)
        assert row.high_n[0] == pytest.approx(h2)
        assert row.low_n[0] == pytest.approx(l2)
        assert row.jumpup_n[0] == pytest.approx(u2)
        assert row.jumpdown_n[0] == pytest.approx(d2)
    assert [r.is_start for r in got] == [1, 0, 0]
    assert [r.is_end for r in got] == [0, 0, 1]


def test_lateness_rules(spark):
    base = [(day(9, 30), 10.0, 11.0, 9.0), (day(10, 30), 12.0, 12.5, 11.5),
            (day(16, 30), 6.0, 6.5, 5.5)]
    q = _quotes(spark, base + [(day(15, 40), 6.1, 6.2, 6.0), (day(15, 41), 6.2, 6.3, 6.1),
                               (day(16, 30), 6.3, 6.4, 6.2)])
    got = {r.quote_dt: r for r in fe.build_features(q).collect()}
    assert day(15, 40) not in got                      # 50 minutes late: dropped
    late = got[day(15, 41)]                            # 49 minutes late: kept
    assert late.price == 6.2
    repeat = got[day(16, 30)]                          # same time: replaces the row
    assert repeat.price == 6.3
    # The late row was computed from the 16:30 state and did not advance it,
    # so the repeat follows the first 16:30 row directly.
    first_1630 = brute.step(None, 10.0, 11.0, 9.0)
    first_1630 = brute.step(first_1630, 12.0, 12.5, 11.5)
    first_1630 = brute.step(first_1630, 6.0, 6.5, 5.5)
    again = brute.step(first_1630, 6.3, 6.4, 6.2)
    assert repeat.price_n == pytest.approx(again["price"])
    assert late.price_n == pytest.approx(brute.step(first_1630, 6.2, 6.3, 6.1)["price"])


@pytest.mark.parametrize("batch", ["7", "10000"])
@pytest.mark.parametrize("mode", ["arrival", "time"])
def test_scan_matches_row_by_row(spark, medium, batch, mode):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        quotes = spark.read.parquet(f"{medium}/quotes.parquet")
        got = (fe.build_features(quotes) if mode == "arrival"
               else fe.time_ordered_features(quotes)).toPandas()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    ref = pd.DataFrame([
        {"comp_code": r["comp_code"], "quote_dt": r["quote_dt"], "source_file": r["source_file"],
         "row_id": r["row_id"], "scale": r["scale"], "flags": tuple(r["flags"]),
         "price_n": tuple(r["price"]), "high_n": tuple(r["high"]), "low_n": tuple(r["low"]),
         "jumpup_n": tuple(r["up"]), "jumpdown_n": tuple(r["down"])}
        for r in brute.features(quotes.toPandas(), mode)])
    got["flags"] = list(zip(got.ch_gt_10, got.ch_gt_20, got.ch_gt_40, got.ch_gt_80))
    assert_same_rows(got, ref, rel=1e-9)


def test_move_flags_and_scale_match_sql(spark, medium):
    con = duck(medium)
    for op, sql in [(runs.move_flags, fe.MOVE_FLAGS_SQL), (runs.split_scale, fe.SPLIT_SCALE_SQL)]:
        got = op(spark, medium).toPandas()
        want = con.execute(sql).df()
        assert_same_rows(got, want)


def test_row_steps_match_sql(spark, small):
    con = duck(small)
    pairs = [(runs.filter_min_price, pr.MIN_PRICE_FILTER_SQL),
             (runs.repair_high_low, pr.HIGH_LOW_REPAIR_SQL),
             (runs.session_flags, pr.SESSION_FLAGS_SQL),
             (runs.drop_late_quotes, pr.LATE_QUOTE_FILTER_SQL)]
    for op, sql in pairs:
        assert_same_rows(op(spark, small).toPandas(), con.execute(sql).df())


def test_split_scale_is_continuous(spark, medium):
    df = runs.split_scale(spark, medium).toPandas().sort_values(
        ["comp_code", "quote_dt", "source_file", "row_id"])
    for _, g in df.groupby("comp_code"):
        ratio = (g.adjusted_price / g.adjusted_price.shift()).dropna()
        raw = (g.price / g.price.shift()).dropna()
        jumps = (ratio > 1.8) | (ratio < 1 / 1.8)
        assert not (jumps & ~((raw > 1.8) | (raw < 1 / 1.8))).any()


def test_envelope_laws(spark, small):
    df = runs.build_features(spark, small).toPandas()
    for _, r in df.iterrows():
        assert all(x <= r.low_price + 1e-9 for x in r.low_n)
        assert all(x >= r.high_price - 1e-9 for x in r.high_n)
        assert r.price / 2 <= r.low_price <= r.price <= r.high_price <= 2 * r.price
