"""Ranks, quantiles, fills, bars and file jobs against plain Python and SQL."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pytest

from quoteflow.operators import backtest as bt
from quoteflow.operators import cleaning as cl
from quoteflow.operators import extract as ex
from quoteflow.operators import ranks
from quoteflow.operators import snapshots as sn
from quoteflow.plans import runs
from quoteflow.schemas import RAW_COLUMNS


def test_ranks_follow_the_order(spark):
    values = [(i * 7919 % 1000, i) for i in range(1000)]
    rows = ranks.with_rank(spark.createDataFrame(values, "x long, y long").repartition(5), "x", "y").collect()
    assert [(r.x, r.y) for r in sorted(rows, key=lambda r: r.rank)] == sorted(values)
    assert sorted(r.rank for r in rows) == list(range(1, 1001))


def test_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(3)
    data = {"a": rng.normal(size=501), "b": rng.integers(0, 4, 60).astype(float), "c": np.array([2.5])}
    rows = [(t, float(v)) for t, values in data.items() for v in values] + [("a", None)]
    levels = {t: [0.0, 0.1, 0.25, 0.5, 1.0] for t in data}
    got = {r.target: r for r in ranks.quantiles(spark.createDataFrame(rows, "target string, value double"), levels).collect()}
    for target, values in data.items():
        assert got[target].n == len(values)
        assert np.allclose(got[target].edges, np.quantile(values, levels[target]))


def test_orders_fill_from_snapshots_without_a_signal(spark):
    ticks = [dt.datetime(2023, 5, 2, h) for h in (10, 11)]
    signals = spark.createDataFrame(
        [("r", ticks[0], "AAA", 0.5, 0.0, 0.0), ("r", ticks[1], "BBB", 0.5, 0.0, 0.0)],
        "run_id string, tick_dt timestamp_ntz, comp_code string, buy_action double, buy_price double, sell_price double")
    snaps = spark.createDataFrame([(ticks[0], "AAA", 10.0), (ticks[1], "AAA", 9.0), (ticks[1], "BBB", 5.0)],
                                  "tick_dt timestamp_ntz, comp_code string, price double")
    fills = bt.match_fills(signals, snaps).collect()
    assert [(r.comp_code, r.side, r.limit_price, r.fill_tick_dt) for r in fills] == [("AAA", "buy", 10.0, ticks[1])]


def test_buckets_hold_the_same_number_of_rows(spark, small):
    features = runs.build_features(spark, small).select("comp_code", "quote_dt", "price", "scale").toPandas()
    features = features.sort_values(["quote_dt", "comp_code"]).reset_index(drop=True)
    features["tick"] = features.index // 500 + 1
    want = features.groupby(["tick", "comp_code"]).last()
    got = runs.fixed_bucket_snapshots(spark, small).toPandas().set_index(["tick", "comp_code"]).loc[want.index]
    assert (got["quote_dt"] == want["quote_dt"]).all()
    assert np.allclose(got["adj_price"], want["price"] * want["scale"])
    assert (got["tick_end_dt"].groupby("tick").first() == features.groupby("tick")["quote_dt"].max()).all()


#: Made-up page: a news table that names the column in a cell comes before the quote table.
PAGE = """<table><thead><tr><th>News</th></tr></thead><tbody><tr><td>Latest Price falls</td></tr></tbody></table>
<table><thead><tr><th>Name</th><th>Latest Price<br>Previous Close</th></tr></thead><tbody>{rows}</tbody></table>"""
LINKED = '<tr><td><a href="/stocks/abc-stock">Abc</a></td><td>1.00<br>2.00</td></tr>'
UNLINKED = "<tr><td>Abc</td><td>1.00<br>2.00</td></tr>"


@pytest.fixture
def pages(spark):
    rows = [("html/site_20240105150000_1.html", LINKED + UNLINKED), ("html/site_20240105150000_2.html", UNLINKED)]
    return spark.createDataFrame([(path, dt.datetime(2024, 1, 5, 15), 1, PAGE.format(rows=own)) for path, own in rows],
                                 "path string, captured_at timestamp, page_no int, html string")


def test_only_a_header_marks_the_quote_table(pages):
    assert [(r.Name, r.Code) for r in ex.extract_quote_table(pages).collect()] == [("Abc", "ABC")]


def test_a_number_too_long_is_rejected(spark):
    row = {c: None for c in RAW_COLUMNS} | {
        "id": "98765432109876543210", "Latest_Price_Previous_Close": "3.10 3.00", "Low_High": "2.90 3.20", "Code": "XYZ",
        "Time_Date": "10:15 AM 03.11.2023", "source_file": "csv/date=20231103/site_20231103190000_1.csv", "date": "20231103"}
    raw = spark.createDataFrame([tuple(row[c] for c in RAW_COLUMNS), tuple((row | {"id": "4"})[c] for c in RAW_COLUMNS)],
                                ", ".join(f"`{c}` string" for c in RAW_COLUMNS))
    parsed = cl.parse_raw(raw)
    assert [r.error_message for r in cl.quarantine_quotes(parsed).collect()] == ["bad_id"]
    assert [r.row_id for r in cl.clean_quotes(parsed).collect()] == [5]
