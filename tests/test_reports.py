"""Feature variants, reports and decisions: their laws and plain Python counterparts."""

from __future__ import annotations

import collections
import math

import numpy as np
import pytest

from quoteflow.operators import features as fe
from quoteflow.operators import snapshots as sn
from quoteflow.plans import runs
from quoteflow.sources import tables as tb

ARRAYS = ["price_n", "high_n", "low_n", "jumpup_n", "jumpdown_n"]


def by_key(rows) -> dict:
    return {(row.comp_code, row.quote_dt): row for row in rows.collect()}


def assert_same_features(found: dict, wanted: dict) -> None:
    assert found.keys() == wanted.keys() and found
    for key, row in found.items():
        other = wanted[key]
        assert (row.source_file, row.row_id) == (other.source_file, other.row_id)
        for name in ARRAYS:
            assert np.allclose(row[name], other[name], rtol=1e-9, atol=1e-9), (key, name)


def test_feed_with_a_crowded_symbol(spark, small):
    """The same rows when that symbol is scanned in chunks, and when it is alone."""
    feed = tb.read_table(spark, small, "feed_quotes")
    whole = by_key(runs.hot_symbol_features(spark, small))
    assert_same_features(by_key(fe.build_features(feed, chunk_rows=40)), whole)
    assert_same_features(by_key(fe.build_features(feed.where("comp_code = 'QVRX'"))), {key: row for key, row in whole.items() if key[0] == "QVRX"})


def test_scaled_edges_stay_in_one_unit(spark, medium):
    plain, scaled = by_key(runs.build_features(spark, medium)), by_key(runs.scaled_high_low_features(spark, medium))
    split = {key[0] for key, row in plain.items() if row.scale != 1}
    assert split
    assert_same_features({key: row for key, row in scaled.items() if key[0] not in split}, {key: row for key, row in plain.items() if key[0] not in split})
    for row in scaled.values():
        price, near = row.price * row.scale, 1e-9 * row.price * row.scale
        assert max(row.low_n) <= price + near and min(row.high_n) >= price - near and max(row.jumpdown_n) <= near and min(row.jumpup_n) >= -near
    assert_same_features(by_key(fe.build_features(tb.quotes(spark, medium), chunk_rows=999, scaled_edges=True)), scaled)


def test_runs_beside_the_market(spark, medium):
    report = runs.runs_vs_market(spark, medium).collect()
    capital = {row.run_id: row.final_capital for row in runs.run_summary(spark, medium).collect()}
    prices = {(row.comp_code, row.tick_dt): row.adj_price for row in sn.market_snapshots(runs.build_features(spark, medium)).collect()}
    ticks, symbols = collections.defaultdict(set), collections.defaultdict(set)
    for row in tb.strategy_signals(spark, medium).collect():
        ticks[row.run_id].add(row.tick_dt)
        symbols[row.run_id].add(row.comp_code)
    for run, own in ticks.items():
        months, before = collections.defaultdict(lambda: 1.0), None
        for now in sorted(own):
            moves = [prices[code, now] / prices[code, before] - 1 for code in symbols[run] if (code, now) in prices and (code, before) in prices]
            months[f"{now:%Y-%m}"] *= 1 + (sum(moves) / len(moves) if moves else 0)
            before = now
        rows = {row.month: row for row in report if row.run_id == run}
        assert {month: row.market_return for month, row in rows.items()} == pytest.approx({month: value - 1 for month, value in months.items()})
        assert math.isclose(math.prod(1 + row.run_return for row in rows.values()), capital[run] / 1000, rel_tol=1e-9)
        assert sum(row.n_ticks for row in rows.values()) == len(own) and all(0 <= row.max_drawdown < 1 for row in rows.values())


def test_quality_report_counts_every_row(spark, small):
    counts = collections.Counter()
    shares = collections.Counter()
    for row in runs.layer_quality_report(spark, small).collect():
        counts[row.layer, row.fate] += row.n_rows
        counts[row.layer] += row.n_rows
        shares[row.layer, row.capture_date] += row.share
    quotes = tb.quotes(spark, small)
    assert counts["raw"] == tb.raw_quotes(spark, small).count() and counts["clean"] == quotes.count()
    assert counts["clean", "feature"] == runs.build_features(spark, small).count()
    assert counts["clean", "repeat"] == quotes.count() - quotes.select("source_file", "row_id").distinct().count()
    assert all(math.isclose(share, 1) for share in shares.values())
    rejected = runs.quarantine_quotes(spark, small).groupBy("error_message").count().collect()
    assert {row.error_message: row["count"] for row in rejected} == {key[1]: n for key, n in counts.items() if key[0] == "raw" and key[1] != "passed" and len(key) == 2}


def test_decisions_at_the_newest_hour(spark, small):
    rows = runs.decisions_from_pages(spark, small).collect()
    assert rows and len({row.tick_dt for row in rows}) == 1
    best = min(rows, key=lambda row: (-row.buy_action, row.comp_code))
    for row in rows:
        assert all(-1 <= row[name] <= 1 for name in ("buy_action", "buy_price", "sell_price"))
        assert row.n_shares * row.buy_limit * 1.001 <= 1000 and (row.n_shares == 0 or row == best)
    assert best.n_shares == max(0, min(math.floor(1000 / best.buy_limit * best.buy_action * 0.999), math.floor(1000 / best.buy_limit * 0.999)))
