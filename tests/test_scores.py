"""Worst week, running score and run summary against a row-by-row computation."""

from __future__ import annotations

import math

import pytest

from quoteflow.operators import backtest as bt
from quoteflow.plans import runs


def _expected(rows, start=1000.0, week=40):
    """Per tick: (ret40, worst, score) by walking one run's ledger in tick order."""
    caps = {r.tick: r.capital for r in rows}
    out, score, worst = {}, 0.0, None
    for r in rows:
        t = r.tick
        prev = caps[t - 1] if t > 1 else start
        term = r.capital / prev - 1 + min(1, r.n_positions) / 10000 + r.n_sold / t / 2000
        ret40 = None
        if t > week and (t - 1) % week == 0:
            ret40 = r.capital / caps[t - week] - 1
            worst = ret40 if worst is None else min(worst, ret40)
            term += worst / week
        score += term
        out[t] = (ret40, worst if ret40 is not None else None, score)
    return out


@pytest.fixture(scope="module")
def ledger(spark, medium):
    return runs._ledger(spark, medium).cache()


def test_scores_match_row_by_row(ledger):
    rows = {}
    for r in ledger.orderBy("run_id", "tick").collect():
        rows.setdefault(r.run_id, []).append(r)
    assert rows
    want = {run: _expected(rs) for run, rs in rows.items()}
    for r in bt.strategy_score(ledger).collect():
        assert math.isclose(r.score, want[r.run_id][r.tick][2], rel_tol=1e-9, abs_tol=1e-12)
    weeks = bt.worst_week(ledger).collect()
    assert len(weeks) == sum(1 for w in want.values() for v in w.values() if v[0] is not None)
    for r in weeks:
        ret40, worst, _ = want[r.run_id][r.tick]
        assert math.isclose(r.ret40, ret40, rel_tol=1e-12)
        assert math.isclose(r.worst, worst, rel_tol=1e-12)
    for s in bt.run_summary(ledger).collect():
        last = rows[s.run_id][-1]
        assert (s.n_ticks, s.final_cash, s.n_sold) == (last.tick, last.cash, last.n_sold)
        assert math.isclose(s.score, want[s.run_id][last.tick][2], rel_tol=1e-9)
