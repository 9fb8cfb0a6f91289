"""The backtest ledger, trades and open orders against a plain simulation of made-up runs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from quoteflow.operators import backtest as bt
from quoteflow.plans import runs

SIGNALS = "run_id string, tick_dt timestamp_ntz, comp_code string, buy_action double, buy_price double, sell_price double"
SNAPSHOTS = "tick_dt timestamp_ntz, comp_code string, price double"


def simulate(ticks: list[tuple[dt.datetime, dict]], price_at: dict) -> tuple[list, list, list]:
    """Ledger rows, holdings with buy and sale, and last open orders of one run.

    ``ticks`` hold each symbol's buy action, buy limit and sell limit; symbols without a price aren't there.
    """
    cash, held, waiting, trades, ledger, bought, sold = 1000.0, {}, {}, [], [], 0, 0
    for number, (now, rows) in enumerate(ticks, 1):
        present = {code: row for code, row in rows.items() if price_at.get((now, code)) is not None}
        placed = {}
        for code, (_, _, sell_limit) in present.items():
            price = price_at[now, code]
            if code in waiting and now.hour in range(9, 16):
                side, limit, n = waiting[code]
                if side == "buy" and price < limit:
                    cash -= n * limit * 1.001
                    held[code] = {"n": n, "mark": limit, "age": 1, "buy": (number, now, limit)}
                    bought += 1
                if side == "sell" and price > limit:
                    own = held.pop(code)
                    cash += n * limit * 0.999
                    trades.append((code, n, *own["buy"], number, now, limit, n * (limit * 0.999 - own["buy"][2] * 1.001)))
                    sold += 1
            if code in held and held[code]["age"] > 1:
                held[code]["mark"] = price
                if sell_limit is not None:
                    placed[code] = ("sell", sell_limit, held[code]["n"])
        capital = cash + sum(own["n"] * own["mark"] for own in held.values())
        free = sorted((-row[0], code) for code, row in present.items() if code not in held and row[0] is not None)
        if cash > 200 and free:
            action, code = -free[0][0], free[0][1]
            limit = present[code][1]
            n = min(math.floor(capital / limit * action * 0.999), math.floor(cash / limit * 0.999)) if limit else 0
            if n > 0:
                placed[code] = ("buy", limit, n)
        for own in held.values():
            own["age"] += 1
        waiting = placed
        ledger.append((number, now, cash, capital, len(placed), len(held), bought, sold))
    trades += [(code, own["n"], *own["buy"], None, None, None, None) for code, own in held.items()]
    last = ticks[-1][0]
    return ledger, trades, [(last, code, side, price_at[last, code], limit, n, cash, capital) for code, (side, limit, n) in waiting.items()]


@pytest.fixture(scope="module")
def made_up():
    """Prices jump about; actions tie, limits are sometimes too far off, actions and prices missing."""
    rng, signals, snapshots, price_at = random.Random(5), [], [], {}
    hours = [dt.datetime(2023, 3, day, hour) for day in range(1, 25) for hour in range(9, 17)]
    for code in "ABCDEF":
        price = rng.uniform(5, 90)
        for now in hours:
            price = round(price * rng.uniform(0.97, 1.03), 2)
            if rng.random() < 0.93:
                price_at[now, code] = price
                snapshots.append((now, code, price))
    for run in ("m-0", "m-1", "m-2", "n-0"):
        for now in hours[: 190 if run == "m-2" else 100]:
            for code in rng.sample("ABCDEF", 5):
                signals.append((run, now, code, rng.choice([None, 0.5, 0.9, 0.9, -0.2]), rng.choice([-0.3, 0.0, -5.0]), rng.choice([0.2, 0.0, 7.0])))
    return signals + signals[:3], snapshots, price_at


def close(found, wanted) -> bool:
    return len(found) == len(wanted) and all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if isinstance(b, float) and a is not None else a == b
                                             for a, b in zip(found, wanted, strict=True))


def test_runs_equal_a_plain_simulation(spark, made_up):
    signals, snapshots, price_at = made_up
    ledger = bt.backtest_ledger(spark.createDataFrame(signals, SIGNALS), spark.createDataFrame(snapshots, SNAPSHOTS)).cache()
    limits = {(r.run_id, r.tick_dt, r.comp_code): (r.buy_limit, r.sell_limit)
              for r in bt.limit_prices(spark.createDataFrame(signals, SIGNALS), spark.createDataFrame(snapshots, SNAPSHOTS)).collect()}
    by_run = {name: {} for name in ("ledger", "trades", "orders")}
    for name, rows in (("ledger", ledger.select(bt.LEDGER_COLUMNS)), ("trades", bt.trade_history(ledger)), ("orders", bt.next_orders(ledger))):
        for row in rows.collect():
            by_run[name].setdefault(row[0], []).append(tuple(row)[1:])
    n_trades = 0
    for run in sorted({row[0] for row in signals}):
        ticks = {}
        for _, now, code, action, *_ in (row for row in signals if row[0] == run):
            ticks.setdefault(now, {})[code] = (action, *limits.get((run, now, code), (None, None)))
        wanted = simulate(sorted(ticks.items()), price_at)
        for name, rows, key in (("ledger", wanted[0], lambda r: r[0]), ("trades", wanted[1], lambda r: r[2]), ("orders", wanted[2], lambda r: r[1])):
            found = sorted(by_run[name].get(run, []), key=key)
            assert len(found) == len(rows)
            assert all(close(a, b) for a, b in zip(found, sorted(rows, key=key), strict=True)), (run, name)
        n_trades += sum(trade[5] is not None for trade in wanted[1])
    assert n_trades > 20


def test_trades_and_orders_agree_with_the_ledger(spark, medium):
    """Counts and cash of every run's last tick follow from its holdings."""
    ledger = runs._ledger(spark, medium).cache()
    last = {row.run_id: row for row in ledger.groupBy("run_id").agg(F.max_by(F.struct("tick", "cash", "n_orders", "n_bought", "n_sold"), "tick").alias("s")).select("run_id", "s.*").collect()}
    trades, orders = {}, {}
    for row in bt.trade_history(ledger).collect():
        trades.setdefault(row.run_id, []).append(row)
    for row in bt.next_orders(ledger).collect():
        orders.setdefault(row.run_id, []).append(row)
    assert trades and orders
    for run, end in last.items():
        own = trades.get(run, [])
        assert (len(own), sum(t.sell_tick is not None for t in own)) == (end.n_bought, end.n_sold)
        cash = 1000 + sum(t.profit if t.profit is not None else -t.n_shares * t.buy_price * 1.001 for t in own)
        assert math.isclose(cash, end.cash, rel_tol=1e-9)
        placed = orders.get(run, [])
        buys = [o for o in placed if o.side == "buy"]
        assert len(placed) == end.n_orders and len(buys) <= 1 and all(o.n_shares * o.limit_price * 1.001 <= o.cash for o in buys)
