"""Backtest of strategy signals: limit orders, fills, positions, cash and scores.

Many runs are simulated at once.  Everything that does not depend on the
portfolio (limit prices, one-share fills, renames) is plain DataFrame
work.  The ledger itself couples a run's symbols through its cash, so it is
a keyed scan by ``run_id``: one shuffle clusters a run's signal rows, they
are sorted by tick, and ``mapInArrow`` walks them with the run's small
state (cash, holdings, open orders).  Runs are independent, so the work
spreads over as many tasks as there are runs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.functions.clock import round_cents

START_CASH = 1000.0
FEE = 0.001
MIN_CASH_TO_BUY = 200.0
# A limit moves at most this fraction away from the price.
MAX_LIMIT_MOVE = 0.1
WEEK_TICKS = 40


def limit_price(price, signal):
    """price * (1 + signal/50) in cents; null when |signal/50| >= 0.1 or null."""
    move = signal / 50
    return F.when(signal.isNotNull() & (F.abs(move) < MAX_LIMIT_MOVE),
                  round_cents(price * (1 + move)))


def dedupe_signals(signals: DataFrame) -> DataFrame:
    """One row per (run_id, tick_dt, comp_code); copies are identical."""
    return signals.dropDuplicates(["run_id", "tick_dt", "comp_code"])


def priced_signals(signals: DataFrame, snapshots: DataFrame, keep_unpriced: bool = False):
    """Signals with their symbol's raw snapshot price and limit prices."""
    snap = snapshots.select("tick_dt", "comp_code", "price")
    how = "left" if keep_unpriced else "inner"
    joined = signals.join(snap, ["tick_dt", "comp_code"], how)
    return joined.withColumns({
        "buy_limit": limit_price(F.col("price"), F.col("buy_price")),
        "sell_limit": limit_price(F.col("price"), F.col("sell_price")),
    })


def limit_prices(signals: DataFrame, snapshots: DataFrame) -> DataFrame:
    return priced_signals(dedupe_signals(signals), snapshots).select(
        "run_id", "tick_dt", "comp_code", "price", "buy_limit", "sell_limit")


def run_ticks(signals: DataFrame) -> DataFrame:
    """Each run's distinct ticks, numbered from 1, with the next tick."""
    ticks = signals.select("run_id", "tick_dt").distinct()
    w = Window.partitionBy("run_id").orderBy("tick_dt")
    return ticks.withColumns({"tick": F.row_number().over(w).cast("long"),
                              "next_tick_dt": F.lead("tick_dt").over(w)})


def match_fills(signals: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One-share orders of every signal row that fill on the run's next tick.

    The symbol needs a snapshot at that tick, not a signal.  A buy fills when
    its limit is above the snapshot's price, a sell when below, and only in
    hours 9-15.  Cash flow includes the fee.
    """
    limits = limit_prices(signals, snapshots)
    ticks = run_ticks(dedupe_signals(signals)).select("run_id", "tick_dt", "next_tick_dt")
    orders = limits.join(ticks, ["run_id", "tick_dt"]).select(
        "run_id", "tick_dt", "comp_code", "next_tick_dt",
        F.explode(F.array(
            F.struct(F.lit("buy").alias("side"), F.col("buy_limit").alias("limit_price")),
            F.struct(F.lit("sell").alias("side"), F.col("sell_limit").alias("limit_price")),
        )).alias("o")).select("*", "o.*").drop("o").filter(F.col("limit_price").isNotNull())
    nxt = snapshots.select(F.col("tick_dt").alias("next_tick_dt"), "comp_code",
                           F.col("price").alias("next_price"))
    filled = orders.join(nxt, ["next_tick_dt", "comp_code"]).filter(
        F.hour("next_tick_dt").between(9, 15)
        & (((F.col("side") == "buy") & (F.col("limit_price") > F.col("next_price")))
           | ((F.col("side") == "sell") & (F.col("limit_price") < F.col("next_price")))))
    flow = F.when(F.col("side") == "buy", -F.col("limit_price") * (1 + FEE)).otherwise(
        F.col("limit_price") * (1 - FEE))
    return filled.select("run_id", "tick_dt", "comp_code", "side", "limit_price",
                         F.col("next_tick_dt").alias("fill_tick_dt"), flow.alias("cash_flow"))


def apply_renames(signals: DataFrame, renames: DataFrame) -> DataFrame:
    """Signals of a renamed symbol move to the new symbol from the effective time."""
    r = renames.select(F.col("old_comp_code").alias("_old"), F.col("comp_code").alias("_new"),
                       F.col("effective_dt").alias("_eff"))
    joined = signals.join(r, (signals["comp_code"] == r["_old"])
                          & (signals["tick_dt"] >= r["_eff"]), "left")
    return joined.select(
        "run_id", "tick_dt", F.coalesce("_new", "comp_code").alias("comp_code"),
        F.when(F.col("_new").isNotNull(), F.col("comp_code")).alias("renamed_from"),
        "buy_action", "buy_price", "sell_price")


# An order as placed at a tick: ``price`` is the symbol's price there.
ORDER = T.StructType([
    T.StructField("comp_code", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("limit_price", T.DoubleType()),
    T.StructField("n_shares", T.LongType()),
    T.StructField("price", T.DoubleType()),
])

LEDGER = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("tick", T.LongType()),
    T.StructField("tick_dt", T.TimestampNTZType()),
    T.StructField("cash", T.DoubleType()),
    T.StructField("capital", T.DoubleType()),
    T.StructField("n_orders", T.IntegerType()),
    T.StructField("n_positions", T.IntegerType()),
    T.StructField("n_bought", T.LongType()),
    T.StructField("n_sold", T.LongType()),
    T.StructField("holdings_value", T.DoubleType()),
    T.StructField("best_code", T.StringType()),
    T.StructField("best_action", T.DoubleType()),
    T.StructField("cash_before_order", T.DoubleType()),
    T.StructField("order_limit", T.DoubleType()),
    T.StructField("order_n", T.LongType()),
    T.StructField("ages_before", T.MapType(T.StringType(), T.IntegerType())),
    T.StructField("fills", T.ArrayType(ORDER)),
    T.StructField("orders", T.ArrayType(ORDER)),
])

LEDGER_INPUT = ["run_id", "tick_dt", "comp_code", "buy_action", "price", "buy_limit",
                "sell_limit"]


def _ledger_partition(batches, start_cash: float, fee: float, min_cash: float) -> Iterator:
    """Walk one partition sorted by (run_id, tick_dt, comp_code)."""
    import pyarrow as pa

    order_type = pa.struct([("comp_code", pa.string()), ("side", pa.string()), ("limit_price", pa.float64()),
                            ("n_shares", pa.int64()), ("price", pa.float64())])
    schema = pa.schema([
        pa.field("run_id", pa.string()), pa.field("tick", pa.int64()),
        pa.field("tick_dt", pa.timestamp("us")), pa.field("cash", pa.float64()),
        pa.field("capital", pa.float64()), pa.field("n_orders", pa.int32()),
        pa.field("n_positions", pa.int32()), pa.field("n_bought", pa.int64()),
        pa.field("n_sold", pa.int64()), pa.field("holdings_value", pa.float64()),
        pa.field("best_code", pa.string()), pa.field("best_action", pa.float64()),
        pa.field("cash_before_order", pa.float64()),
        pa.field("order_limit", pa.float64()), pa.field("order_n", pa.int64()),
        pa.field("ages_before", pa.map_(pa.string(), pa.int32())),
        pa.field("fills", pa.list_(order_type)), pa.field("orders", pa.list_(order_type)),
    ])
    out: list[tuple] = []
    run = None
    st: dict = {}

    def new_run():
        return {"cash": start_cash, "hold": {}, "orders": {}, "tick": 0,
                "bought": 0, "sold": 0}

    def close_tick(run_id, tick_dt, rows):
        s = st
        s["tick"] += 1
        hold = s["hold"]
        ages_before = sorted((c, h[2]) for c, h in hold.items())
        trading = 9 <= tick_dt.hour <= 15
        prev_orders = s["orders"]
        orders = {}
        fills = []
        candidates = []
        for code, action, price, buy_limit, sell_limit in rows:
            if price is None:
                continue
            order = prev_orders.get(code)
            if trading and order is not None:
                side, limit, n, _ = order
                if side == "buy" and limit > price:
                    s["cash"] -= n * limit * (1 + fee)
                    hold[code] = [n, limit, 1]
                    s["bought"] += 1
                    fills.append((code, *order))
                elif side == "sell" and limit < price and code in hold:
                    s["cash"] += n * limit * (1 - fee)
                    del hold[code]
                    s["sold"] += 1
                    fills.append((code, *order))
            if code in hold:
                h = hold[code]
                if h[2] > 1:
                    h[1] = price
                    if sell_limit is not None:
                        orders[code] = ("sell", sell_limit, h[0], price)
            elif action is not None:
                candidates.append((action, code, buy_limit, price))
        capital = s["cash"] + sum(h[0] * h[1] for h in hold.values())
        best = None
        for cand in candidates:
            if best is None or cand[0] > best[0] or (cand[0] == best[0] and cand[1] < best[1]):
                best = cand
        order_limit = order_n = None
        cash_before = s["cash"]
        if best is not None and s["cash"] > min_cash and best[2] is not None:
            action, code, limit, price = best
            n = min(math.floor(capital / limit * action * (1 - fee)),
                    math.floor(s["cash"] / limit * (1 - fee)))
            if n > 0:
                orders[code] = ("buy", limit, n, price)
                order_limit, order_n = limit, n
        for h in hold.values():
            h[2] += 1
        s["orders"] = orders
        out.append((run_id, s["tick"], tick_dt, s["cash"], capital, len(orders), len(hold),
                    s["bought"], s["sold"], capital - s["cash"],
                    best[1] if best else None, best[0] if best else None, cash_before,
                    order_limit, order_n, ages_before, fills,
                    [(code, *order) for code, order in sorted(orders.items())]))

    def to_batch(rows):
        cols = list(zip(*rows))
        return pa.RecordBatch.from_arrays(
            [pa.array(list(c), type=f.type) for c, f in zip(cols, schema)], schema=schema)

    tick_dt = None
    tick_rows: list = []
    last_code = None
    for batch in batches:
        cols = [batch.column(c).to_pylist() for c in LEDGER_INPUT]
        for run_id, tdt, code, action, price, bl, sl in zip(*cols):
            if run_id != run:
                if tick_rows or tick_dt is not None:
                    close_tick(run, tick_dt, tick_rows)
                run, st, tick_dt, tick_rows, last_code = run_id, new_run(), tdt, [], None
                st.update(new_run())
            elif tdt != tick_dt:
                close_tick(run, tick_dt, tick_rows)
                tick_dt, tick_rows, last_code = tdt, [], None
            if code == last_code:
                continue
            last_code = code
            tick_rows.append((code, action, price, bl, sl))
        if len(out) >= 4096:
            yield to_batch(out)
            out.clear()
    if run is not None:
        close_tick(run, tick_dt, tick_rows)
    if out:
        yield to_batch(out)


def backtest_ledger(signals: DataFrame, snapshots: DataFrame,
                    start_cash: float = START_CASH, fee: float = FEE,
                    min_cash: float = MIN_CASH_TO_BUY) -> DataFrame:
    """Ledger per (run_id, tick) after orders, fills, marks and ages.

    Each tick, for each symbol present: the previous tick's order fills at
    its limit in hours 9-15 (a buy when limit > price, a sell when
    limit < price); a holding older than one tick is marked to the price
    and offered at its sell limit.  Then, with cash above ``min_cash``, the
    best unheld symbol by ``buy_action`` (ties to the lowest symbol) gets a
    buy sized from conviction, capital, cash and fee.  Extra columns give
    the best buy, the order placed and the holding ages before the fills.
    """
    rows = priced_signals(dedupe_signals(signals), snapshots, keep_unpriced=True)
    from quoteflow.operators.features import scan_partitions
    clustered = (rows.select(*LEDGER_INPUT)
                 .repartition(scan_partitions(rows.sparkSession), "run_id")
                 .sortWithinPartitions("run_id", "tick_dt", "comp_code"))
    return clustered.mapInArrow(
        lambda it: _ledger_partition(it, start_cash, fee, min_cash), LEDGER)


LEDGER_COLUMNS = ["run_id", "tick", "tick_dt", "cash", "capital", "n_orders", "n_positions",
                  "n_bought", "n_sold"]


def best_buy(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("best_code").isNotNull()).select(
        "run_id", "tick_dt", F.col("best_code").alias("comp_code"),
        F.col("best_action").alias("buy_action"))


def size_orders(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("order_n").isNotNull()).select(
        "run_id", "tick_dt", F.col("best_code").alias("comp_code"),
        F.col("order_limit").alias("limit_price"), F.col("order_n").alias("n_shares"))


def trade_history(ledger: DataFrame, fee: float = FEE) -> DataFrame:
    """Every holding of each run: its buy, its sale and the profit after fees.

    A symbol is held once at a time, so the sale of a buy is the run's next fill of that
    symbol.  Holdings still open have no sale and no profit.
    """
    fills = ledger.select("run_id", "tick", "tick_dt", F.explode("fills").alias("f")).select("run_id", "tick", "tick_dt", "f.*")
    w = Window.partitionBy("run_id", "comp_code").orderBy("tick")
    sale = F.lead(F.struct("tick", "tick_dt", "limit_price")).over(w)
    held = fills.withColumn("sale", sale).where("side = 'buy'")
    profit = F.col("n_shares") * (F.col("sale.limit_price") * (1 - fee) - F.col("limit_price") * (1 + fee))
    return held.select("run_id", "comp_code", "n_shares", F.col("tick").alias("buy_tick"), F.col("tick_dt").alias("buy_tick_dt"),
                       F.col("limit_price").alias("buy_price"), F.col("sale.tick").alias("sell_tick"),
                       F.col("sale.tick_dt").alias("sell_tick_dt"), F.col("sale.limit_price").alias("sell_price"), profit.alias("profit"))


def next_orders(ledger: DataFrame) -> DataFrame:
    """The orders that each run leaves open for the tick after its last one."""
    last = ledger.groupBy("run_id").agg(F.max_by(F.struct("tick_dt", "cash", "capital", "orders"), "tick").alias("s"))
    return last.select("run_id", "s.tick_dt", "s.cash", "s.capital", F.explode("s.orders").alias("o")).select(
        "run_id", "tick_dt", "o.comp_code", "o.side", "o.price", "o.limit_price", "o.n_shares", "cash", "capital")


def holding_ages(ledger: DataFrame) -> DataFrame:
    """(run_id, tick_dt, comp_code, age) of every holding before the tick's fills."""
    return ledger.select("run_id", "tick_dt", F.explode("ages_before").alias("comp_code", "age"))


def attach_holding_age(rows: DataFrame, ledger: DataFrame, inputs: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Inputs of (run_id, tick_dt, comp_code, quote_dt) with the holding age (0 when not held) appended.

    ``inputs`` adds the model inputs to rows.  Ages are joined before that, while rows are short.
    """
    joined = inputs(rows.join(holding_ages(ledger), ["run_id", "tick_dt", "comp_code"], "left"))
    return joined.select("run_id", "tick_dt", "comp_code",
                         F.concat("inputs", F.array(F.coalesce(F.col("age"), F.lit(0))
                                                    .cast("double"))).alias("inputs"))


def portfolio_value(ledger: DataFrame) -> DataFrame:
    return ledger.select("run_id", "tick", "cash", "holdings_value", "capital")


def _week_terms(ledger: DataFrame, week: int) -> DataFrame:
    """Ledger rows with ``ret40`` at ticks 41, 81, ... and ``worst``, the
    running minimum of those returns (null elsewhere); one window pass."""
    w = Window.partitionBy("run_id").orderBy("tick")
    at_week = (F.col("tick") > week) & ((F.col("tick") - 1) % week == 0)
    rows = ledger.withColumn("ret40", F.when(
        at_week, F.col("capital") / F.lag("capital", week).over(w) - 1))
    running = F.min("ret40").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("worst", F.when(at_week, running))


def worst_week(ledger: DataFrame, week: int = WEEK_TICKS) -> DataFrame:
    """Running minimum of the capital returns over non-overlapping 40-tick spans."""
    return (_week_terms(ledger, week).filter(F.col("ret40").isNotNull())
            .select("run_id", "tick", "ret40", "worst"))


def scored_ledger(ledger: DataFrame, start_cash: float = START_CASH,
                  week: int = WEEK_TICKS) -> DataFrame:
    """Ledger rows with their running score, in one pass of windows that share
    one ordering by (run_id, tick): the ledger is computed once and shuffled
    once."""
    w = Window.partitionBy("run_id").orderBy("tick")
    rows = _week_terms(ledger, week)
    prev = F.coalesce(F.lag("capital").over(w), F.lit(start_cash))
    term = (F.col("capital") / prev - 1
            + F.least(F.lit(1), F.col("n_positions")) / 10000
            + F.col("n_sold") / F.col("tick") / 2000
            + F.coalesce(F.col("worst") / week, F.lit(0.0)))
    return rows.withColumn("score", F.sum(term).over(
        w.rowsBetween(Window.unboundedPreceding, 0))).drop("ret40", "worst")


def strategy_score(ledger: DataFrame, start_cash: float = START_CASH,
                   week: int = WEEK_TICKS) -> DataFrame:
    """Running score: tick return plus holding, activity and worst-week terms."""
    return scored_ledger(ledger, start_cash, week).select("run_id", "tick", "score")


def run_summary(ledger: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """Last tick of every run: capital, cash, counts and score.  Without
    ``scores`` the score is computed along with the ledger rows."""
    joined = (scored_ledger(ledger) if scores is None
              else ledger.join(scores, ["run_id", "tick"]))
    last = joined.groupBy("run_id").agg(F.max_by(
        F.struct("tick", "cash", "capital", "n_bought", "n_sold", "score"), "tick").alias("s"))
    return last.select("run_id", F.col("s.tick").alias("n_ticks"),
                       F.col("s.cash").alias("final_cash"),
                       F.col("s.capital").alias("final_capital"),
                       F.col("s.n_bought").alias("n_bought"), F.col("s.n_sold").alias("n_sold"),
                       F.col("s.score").alias("score"))


def market_returns(signals: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Mean return of each run's symbols at each of its ticks since the one before; 0 without any.

    Symbols count where they have a price at both ticks, with a signal or not.
    """
    ticks = run_ticks(signals).select("run_id", "tick_dt", "tick")
    prices = signals.select("run_id", "comp_code").distinct().join(snapshots.select("comp_code", "tick_dt", "adj_price"), "comp_code")
    w = Window.partitionBy("run_id", "comp_code").orderBy("tick")
    before = F.lag(F.struct("tick", "adj_price")).over(w)
    moves = prices.join(ticks, ["run_id", "tick_dt"]).withColumn("_before", before).where("_before.tick = tick - 1")
    means = moves.groupBy("run_id", "tick").agg(F.avg(F.col("adj_price") / F.col("_before.adj_price") - 1).alias("market_return"))
    return ticks.join(means, ["run_id", "tick"], "left").withColumn("market_return", F.coalesce("market_return", F.lit(0.0)))


def runs_vs_market(ledger: DataFrame, signals: DataFrame, snapshots: DataFrame, start_cash: float = START_CASH) -> DataFrame:
    """Each run's months: its return and deepest fall beside an even holding of its symbols."""
    so_far = Window.partitionBy("run_id").orderBy("tick").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.greatest(F.lit(start_cash), F.max("capital").over(so_far))
    rows = (ledger.select("run_id", "tick", "tick_dt", "capital").withColumn("fall", 1 - F.col("capital") / peak)
            .join(market_returns(signals, snapshots).drop("tick_dt"), ["run_id", "tick"]))
    months = rows.groupBy("run_id", F.date_format("tick_dt", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("n_ticks"), F.max_by("capital", "tick").alias("_end"),
        (F.product(1 + F.col("market_return")) - 1).alias("market_return"), F.max("fall").alias("max_drawdown"))
    start = F.coalesce(F.lag("_end").over(Window.partitionBy("run_id").orderBy("month")), F.lit(start_cash))
    return months.withColumn("run_return", F.col("_end") / start - 1).select(
        "run_id", "month", "n_ticks", "run_return", "market_return", "max_drawdown")


def model_of_run(run_id):
    """A run's model: the run id's text before its last '-'."""
    return F.regexp_extract(run_id, r"^(.*)-[^-]*$", 1)


def robust_score(summary: DataFrame) -> DataFrame:
    """Mean run score plus a third of the worst run score, per model."""
    per = summary.withColumn("model_id", model_of_run(F.col("run_id")))
    agg = per.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_runs"),
                                      F.avg("score").alias("mean_score"),
                                      F.min("score").alias("min_score"))
    return agg.withColumn("robust", F.col("mean_score") + F.col("min_score") / 3)


def promotion_decisions(robust: DataFrame, incumbent: str | None = None) -> DataFrame:
    """For each other model, promote only on a strictly higher robust score."""
    if incumbent is None:
        inc = robust.agg(F.min_by(F.struct("model_id", "robust"), "model_id").alias("i")).select(
            F.col("i.model_id").alias("_inc"), F.col("i.robust").alias("incumbent_robust"))
    else:
        inc = robust.filter(F.col("model_id") == incumbent).select(
            F.col("model_id").alias("_inc"), F.col("robust").alias("incumbent_robust"))
    joined = robust.crossJoin(F.broadcast(inc)).filter(F.col("model_id") != F.col("_inc"))
    return joined.select("model_id", "robust", "incumbent_robust",
                         F.coalesce(F.col("robust") > F.col("incumbent_robust"), F.lit(False))
                         .alias("promote"))


def suite_decisions(robust_by_suite: DataFrame, incumbent: str) -> DataFrame:
    """Promotion that must win on every suite: (suite, model_id, robust) rows."""
    inc = robust_by_suite.filter(F.col("model_id") == incumbent).select(
        "suite", F.col("robust").alias("incumbent_robust"))
    joined = robust_by_suite.filter(F.col("model_id") != incumbent).join(inc, "suite")
    return joined.groupBy("model_id").agg(
        F.bool_and(F.col("robust") > F.col("incumbent_robust")).alias("promote"),
        F.count(F.lit(1)).alias("n_suites"))


def best_candidate(robust: DataFrame) -> DataFrame:
    """Highest robust score; the lowest model_id wins ties (one row per model in)."""
    return (robust.orderBy(F.desc_nulls_last("robust"), F.asc("model_id"))
            .select("model_id", "robust").limit(1))
