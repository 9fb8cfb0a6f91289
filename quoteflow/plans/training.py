"""Model workflows: train, hold out, score, backtest and promote.

Each workflow takes DataFrames (and a folder for saved models) and returns
DataFrames; all heavy work runs on the cluster.  Models are saved and
reloaded before scoring, so a scoring job always uses what was stored.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators import backtest as bt
from quoteflow.operators import features as fe
from quoteflow.operators import labels as lb
from quoteflow.operators import models as md
from quoteflow.operators import policies
from quoteflow.operators import returns as rt
from quoteflow.operators import signal_model as sm
from quoteflow.operators import snapshots as sn

# Symbols of a backtest run are split into this many groups, one run each.
RUN_GROUPS = 4


def _next_returns(features: DataFrame):
    """(labels and returns of each row's next one, edges) over the active history, stored without inputs."""
    active = rt.active_history(features)
    returns = rt.price_returns(active)
    edges = rt.fit_return_bins(returns)
    encoded = rt.encode_bins(returns, edges).join(returns, ["comp_code", "quote_dt"])
    return md.price_change_dataset(active, encoded).checkpoint(), edges


def price_change_data(features: DataFrame, inputs: md.Inputs | None = None):
    """(dataset with returns of the next row, edges) over the active history."""
    rows, edges = _next_returns(features)
    return _stored(features, inputs)(rows), edges


def train_price_change(features: DataFrame, model_dir: str, previous_dir: str | None = None, inputs: md.Inputs | None = None) -> DataFrame:
    """Weekly job: bins, labelled data, time holdout, fit, save, reload, score.

    Returns per held-out row the probability arrays of the three targets.
    """
    rows, edges = _next_returns(features)
    inputs = _stored(features, inputs)
    edges.write.mode("overwrite").parquet(os.path.join(model_dir, "edges"))
    edges = rows.sparkSession.read.parquet(os.path.join(model_dir, "edges"))
    train, hold = md.symbol_holdout(rows)
    previous = md.load_models(os.path.join(previous_dir, "model")) if previous_dir else None
    models = md.fit_price_change(inputs(train), edges, previous=previous)
    md.save_models(models, os.path.join(model_dir, "model"))
    loaded = md.load_models(os.path.join(model_dir, "model"))
    pred = md.predict_price_change(loaded, inputs(hold))
    return pred.select("comp_code", "quote_dt", "p_price", "p_high", "p_low",
                       "price_ret", "high_ret", "low_ret")


# The workflows below take feature rows and, as ``inputs``, where model inputs come from.  Without
# it they come from the feature rows, which then need their indicators.  With ``scanned_inputs``
# of the quotes, prices and split scales are enough, and no indicators are stored or shuffled.


def _stored(features: DataFrame, inputs: md.Inputs | None) -> md.Inputs:
    return inputs or functools.partial(fe.joined_inputs, features)


def _snapshot_keys(features: DataFrame) -> DataFrame:
    return sn.market_snapshots(features).select("tick", "tick_dt", "comp_code", "quote_dt")


def _unheld(rows: DataFrame, inputs: md.Inputs) -> DataFrame:
    """The rows with all 60 inputs, as of symbols that aren't held."""
    return inputs(rows).withColumn("inputs", F.concat("inputs", F.array(F.lit(0.0))))


def snapshot_vectors(features: DataFrame, inputs: md.Inputs | None = None) -> DataFrame:
    """(tick, tick_dt, comp_code, inputs) of every snapshot row (59 inputs)."""
    return _stored(features, inputs)(_snapshot_keys(features)).drop("quote_dt")


def signal_labels(features: DataFrame) -> DataFrame:
    """Look-ahead labels with the time of the feature row that has their inputs."""
    snapshots = sn.market_snapshots(features)
    return lb.lookahead_labels(snapshots).join(snapshots.select("tick", "comp_code", "quote_dt"), ["tick", "comp_code"])


def signal_data(features: DataFrame, inputs: md.Inputs | None = None) -> DataFrame:
    return md.signal_dataset(signal_labels(features), _stored(features, inputs))


def train_signal_model(features: DataFrame, model_dir: str, since_tick: int | None = None, inputs: md.Inputs | None = None):
    """Fit on all but the last tenth of ticks (with a 9-tick gap); save as dev.

    Returns (models reloaded from storage, held-out rows)."""
    spark, inputs = features.sparkSession, _stored(features, inputs)
    train, hold = md.time_holdout(signal_labels(features), "tick")
    if since_tick is not None:
        train = train.filter(F.col("tick") >= since_tick)
    sm.save_signal_model(spark, sm.fit_signal_model(md.signal_dataset(train, inputs)), model_dir)
    return sm.load_signal_model(spark, model_dir), md.signal_dataset(hold, inputs)


def model_runs(scored: DataFrame, model_id: str, groups: int = RUN_GROUPS) -> DataFrame:
    """Signal rows of one model as backtest runs: one run per symbol group."""
    group = F.pmod(F.xxhash64("comp_code"), F.lit(groups))
    return scored.select(F.concat(F.lit(f"{model_id}-g"), group.cast("string")).alias("run_id"),
                         "tick_dt", "comp_code", *sm.SIGNALS)


def backtest_models(signal_sets: dict[str, DataFrame], snapshots: DataFrame) -> DataFrame:
    """Robust score per model over its runs, all models backtested together."""
    runs = None
    for model_id, scored in signal_sets.items():
        r = model_runs(scored, model_id)
        runs = r if runs is None else runs.unionByName(r)
    ledger = bt.backtest_ledger(runs, snapshots)
    return bt.robust_score(bt.run_summary(ledger))


def train_challenger(features: DataFrame, model_dir: str, inputs: md.Inputs | None = None) -> DataFrame:
    """Fit a challenger on look-ahead labels and backtest it beside the
    incumbent (a model fitted on the older half of the training ticks) on the
    same held-out ticks; returns the promotion decision."""
    spark, inputs, prod = features.sparkSession, _stored(features, inputs), os.path.join(model_dir, "prod")
    challenger, _ = train_signal_model(features, os.path.join(model_dir, "dev"), inputs=inputs)
    train, hold = md.time_holdout(signal_labels(features), "tick")
    mid = hold.agg(F.min("tick")).first()[0] // 2
    sm.save_signal_model(spark, sm.fit_signal_model(md.signal_dataset(train.filter(F.col("tick") < mid), inputs)), prod)
    incumbent = sm.load_signal_model(spark, prod)
    rows = _unheld(_snapshot_keys(features).join(hold.select("tick").distinct(), "tick"), inputs)
    scored = {"challenger": sm.score_signals(challenger, rows).checkpoint(),
              "incumbent": sm.score_signals(incumbent, rows).checkpoint()}
    robust = backtest_models(scored, sn.market_snapshots(features))
    return bt.promotion_decisions(robust, incumbent="incumbent")


def search_strategies(signals: DataFrame, features: DataFrame, model_dir: str,
                      n: int = 10, seed: int = 3, inputs: md.Inputs | None = None) -> DataFrame:
    """Backtest n perturbed candidates of the given signals on the same ticks,
    keep the best (first wins ties) and refit a signal model to its outputs."""
    signals = bt.dedupe_signals(signals)
    terms = md.candidate_terms(signals.sparkSession, n, len(sm.SIGNALS), seed)
    cands = md.perturb_signals(signals, terms, n, sm.SIGNALS)
    runs = cands.select(
        F.concat(F.format_string("cand%02d", F.col("candidate")), F.lit("-"),
                 F.regexp_replace("run_id", "-", "_")).alias("run_id"),
        "tick_dt", "comp_code", *sm.SIGNALS)
    snaps = sn.market_snapshots(features)
    ledger = bt.backtest_ledger(runs, snaps)
    robust = bt.robust_score(bt.run_summary(ledger))
    best = bt.best_candidate(robust)
    winner = best.select(F.regexp_extract("model_id", r"cand(\d+)", 1).cast("long")
                         .alias("candidate"))
    chosen = cands.join(F.broadcast(winner), "candidate")
    targets = _unheld(chosen.join(_snapshot_keys(features), ["tick_dt", "comp_code"]), _stored(features, inputs))
    targets = targets.select("tick", "comp_code", "inputs",
                             *[((F.col(s) + 1) / 2).alias(f"y_{s}") for s in sm.SIGNALS])
    sm.save_signal_model(signals.sparkSession, sm.fit_signal_model(targets), os.path.join(model_dir, "dev"))
    return robust.join(best.select(F.col("model_id"), F.lit(True).alias("is_best")),
                       "model_id", "left").select(
        "model_id", "n_runs", "mean_score", "min_score", "robust",
        F.coalesce("is_best", F.lit(False)).alias("is_best"))


def test_and_promote(signals: DataFrame, features: DataFrame, suites: int = 2, inputs: md.Inputs | None = None) -> DataFrame:
    """Backtest the current model and production (the stored signals) on the
    same ticks, split into ``suites`` consecutive suites; current is promoted
    only when its robust score is strictly higher on every suite.  The current
    model trades each month as trained on earlier data; ticks before there is
    any such data are left out for both."""
    inputs = _stored(features, inputs)
    models, facts, snapshots, _ = monthly_models(features, inputs)
    signals = bt.dedupe_signals(signals).where(F.date_format("tick_dt", "yyyy-MM").isin([month for month, *_ in facts]))
    cells = signals.select("run_id", "tick_dt", "comp_code").join(snapshots, ["tick_dt", "comp_code"])
    scored = sm.score_by_group(models, _unheld(cells, inputs), "month").checkpoint()
    ticks = bt.run_ticks(signals).select("run_id", "tick_dt", "tick")
    n_ticks = ticks.groupBy("run_id").agg(F.max("tick").alias("_n"))
    suite_of = ticks.join(n_ticks, "run_id").select(
        "run_id", "tick_dt",
        F.least(F.floor((F.col("tick") - 1) * suites / F.col("_n")), F.lit(suites - 1))
        .cast("int").alias("suite"))

    def runs_of(df, model_id):
        tagged = df.join(suite_of, ["run_id", "tick_dt"])
        return tagged.select(
            F.concat(F.lit(model_id), F.lit("~s"), F.col("suite").cast("string"), F.lit("-"),
                     F.regexp_replace("run_id", "-", "_")).alias("run_id"),
            "tick_dt", "comp_code", *sm.SIGNALS)

    runs = runs_of(scored, "current").unionByName(runs_of(signals, "production"))
    snaps = sn.market_snapshots(features)
    ledger = bt.backtest_ledger(runs, snaps)
    robust = bt.robust_score(bt.run_summary(ledger))
    by_suite = robust.select(F.split("model_id", "~s")[0].alias("model_id"),
                             F.split("model_id", "~s")[1].alias("suite"), "robust")
    return bt.suite_decisions(by_suite, incumbent="production")


def monthly_models(features: DataFrame, inputs: md.Inputs):
    """(models by month, (month, training rows, mean buy target) of each, snapshot rows, labelled rows).

    A month's model knows earlier data only.  A labelled row is known from the month of the last
    tick its label looks at.  Sums of these rows, month by month, give running totals, and a
    month's model comes from the total of the months before it.
    """
    snapshots = _snapshot_keys(features).withColumn("month", F.date_format("tick_dt", "yyyy-MM"))
    months = F.broadcast(snapshots.select("tick", "month").distinct())
    known = months.select((F.col("tick") - lb.HORIZON).alias("tick"), F.col("month").alias("known"))
    data = signal_labels(features).drop(*sm.SIGNALS).join(months, "tick").join(known, "tick")

    sums, total, models, facts = sm.training_sums(_unheld(data, inputs), F.col("known")), None, {}, []
    for row in months.select("month").distinct().orderBy("month").collect():
        if total is not None:
            models[row.month] = sm.SignalModel.fitted(total)
            facts.append((row.month, total.count, float(total.means[0])))
        if row.month in sums:
            total = sums[row.month] if total is None else total + sums[row.month]
    return models, facts, snapshots, data


def walk_forward(features: DataFrame, inputs: md.Inputs | None = None) -> DataFrame:
    """Trade each calendar month, as a backtest run of its own, with a signal model of earlier data only."""
    inputs = _stored(features, inputs)
    models, facts, snapshots, data = monthly_models(features, inputs)
    trained = features.sparkSession.createDataFrame(facts, "month string, n_train long, mean double")
    scored = sm.score_by_group(models, _unheld(snapshots, inputs), "month").checkpoint()
    ledger = bt.backtest_ledger(scored.withColumnRenamed("month", "run_id"), sn.market_snapshots(features))
    summary = bt.run_summary(ledger).withColumnRenamed("run_id", "month")
    labelled = data.where("month = known").select("comp_code", "quote_dt", "month", "y_buy_action")
    tests = sm.score_by_group(models, _unheld(labelled, inputs), "month").join(F.broadcast(trained), "month")
    errors = tests.groupBy("month").agg(F.avg(F.abs((F.col("buy_action") + 1) / 2 - F.col("y_buy_action"))).alias("mae"),
                                        F.avg(F.abs(F.col("mean") - F.col("y_buy_action"))).alias("baseline_mae"))
    return trained.join(summary, "month").join(errors, "month", "left").select(
        "month", "n_train", "n_ticks", "final_capital", "n_bought", "n_sold", "score", "mae", "baseline_mae")


def search_input_policies(signals: DataFrame, features: DataFrame, count: int = 10, seed: int = 3,
                          inputs: md.Inputs | None = None) -> DataFrame:
    """Backtest random policies of every run's signals on its own ticks and mark the best."""
    signals = bt.dedupe_signals(signals)
    placed = signals.join(_snapshot_keys(features).drop("tick"), ["tick_dt", "comp_code"], "left")
    known = _unheld(placed.where("quote_dt is not null"), _stored(features, inputs))
    rows = known.unionByName(placed.where("quote_dt is null"), allowMissingColumns=True)
    changed = policies.apply_policies(rows, None, count, seed)
    named = changed.withColumn("run_id", F.concat_ws("/", "candidate", "run_id")).drop("candidate")
    summary = bt.run_summary(bt.backtest_ledger(named, sn.market_snapshots(features))).select(
        F.substring_index("run_id", "/", 1).cast("int").alias("candidate"), F.expr("substring(run_id, instr(run_id, '/') + 1)").alias("run_id"),
        "final_capital", "score")
    place = F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("score"), "candidate"))
    return policies.policy_terms(signals, count, seed).join(summary.withColumn("is_best", place == 1), ["run_id", "candidate"]).select(
        "run_id", "candidate", "weights", "constants", "factors", "final_capital", "score", "is_best")


def decide(quotes_features: DataFrame, new_features: DataFrame, model_dir: str, inputs: md.Inputs | None = None) -> DataFrame:
    """Signals, limit prices and the order to place at the newest hour of new feature rows.

    The signal model is trained on all labelled rows of the stored quotes' features, saved and
    loaded again.  The order is that of a run with its starting cash and no holdings.
    """
    spark = new_features.sparkSession
    sm.save_signal_model(spark, sm.fit_signal_model(signal_data(quotes_features, inputs)), model_dir)
    rows = sn.snapshot_features(new_features)
    now = rows.join(F.broadcast(rows.agg(F.max("tick_dt").alias("tick_dt"))), "tick_dt")
    inputs = F.concat(fe.input_vector(now), F.array(F.lit(0.0))).alias("inputs")
    scored = sm.score_signals(sm.load_signal_model(spark, model_dir), now.select("comp_code", "tick_dt", "quote_dt", "price", inputs))
    signals = scored.select(F.lit("now").alias("run_id"), "tick_dt", "comp_code", *sm.SIGNALS)
    orders = bt.next_orders(bt.backtest_ledger(signals, scored)).select("comp_code", "n_shares")
    return scored.join(F.broadcast(orders), "comp_code", "left").select(
        "comp_code", "tick_dt", "quote_dt", "price", *sm.SIGNALS,
        bt.limit_price(F.col("price"), F.col("buy_price")).alias("buy_limit"),
        bt.limit_price(F.col("price"), F.col("sell_price")).alias("sell_limit"), F.coalesce("n_shares", F.lit(0)).cast("long").alias("n_shares"))
