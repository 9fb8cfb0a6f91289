"""Ready-to-run jobs over a folder of stored tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``<base_dir>/<name>.parquet``) and returns the job's result DataFrame.
They compose the operators; none collects data to the driver.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions import clock
from quoteflow.functions import parsing as ps
from quoteflow.operators import backtest as bt
from quoteflow.operators import cleaning as cl
from quoteflow.operators import extract as ex
from quoteflow.operators import features as fe
from quoteflow.operators import labels as lb
from quoteflow.operators import monitoring as mo
from quoteflow.operators import prepare as pr
from quoteflow.operators import quality
from quoteflow.operators import returns as rt
from quoteflow.operators import signal_model as sm
from quoteflow.operators import snapshots as sn
from quoteflow.operators import store as st
from quoteflow.operators import models as md
from quoteflow.plans import jobs
from quoteflow.plans import refresh
from quoteflow.plans import training as tr
from quoteflow.session import checkpoint_root, new_work_dir
from quoteflow.sources import csv_layers
from quoteflow.sources import item_store
from quoteflow.sources import layers
from quoteflow.sources import tables as tb

# ---------------------------------------------------------------- features


def build_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.build_features(tb.quotes(spark, base_dir))


def latest_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.latest_features(build_features(spark, base_dir))


def adjusted_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.adjusted_prices(build_features(spark, base_dir))


def feature_vector(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.feature_vector(build_features(spark, base_dir))


def move_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.move_flags(tb.quotes(spark, base_dir))


def split_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.split_scale(tb.quotes(spark, base_dir))


def ema_bank(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.ema_bank(tb.quotes(spark, base_dir))


def price_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.price_envelopes(tb.quotes(spark, base_dir))


def jump_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.jump_indicators(tb.quotes(spark, base_dir))


def session_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.session_flags(tb.quotes(spark, base_dir)).select(
        "source_file", "row_id", "quote_dt", "is_start", "is_end")


def drop_late_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.drop_late_quotes(pr.prepare_quotes(tb.quotes(spark, base_dir)))


def filter_min_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.filter_min_price(tb.quotes(spark, base_dir))


def repair_high_low(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.repair_high_low(pr.filter_min_price(tb.quotes(spark, base_dir))).select(
        "source_file", "row_id", "comp_code", "quote_dt", "price", "low_price", "high_price")


def feature_key(spark: SparkSession, base_dir: str) -> DataFrame:
    keys = (tb.quotes(spark, base_dir).select("comp_code", "quote_dt")
            .filter(F.length("comp_code") > 0).distinct())
    return keys.withColumn("obj_key", clock.feature_key(F.col("comp_code"), F.col("quote_dt")))


def next_session_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    times = tb.quotes(spark, base_dir).select("quote_dt").distinct()
    return times.withColumn("next_dt", clock.next_session_hour(F.col("quote_dt")))

# ---------------------------------------------------------------- returns


def price_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.price_returns(build_features(spark, base_dir))


def fit_return_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bin edges per target, stored for the jobs that label returns with them."""
    edges = f"{new_work_dir(spark, 'return-bins')}/edges"
    rt.fit_return_bins(price_returns(spark, base_dir)).write.parquet(edges)
    return spark.read.parquet(edges)


def mean_return(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.mean_return(price_returns(spark, base_dir))


def encode_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    returns = rt.price_returns(_prices_once(spark, base_dir))
    return rt.encode_bins(returns, rt.fit_return_bins(returns))


def history_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.history_window(build_features(spark, base_dir))


def active_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.active_history(_prices_once(spark, base_dir)).select(
        "comp_code", "quote_dt", "price", "scale")


def first_quote_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.first_quote_time(build_features(spark, base_dir))


def symbol_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.symbol_universe(build_features(spark, base_dir))


def daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily open, high, low, close and return of every symbol."""
    return rt.daily_bars(adjusted_prices(spark, base_dir))


def cumulative_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.cumulative_growth(price_returns(spark, base_dir))

# ---------------------------------------------------------------- snapshots


def market_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return sn.market_snapshots(_prices_once(spark, base_dir))


def fixed_bucket_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshots of every 500 feature rows in time order."""
    return sn.fixed_bucket_snapshots(build_features(spark, base_dir))


def replay_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return sn.replay_order(build_features(spark, base_dir))


def up_down_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    return sn.up_down_moves(market_snapshots(spark, base_dir))


def sample_close_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return sn.sample_close_series(market_snapshots(spark, base_dir))


def lookahead_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return lb.lookahead_labels(market_snapshots(spark, base_dir))

# ---------------------------------------------------------------- backtest


def _signals_and_snapshots(spark, base_dir):
    return tb.strategy_signals(spark, base_dir), market_snapshots(spark, base_dir)


def limit_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.limit_prices(*_signals_and_snapshots(spark, base_dir))


def match_fills(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.match_fills(*_signals_and_snapshots(spark, base_dir))


def _ledger(spark, base_dir):
    return bt.backtest_ledger(*_signals_and_snapshots(spark, base_dir))


def backtest_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ledger(spark, base_dir).select(*bt.LEDGER_COLUMNS)


def best_buy(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.best_buy(_ledger(spark, base_dir))


def size_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.size_orders(_ledger(spark, base_dir))


def apply_renames(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.apply_renames(tb.strategy_signals(spark, base_dir),
                            tb.symbol_renames(spark, base_dir))


def attach_holding_age(spark: SparkSession, base_dir: str) -> DataFrame:
    signals = bt.dedupe_signals(tb.strategy_signals(spark, base_dir))
    snapshots = market_snapshots(spark, base_dir)
    rows = signals.select("run_id", "tick_dt", "comp_code").join(
        snapshots.select("tick_dt", "comp_code", "quote_dt"), ["tick_dt", "comp_code"])
    return bt.attach_holding_age(rows, bt.backtest_ledger(signals, snapshots), _inputs(spark, base_dir))


def portfolio_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.portfolio_value(_ledger(spark, base_dir))


def worst_week(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.worst_week(_ledger(spark, base_dir))


def strategy_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.strategy_score(_ledger(spark, base_dir))


def _summary(spark, base_dir):
    ledger = _ledger(spark, base_dir)
    return bt.run_summary(ledger)


def trade_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.trade_history(_ledger(spark, base_dir))


def next_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.next_orders(_ledger(spark, base_dir))


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return _summary(spark, base_dir)


def robust_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.robust_score(_summary(spark, base_dir))


def promotion_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.promotion_decisions(robust_score(spark, base_dir))


def best_candidate(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.best_candidate(robust_score(spark, base_dir))

# ---------------------------------------------------------------- pages and cleaning


def extract_pages_to_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "extract")
    return jobs.extract_pages(tb.quote_pages(spark, base_dir), out)


def clean_raw_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "clean")
    return jobs.clean_raw(tb.raw_quotes(spark, base_dir), out)


def quarantine_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.quarantine_quotes(cl.parse_raw(tb.raw_quotes(spark, base_dir)))


def parse_quote_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.parse_quote_time(tb.raw_quotes(spark, base_dir))


def parse_price_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.parse_price_pairs(tb.raw_quotes(spark, base_dir))


def symbol_from_href(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.quote_links(tb.quote_pages(spark, base_dir))


def capture_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    files = tb.quote_files(spark, base_dir).select("path")
    return files.select("path", ps.capture_metadata(F.col("path")).alias("m")).select(
        "path", "m.stamp_at", "m.date", "m.page")


def scan_quotes_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the layers' CSV copies, and whether the Parquet tables hold them.

    Table rows that their own file lacks are written as a report, ``missing_rows``.
    """
    rows = csv_layers.read_files(tb.read_table(spark, base_dir, "csv_files"))
    tables = tb.quotes(spark, base_dir), tb.raw_quotes(spark, base_dir)
    csv_layers.missing_rows(rows, *tables).write.parquet(f"{new_work_dir(spark, 'csv-check')}/missing_rows")
    return csv_layers.check_files(rows, *tables)


def register_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The layers' tables and date partitions, discovered from the object
    listing and exposed as the view ``quote_layers``; columns and their types
    come from the headers and values of all files."""
    columns = csv_layers.infer_columns(tb.read_table(spark, base_dir, "csv_files"))
    return layers.register_layer_catalog(tb.quote_files(spark, base_dir), columns, "quote_layers")

# ---------------------------------------------------------------- files and logs


def recent_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return mo.recent_files(tb.quote_files(spark, base_dir))


def unprocessed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return mo.unprocessed_files(tb.quote_files(spark, base_dir), tb.process_log(spark, base_dir))


def oldest_pending(spark: SparkSession, base_dir: str) -> DataFrame:
    return mo.oldest_pending(unprocessed_files(spark, base_dir))


def missing_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return mo.missing_captures(tb.quote_pages(spark, base_dir))


def empty_layer_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return mo.empty_layer_alerts(tb.quote_files(spark, base_dir), build_features(spark, base_dir))


def latest_log_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return mo.latest_log_stream(tb.job_logs(spark, base_dir))


def series_from_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return mo.series_from_logs(tb.job_logs(spark, base_dir))


def sample_quotes_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return mo.sample_quotes_report(tb.job_logs(spark, base_dir))

# ---------------------------------------------------------------- feature store


def seed_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.seed_features(tb.feature_store(spark, base_dir))


def pack_values(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = st.seed_features(tb.feature_store(spark, base_dir))
    return rows.select("comp_code", "quote_dt", st.packed_values(rows).alias("vals2"))


def _copy_store(spark: SparkSession, base_dir: str, out: str) -> None:
    """The stored items and the process log under ``out``, for jobs that change them."""
    item_store.merge(tb.feature_store(spark, base_dir).dropDuplicates(["comp_code", "quote_dt"]), f"{out}/store")
    tb.process_log(spark, base_dir).write.parquet(f"{out}/process_log")


def upsert_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature store after new rows are merged into the dates they touch."""
    out = new_work_dir(spark, "upsert")
    _copy_store(spark, base_dir, out)
    item_store.merge(st.pack_items(build_features(spark, base_dir)), f"{out}/store")
    return item_store.read(spark, f"{out}/store")


def lookup_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored item or the legacy document that replaces it, which is written back."""
    out = new_work_dir(spark, "lookup")
    _copy_store(spark, base_dir, out)
    st.lookup_features(item_store.read(spark, f"{out}/store"),
                       tb.legacy_feature_docs(spark, base_dir)).write.parquet(f"{out}/resolved")
    resolved = spark.read.parquet(f"{out}/resolved")
    item_store.merge(resolved.where("origin = 'legacy'"), f"{out}/store")
    return resolved


def feature_json_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "feature-json")
    jobs.write_feature_json(build_features(spark, base_dir), out)
    return jobs.read_feature_json(spark, out)


def ingest_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature rows of quote files not yet logged, each symbol continuing
    from its newest stored item; they are stored and their files logged."""
    out = new_work_dir(spark, "ingest")
    _copy_store(spark, base_dir, out)
    return jobs.ingest_files(tb.quotes(spark, base_dir), f"{out}/store", f"{out}/process_log", out, "ingest")


def rebuild_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full refresh of the feature rows, the item store and the process log."""
    out = new_work_dir(spark, "rebuild")
    return jobs.rebuild_store(tb.quotes(spark, base_dir), f"{out}/rows", f"{out}/store",
                              f"{out}/process_log", "rebuild")



def refresh_from_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature rows of all captured page files, each symbol continuing from its stored item."""
    out = new_work_dir(spark, "refresh")
    refresh.import_items(tb.feature_store(spark, base_dir), out)
    return refresh.refresh(tb.read_table(spark, base_dir, "page_files"), out)

# ---------------------------------------------------------------- models


def price_change_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    features = _prices_once(spark, base_dir)
    returns = rt.price_returns(features)
    encoded = rt.encode_bins(returns, rt.fit_return_bins(returns))
    return md.price_change_dataset(features, encoded, _inputs(spark, base_dir))


def train_price_change_model(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "price-change")
    return tr.train_price_change(_prices_once(spark, base_dir), out, inputs=_inputs(spark, base_dir)).select(
        "comp_code", "quote_dt", "p_price", "p_high", "p_low")


def fit_signal_model(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "signal-model")
    models, hold = tr.train_signal_model(_prices_once(spark, base_dir), f"{out}/dev", inputs=_inputs(spark, base_dir))
    return sm.score_signals(models, hold).select("tick", "comp_code", *sm.SIGNALS)


def score_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signals of a freshly trained model for every snapshot row."""
    out = new_work_dir(spark, "score")
    features, inputs = _prices_once(spark, base_dir), _inputs(spark, base_dir)
    models, _ = tr.train_signal_model(features, f"{out}/dev", inputs=inputs)
    rows = tr.snapshot_vectors(features, inputs).withColumn(
        "inputs", F.concat("inputs", F.array(F.lit(0.0))))
    return sm.score_signals(models, rows).select("tick", "tick_dt", "comp_code", *sm.SIGNALS)


def train_challenger(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "challenger")
    return tr.train_challenger(_prices_once(spark, base_dir), out, _inputs(spark, base_dir))


def perturb_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    signals = bt.dedupe_signals(tb.strategy_signals(spark, base_dir))
    terms = md.candidate_terms(spark, 10, len(md.SIGNALS), seed=3)
    return md.perturb_signals(signals, terms, 10, md.SIGNALS)


def search_strategies(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_work_dir(spark, "search")
    return tr.search_strategies(tb.strategy_signals(spark, base_dir),
                                _prices_once(spark, base_dir), out, inputs=_inputs(spark, base_dir))


def _prices_once(spark, base_dir):
    """Feature rows computed once and cut from their lineage, for workflows that read them many
    times, without the fifty indicators, which are nine tenths of a row."""
    checkpoint_root(spark)
    return build_features(spark, base_dir).select("comp_code", "quote_dt", "price", "high_price", "low_price", "scale").checkpoint()


def _inputs(spark, base_dir):
    """Model inputs by a scan of the quotes, for rows that name their feature rows."""
    return functools.partial(fe.scanned_inputs, tb.quotes(spark, base_dir))


def _draws(spark, base_dir, out):
    features = _prices_once(spark, base_dir)
    pred = tr.train_price_change(features, out, inputs=_inputs(spark, base_dir)).checkpoint()
    edges = spark.read.parquet(f"{out}/edges")
    return features, pred, md.draw_returns(pred, edges)


def draw_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return _draws(spark, base_dir, new_work_dir(spark, "draws"))[2]


def next_quote_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    """What-if next quotes from the draws at each symbol's newest scored row."""
    features, pred, draws = _draws(spark, base_dir, new_work_dir(spark, "scenarios"))
    newest = pred.groupBy("comp_code").agg(F.max("quote_dt").alias("quote_dt"))
    at = features.join(newest, ["comp_code", "quote_dt"]).select("comp_code", "price")
    rows = draws.join(newest, ["comp_code", "quote_dt"])
    growth = rt.cumulative_growth(rt.price_returns(features))
    last_growth = growth.groupBy("comp_code").agg(F.max_by("growth", "quote_dt").alias("growth"))
    return md.next_quote_scenarios(rows, at, last_growth)


def test_and_promote(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.test_and_promote(tb.strategy_signals(spark, base_dir), _prices_once(spark, base_dir), inputs=_inputs(spark, base_dir))


def walk_forward_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.walk_forward(_prices_once(spark, base_dir), _inputs(spark, base_dir))


def search_input_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.search_input_policies(tb.strategy_signals(spark, base_dir), _prices_once(spark, base_dir), inputs=_inputs(spark, base_dir))


def hot_symbol_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows of the fast feed, a third of whose quotes are of one symbol."""
    return fe.build_features(tb.read_table(spark, base_dir, "feed_quotes"))


def scaled_high_low_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows whose envelopes and jumps follow split-adjusted highs and lows."""
    return fe.build_features(tb.quotes(spark, base_dir), scaled_edges=True)


def runs_vs_market(spark: SparkSession, base_dir: str) -> DataFrame:
    signals, snapshots = _signals_and_snapshots(spark, base_dir)
    return bt.runs_vs_market(bt.backtest_ledger(signals, snapshots), signals, snapshots)


def layer_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.layer_quality_report(tb.raw_quotes(spark, base_dir), tb.quotes(spark, base_dir), build_features(spark, base_dir))


def decisions_from_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """From captured pages to the order to place at their newest hour."""
    model = f"{new_work_dir(spark, 'decisions')}/model"
    return tr.decide(_prices_once(spark, base_dir), refresh_from_pages(spark, base_dir), model, _inputs(spark, base_dir))
