"""Market snapshots: the cross-symbol state of the market per hourly tick."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.clock import hour_tick, round_cents
from quoteflow.operators.ranks import with_rank


def tick_numbers(tick_dts: DataFrame) -> DataFrame:
    """Dense numbering of distinct hourly ticks, from 1.

    The input holds one row per distinct hour, so its size is bounded by the
    calendar (under 9,000 hours a year), not by the data volume; numbering
    it in one window is cheap, and the result is safe to broadcast.
    """
    distinct = tick_dts.select("tick_dt").distinct()
    numbered = distinct.withColumn("tick", F.row_number().over(Window.orderBy("tick_dt"))
                                   .cast("long"))
    return F.broadcast(numbered)


def market_snapshots(features: DataFrame) -> DataFrame:
    """Latest feature row per (tick_dt, comp_code), ticks numbered over the market."""
    rows = features.withColumn("tick_dt", hour_tick(F.col("quote_dt")))
    latest = rows.groupBy("tick_dt", "comp_code").agg(
        F.max_by(F.struct("quote_dt", "price", "scale"), "quote_dt").alias("s"))
    snap = latest.select("tick_dt", "comp_code", "s.quote_dt", "s.price", "s.scale",
                         (F.col("s.price") * F.col("s.scale")).alias("adj_price"))
    return (snap.join(tick_numbers(snap), "tick_dt")
            .select("tick", "tick_dt", "comp_code", "quote_dt", "price", "scale", "adj_price"))


def snapshot_features(features: DataFrame) -> DataFrame:
    """Whole feature rows of the snapshots, with tick numbers (for model inputs)."""
    rows = features.withColumn("tick_dt", hour_tick(F.col("quote_dt")))
    latest = (rows.groupBy("tick_dt", "comp_code")
              .agg(F.max_by(F.struct(*[c for c in features.columns if c != "comp_code"]),
                            "quote_dt").alias("s"))
              .select("tick_dt", "comp_code", "s.*"))
    return latest.join(tick_numbers(latest), "tick_dt")


def replay_order(features: DataFrame) -> DataFrame:
    """Every feature key in time order with a global ordinal from 1."""
    ranked = with_rank(features.select("quote_dt", "comp_code"), "quote_dt", "comp_code", column="ordinal")
    return ranked.select("ordinal", "comp_code", "quote_dt")


def fixed_bucket_snapshots(features: DataFrame, rows_per_tick: int = 500) -> DataFrame:
    """Snapshots by row count: every so many feature rows in time order form a tick.

    A symbol's newest row in the tick stands for it.  A tick ends after its rows
    however few symbols it holds; the last may be shorter.
    """
    rows = with_rank(features.select("quote_dt", "comp_code", "price", "scale"), "quote_dt", "comp_code")
    rows = rows.withColumn("tick", F.ceil(F.col("rank") / rows_per_tick).cast("long"))
    ends = rows.groupBy("tick").agg(F.max("quote_dt").alias("tick_end_dt"))
    latest = rows.groupBy("tick", "comp_code").agg(F.max(F.struct("quote_dt", "rank", "price", "scale")).alias("s"))
    return latest.join(ends, "tick").select("tick", "tick_end_dt", "comp_code", "s.quote_dt", "s.price", "s.scale",
                                            (F.col("s.price") * F.col("s.scale")).alias("adj_price"))


def adjacent_returns(snapshots: DataFrame) -> DataFrame:
    """Split-adjusted return of each symbol between ticks t-1 and t."""
    w = Window.partitionBy("comp_code").orderBy("tick")
    prev_tick = F.lag("tick").over(w)
    prev_adj = F.lag("adj_price").over(w)
    return (snapshots.select("comp_code", "tick", "adj_price",
                             prev_tick.alias("_pt"), prev_adj.alias("_pa"))
            .filter(F.col("_pt") == F.col("tick") - 1)
            .select("comp_code", "tick", (F.col("adj_price") / F.col("_pa") - 1).alias("r")))


def up_down_moves(snapshots: DataFrame) -> DataFrame:
    """Market-wide mean positive and mean negative adjacent-tick return."""
    r = adjacent_returns(snapshots)
    return r.agg(F.avg(F.when(F.col("r") > 0, F.col("r"))).alias("mean_up"),
                 F.avg(F.when(F.col("r") < 0, F.col("r"))).alias("mean_down"))


def sample_close_series(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """Ordered 16 o'clock adjusted closes of the n lowest symbols, in cents."""
    first = F.broadcast(snapshots.select("comp_code").distinct()
                        .orderBy("comp_code").limit(n))
    closes = (snapshots.join(first, "comp_code")
              .filter(F.hour("tick_dt") == 16)
              .groupBy("comp_code")
              .agg(F.array_sort(F.collect_list(F.struct("tick_dt", "adj_price"))).alias("s")))
    return closes.select("comp_code",
                         F.transform("s", lambda x: round_cents(x["adj_price"])).alias("closes"))


# Reference SQL over a ``features`` view (rows of build_features).
SNAPSHOTS_SQL = """
WITH rows AS (
  SELECT date_trunc('hour', quote_dt) AS tick_dt, comp_code, quote_dt, price, scale,
    row_number() OVER (PARTITION BY date_trunc('hour', quote_dt), comp_code
                       ORDER BY quote_dt DESC) AS rn
  FROM features)
SELECT dense_rank() OVER (ORDER BY tick_dt) AS tick, tick_dt, comp_code, quote_dt, price,
  scale, price * scale AS adj_price
FROM rows WHERE rn = 1
"""

UP_DOWN_MOVES_SQL = "WITH snaps AS (" + SNAPSHOTS_SQL + """),
moves AS (
  SELECT b.adj_price / a.adj_price - 1 AS r
  FROM snaps a JOIN snaps b ON a.comp_code = b.comp_code AND b.tick = a.tick + 1)
SELECT avg(r) FILTER (WHERE r > 0) AS mean_up, avg(r) FILTER (WHERE r < 0) AS mean_down
FROM moves
"""

REPLAY_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY quote_dt, comp_code) AS ordinal, comp_code, quote_dt
FROM features
"""
