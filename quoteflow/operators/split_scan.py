"""The indicator scan of a symbol with very many quotes, spread over tasks.

A symbol's rows in arrival order are cut into chunks of equal size.  All that a chunk needs
from those before it is their last state, and every part of the state follows from small
summaries, one row per chunk:

* the newest time and the last price that advanced the state, by windows inside chunks;
* the split scale, a product of factors;
* averages and envelopes, whose recurrences compose into one map per chunk (``scan_math``);
* jumps, which need the envelopes and start from nothing in a trial scan of the chunk.

Each chunk is then scanned like a symbol of its own that starts from a stored state.  Of
rows with one quote time in several chunks the last one stands.  Results equal those of the
plain scan but for the rounding of sums and products taken in another order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.ranks import with_rank
from quoteflow.operators.scan_math import affine_scan, max_affine_scan
from quoteflow.schemas import ARRAY_COLUMNS, MOVE_THRESHOLDS, PERIODS

#: Rows of one symbol that a task may scan; symbols with more are split.
CHUNK_ROWS = 2_000_000
#: Between a symbol and the number of its chunk in the scan's key.
MARK = "\n"

N = np.array(PERIODS, dtype=np.float64)
DECAY = 1.0 - 1.0 / N
MAPS = ["average", "high", "high_sum", "low", "low_sum"]
#: Columns that the scan reads.
SCANNED = ["comp_code", "quote_dt", "price", "high_price", "low_price", "source_file", "row_id", "captured_at", "is_seed", "s_state"]


def crowded_symbols(rows: DataFrame, chunk_rows: int) -> DataFrame:
    """Symbols with more rows than a task may scan: at most one per so many rows."""
    return rows.groupBy("comp_code").agg(F.count("*").alias("_rows")).where(F.col("_rows") > chunk_rows).select("comp_code")


def _chunk_maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The maps of all advancing rows of each chunk; rows come ordered by key and rank.

    An average ends at ``average`` plus its decayed start, an envelope at the greater of
    ``high`` and ``high_sum`` plus its decayed start; lows are held negated.
    """
    key, state = None, None
    for batch in batches:
        keys = np.array(batch["key"].to_pylist(), dtype=object)
        values = np.column_stack([batch[name].to_numpy() for name in ("adjusted", "high_price", "low_price")])
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            if low == high:
                continue
            if keys[low] != key:
                if key is not None:
                    yield pa.RecordBatch.from_pydict({"key": [key], **{name: [value.tolist()] for name, value in zip(MAPS, state, strict=True)}})
                key, state = keys[low], [np.zeros(10), np.full(10, -np.inf), np.zeros(10), np.full(10, -np.inf), np.zeros(10)]
            adjusted, top, bottom = (values[low:high, i, None] + np.zeros(10) for i in range(3))
            decay = np.vstack([np.zeros(10), np.broadcast_to(DECAY, adjusted.shape)])
            new = [affine_scan(decay, np.vstack([state[0], adjusted / N]))[-1]]
            for i, edge in ((1, top), (3, -bottom)):
                new.append(max_affine_scan(np.vstack([state[i], edge]), np.vstack([np.full(10, -np.inf), edge / N]), decay)[-1])
                new.append(affine_scan(decay, np.vstack([state[i + 1], edge / N]))[-1])
            state = new
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": [key], **{name: [value.tolist()] for name, value in zip(MAPS, state, strict=True)}})


def _pass_on_envelopes(chunks: pd.DataFrame) -> pd.DataFrame:
    """Averages and envelopes at the start of each chunk of a symbol, from those before it."""
    chunks, starts, state = chunks.sort_values("chunk"), [], None
    for row in chunks.itertuples():
        if row.chunk == 0:
            state = [np.array(row.price_n), np.array(row.high_n), np.array(row.low_n)]
            starts.append([None] * 3)
            continue
        starts.append([part.tolist() for part in state])
        if row.advanced:
            decayed = DECAY ** row.advanced
            state = [np.array(row.average) + decayed * state[0],
                     np.maximum(np.array(row.high), np.array(row.high_sum) + decayed * state[1]),
                     -np.maximum(np.array(row.low), np.array(row.low_sum) - decayed * state[2])]
    return pd.DataFrame({"key": chunks["key"], **{name: [s[i] for s in starts] for i, name in enumerate(("price_in", "high_in", "low_in"))}})


def _pass_on_jumps(chunks: pd.DataFrame) -> pd.DataFrame:
    """Jumps at the start of each chunk, from what each chunk reaches when it starts from none."""
    chunks, starts, state = chunks.sort_values("chunk"), [], None
    for row in chunks.itertuples():
        starts.append([None] * 2 if state is None else [part.tolist() for part in state])
        if row.chunk == 0:
            state = [np.array(row.jumpup_n), np.array(row.jumpdown_n)]
        elif row.advanced:
            decayed = DECAY ** row.advanced
            state = [np.maximum(np.array(row.jumpup_n), decayed * state[0]), np.minimum(np.array(row.jumpdown_n), decayed * state[1])]
    return pd.DataFrame({"key": chunks["key"], "up_in": [s[0] for s in starts], "down_in": [s[1] for s in starts]})


def _last_states(scanned: DataFrame) -> DataFrame:
    """The state after the last row of each key that advanced it."""
    kept = ["scale", "price", *ARRAY_COLUMNS]
    return scanned.where("advanced = 1").groupBy(F.col("comp_code").alias("key")).agg(
        F.max_by(F.struct(*kept), "quote_dt").alias("s")).select("key", "s.*")


def _seeds(chunks: DataFrame, jumps: list) -> DataFrame:
    """Scan rows that give each later chunk its state."""
    arrays = [F.col("price_in"), F.col("high_in"), F.col("low_in"), *jumps]
    text = F.concat_ws(",", F.col("scale_in").cast("string"), *[F.array_join(F.transform(a, lambda x: x.cast("string")), ",") for a in arrays])
    return chunks.where("chunk > 0").select(
        F.col("key").alias("comp_code"), F.col("newest_in").alias("quote_dt"), F.col("price_before").alias("price"),
        F.lit(None).cast("double").alias("high_price"), F.lit(None).cast("double").alias("low_price"),
        F.col("last_in.source_file").alias("source_file"), F.col("last_in.row_id").alias("row_id"),
        F.lit(None).cast("timestamp").alias("captured_at"), F.lit(1).alias("is_seed"), text.alias("s_state"))


def scan_in_chunks(rows: DataFrame, order: list, scan, chunk_rows: int = CHUNK_ROWS, scaled_edges: bool = False) -> DataFrame:
    """Scan the rows of crowded symbols in chunks; ``scan`` is the plain scan by comp_code.

    ``rows`` are in the scan's input layout and ``order`` is that of arrival.  ``scaled_edges``
    says that the scan multiplies highs and lows by the split scale.  Further columns of the
    rows only go through the last scan.
    """
    ranked = with_rank(rows, "comp_code", F.desc("is_seed"), *order, column="_rank")
    first = ranked.groupBy("comp_code").agg(F.min("_rank").alias("_first"))
    chunked = (ranked.join(F.broadcast(first), "comp_code")
               .withColumn("chunk", F.floor((F.col("_rank") - F.col("_first")) / chunk_rows))
               .withColumn("key", F.concat("comp_code", F.lit(MARK), F.col("chunk").cast("string"))))
    before = Window.partitionBy("comp_code").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("key").orderBy("_rank")
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)

    newest = (chunked.groupBy("comp_code", "chunk", "key")
              .agg(F.max("quote_dt").alias("_newest"), F.max_by(F.struct("source_file", "row_id"), "_rank").alias("_last"))
              .withColumn("newest_in", F.max("_newest").over(before)).withColumn("last_in", F.last("_last").over(before))
              .drop("_newest", "_last"))
    later = chunked.where("chunk > 0").join(F.broadcast(newest.select("key", "newest_in", "last_in")), "key")
    identity = F.struct("source_file", "row_id")
    moving = (later.withColumn("_copy", identity.eqNullSafe(F.coalesce(F.lag(identity).over(inside), F.col("last_in"))))
              .withColumn("_before", F.greatest("newest_in", F.max("quote_dt").over(earlier)))
              .where(~F.col("_copy") & (F.col("quote_dt") >= F.col("_before"))).checkpoint())

    start = _last_states(scan(chunked.where("chunk = 0").withColumn("comp_code", F.col("key")).select(SCANNED))).checkpoint()
    ends = moving.groupBy("key").agg(F.count("*").alias("advanced"), F.max_by("price", "_rank").alias("_end"))
    chunks = (newest.join(ends, "key", "left").join(start.withColumnRenamed("scale", "_scale").withColumnRenamed("price", "_start"), "key", "left")
              .withColumn("advanced", F.coalesce("advanced", F.lit(0)))
              .withColumn("price_before", F.last(F.coalesce("_end", "_start"), ignorenulls=True).over(before)))
    change = F.col("price") / F.coalesce(F.lag("price").over(inside), F.col("price_before")) - 1
    top = MOVE_THRESHOLDS[-1] / 100
    factors = (moving.join(F.broadcast(chunks.select("key", "price_before")), "key").withColumn("_r", change)
               .withColumn("_factor", F.when((F.col("_r") > top) | (F.col("_r") < 1 / (top + 1) - 1), 1 / (F.col("_r") + 1)).otherwise(1.0)))
    products = factors.groupBy("key").agg(F.product("_factor").alias("_product"))
    chunks = (chunks.join(products, "key", "left")
              .withColumn("scale_in", F.product(F.coalesce("_scale", "_product", F.lit(1.0))).over(before)).checkpoint())
    adjusted = (factors.join(F.broadcast(chunks.select("key", "scale_in")), "key")
                .withColumn("_now", F.col("scale_in") * F.product("_factor").over(inside)).withColumn("adjusted", F.col("price") * F.col("_now")))
    edges = [F.col(name) * (F.col("_now") if scaled_edges else 1.0) for name in ("high_price", "low_price")]
    maps = (adjusted.select("key", "_rank", "adjusted", edges[0].alias("high_price"), edges[1].alias("low_price")).repartition("key").sortWithinPartitions("key", "_rank")
            .mapInArrow(_chunk_maps, "key string, " + ", ".join(f"{name} array<double>" for name in MAPS)))
    envelopes = (chunks.join(maps, "key", "left").groupBy("comp_code")
                 .applyInPandas(_pass_on_envelopes, "key string, price_in array<double>, high_in array<double>, low_in array<double>"))
    chunks = chunks.drop("price_n", "high_n", "low_n").join(envelopes, "key").checkpoint()

    parts = chunked.withColumn("comp_code", F.col("key")).select(rows.columns)
    nothing = [F.transform("price_in", lambda x: F.lit(sign * float("inf"))) for sign in (-1, 1)]
    trial = _last_states(scan(parts.select(SCANNED).where(~F.col("comp_code").endswith(f"{MARK}0")).unionByName(_seeds(chunks, nothing))))
    reached = trial.select("key", F.col("jumpup_n").alias("_up"), F.col("jumpdown_n").alias("_down"))
    jumps = (chunks.join(reached, "key", "left").withColumn("jumpup_n", F.coalesce("jumpup_n", "_up")).withColumn("jumpdown_n", F.coalesce("jumpdown_n", "_down"))
             .select("comp_code", "key", "chunk", "advanced", "jumpup_n", "jumpdown_n").groupBy("comp_code")
             .applyInPandas(_pass_on_jumps, "key string, up_in array<double>, down_in array<double>"))
    scanned = scan(parts.unionByName(_seeds(chunks.join(jumps, "key"), [F.col("up_in"), F.col("down_in")]), allowMissingColumns=True))
    place = F.split("comp_code", MARK)
    others = [name for name in scanned.columns if name not in ("comp_code", "quote_dt")]
    return (scanned.withColumn("_chunk", place[1].cast("int")).withColumn("comp_code", place[0])
            .groupBy("comp_code", "quote_dt").agg(F.max_by(F.struct(*others), "_chunk").alias("s"))
            .select("comp_code", "quote_dt", "s.*").select(scanned.columns))
