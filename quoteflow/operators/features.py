"""Per-symbol running indicators: the feature row of every quote.

The indicators are a sequential recurrence per symbol (each row depends on
the previous row's state), which no window function expresses.  They are
computed by a *keyed scan*: one shuffle clusters the quotes by symbol,
``sortWithinPartitions`` orders them, and ``mapInArrow`` walks each
partition's Arrow batches once, carrying a constant-size state per symbol
(scale, raw price and ten values of each of five families).  Memory does
not grow with history, and no group is ever collected.

Recurrence, with p, h, l the repaired price, high and low, a prime the
previous state and d = 1 - 1/N for N = 2, 4, ..., 1024:

* ``ch_gt_T``: r > T/100 or r < 1/(T/100 + 1) - 1 with r = p/p' - 1;
* ``scale``: scale' * p'/p when ``ch_gt_80``, else scale'; a = p * scale;
* ``priceN`` = a/N + d*priceN'; ``highN`` = max(h, h/N + d*highN');
  ``lowN`` = min(l, l/N + d*lowN');
* ``jumpupN`` = max(a - lowN', d*jumpupN'); ``jumpdownN`` = min(a - highN', d*jumpdownN').

A symbol's first row has flags 0, scale 1, priceN = p, highN = h,
lowN = l, jumpupN = p - l and jumpdownN = p - h.

Two orders are offered.  ``arrival`` (the feature job) walks rows in the
order files arrived, drops a quote 50 minutes or more behind the symbol's
newest accepted time, emits a less late one from the current state without
advancing it, and lets a repeat of the newest time advance and replace the
earlier row.  ``time`` walks every prepared row in quote-time order.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.operators.day_windows import with_running
from quoteflow.operators.prepare import (ARRIVAL_ORDER, PREPARED_QUOTES_SQL, TIME_ORDER,
                                         prepare_quotes, session_flags)
from quoteflow.operators.split_scan import CHUNK_ROWS, SCANNED, crowded_symbols, scan_in_chunks
from quoteflow.schemas import (ARRAY10, ARRAY_COLUMNS, FEATURE_COLUMNS, FLAG_COLUMNS,
                               LATE_MINUTES, MOVE_THRESHOLDS, PERIODS)

# A seed row carries a stored state in ``s_state``: scale, then the five
# families of ten values, as comma-separated exact decimal text.  Quote rows
# leave it null, which costs almost nothing on the way to Python (null
# array columns would be converted row by row).
SCAN_INPUT = SCANNED

SCAN_OUTPUT = T.StructType([
    T.StructField("comp_code", T.StringType()),
    T.StructField("quote_dt", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
    *[T.StructField(c, T.IntegerType()) for c in FLAG_COLUMNS],
    *[T.StructField(c, ARRAY10) for c in ARRAY_COLUMNS],
    T.StructField("source_file", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("advanced", T.IntegerType()),
])


def _scan_partition(batches, mode: str, late_us: int, scaled_edges: bool = False) -> Iterator:
    """Walk one partition sorted by (comp_code, seed first, order).

    Each Arrow batch is processed with vectorized scans (``scan_math``).  The
    last symbol of a batch may continue in the next one, so its state, its
    newest time, its last row identity and its still-replaceable rows are
    carried over as a leading seed row.  With ``scaled_edges`` the envelopes and
    jumps take highs and lows times the row's split scale.
    """
    import numpy as np
    import pandas as pd
    import pyarrow as pa

    from quoteflow.operators.scan_math import affine_scan, max_affine_scan

    n_arr = np.array(PERIODS, dtype=np.float64)
    d_arr = 1.0 - 1.0 / n_arr
    ups = [t / 100 for t in MOVE_THRESHOLDS]
    downs = [1 / (t / 100 + 1) - 1 for t in MOVE_THRESHOLDS]
    arrival = mode == "arrival"
    out_fields = [f.name for f in SCAN_OUTPUT.fields]
    arrow_schema = pa.schema([
        pa.field("comp_code", pa.string()), pa.field("quote_dt", pa.timestamp("us")),
        pa.field("price", pa.float64()), pa.field("high_price", pa.float64()),
        pa.field("low_price", pa.float64()), pa.field("scale", pa.float64()),
        *[pa.field(c, pa.int32()) for c in FLAG_COLUMNS],
        *[pa.field(c, pa.list_(pa.float64())) for c in ARRAY_COLUMNS],
        pa.field("source_file", pa.string()), pa.field("row_id", pa.int64()),
        pa.field("advanced", pa.int32()),
    ])
    offsets_cache: dict[int, pa.Array] = {}

    def list_array(mat):
        n = mat.shape[0]
        if n not in offsets_cache:
            offsets_cache[n] = pa.array(np.arange(0, n * 10 + 1, 10, dtype=np.int32))
        return pa.ListArray.from_arrays(offsets_cache[n], pa.array(mat.reshape(-1)))

    carry = None   # dict describing the last symbol of the previous batch
    along = None   # columns that go along with their quote unchanged

    for batch in batches:
        n0 = batch.num_rows
        if n0 == 0:
            continue
        if along is None:
            along = [name for name in batch.schema.names if name not in SCAN_INPUT]
            for name in along:
                arrow_schema = arrow_schema.append(batch.schema.field(name))
        codes = batch.column("comp_code").to_numpy(zero_copy_only=False)
        q = batch.column("quote_dt").cast(pa.int64()).to_numpy(zero_copy_only=False)
        p = batch.column("price").to_numpy(zero_copy_only=False).astype(np.float64)
        h = batch.column("high_price").to_numpy(zero_copy_only=False).astype(np.float64)
        lo = batch.column("low_price").to_numpy(zero_copy_only=False).astype(np.float64)
        files = batch.column("source_file").to_numpy(zero_copy_only=False)
        rids = batch.column("row_id").to_numpy(zero_copy_only=False)
        seed = batch.column("is_seed").to_numpy(zero_copy_only=False).astype(bool)
        # Stored states, and the row in them that each seed row starts from.
        states, state_of = [], np.full(n0, -1)
        if seed.any():
            texts = batch.column("s_state").to_pylist()
            for i in np.nonzero(seed)[0]:
                state_of[i] = len(states)
                states.append([float(x) for x in texts[i].split(",")])
        source = np.arange(n0)
        pending = None
        if carry is not None and codes[0] == carry["code"]:
            # Continue the previous batch's last symbol from its state.
            codes = np.concatenate([[carry["code"]], codes])
            q = np.concatenate([[carry["newest"]], q])
            p = np.concatenate([[carry["p"]], p])
            h = np.concatenate([[np.nan], h])
            lo = np.concatenate([[np.nan], lo])
            files = np.concatenate([[carry["file"]], files])
            rids = np.concatenate([[carry["rid"]], rids])
            seed = np.concatenate([[True], seed])
            state_of = np.concatenate([[len(states)], state_of])
            states.append([carry["scale"], *np.concatenate(carry["arrays"])])
            source = np.concatenate([[-1], source])
            pending = carry["pending"]
        elif carry is not None and carry["pending"] is not None:
            yield carry["pending"]
        n = len(codes)
        pos = np.arange(n)
        new_key = np.ones(n, dtype=bool)
        new_key[1:] = codes[1:] != codes[:-1]
        # A row read twice sits next to its copy; keep the first.
        copy = np.zeros(n, dtype=bool)
        copy[1:] = (~new_key[1:] & ~seed[1:] & (files[1:] == files[:-1])
                    & (rids[1:] == rids[:-1]))
        keep = ~copy
        if not keep.all():
            codes, q, p, h, lo, files, rids, seed, state_of, source = (
                x[keep] for x in (codes, q, p, h, lo, files, rids, seed, state_of, source))
            n = len(codes)
            pos = np.arange(n)
            new_key = np.ones(n, dtype=bool)
            new_key[1:] = codes[1:] != codes[:-1]
        seg_start = np.maximum.accumulate(np.where(new_key, pos, 0))
        # Newest time among the symbol's earlier rows (seeds included).
        newest_incl = pd.Series(q).groupby(seg_start).cummax().to_numpy()
        newest_before = np.empty(n, dtype=np.int64)
        newest_before[1:] = newest_incl[:-1]
        has_before = ~new_key
        if arrival:
            dropped = ~seed & has_before & (q <= newest_before - late_us)
            advance = seed | ~has_before | (q >= newest_before)
            advance &= ~dropped
        else:
            dropped = np.zeros(n, dtype=bool)
            advance = np.ones(n, dtype=bool)
        # Previous advancing row of the same symbol, for every row.
        last_adv = np.maximum.accumulate(np.where(advance, pos, -1))
        prev_adv = np.full(n, -1)
        prev_adv[1:] = last_adv[:-1]
        prev_adv[prev_adv < seg_start] = -1
        first = ~seed & (prev_adv < 0)

        # State sequence over advancing rows.
        ai = np.nonzero(advance)[0]
        a_seed = seed[ai]
        a_first = first[ai]
        a_prev = prev_adv[ai]
        ap, ah, al = p[ai], h[ai], lo[ai]
        pp = np.where(a_prev >= 0, p[np.maximum(a_prev, 0)], np.nan)
        with np.errstate(invalid="ignore", divide="ignore"):
            r = ap / pp - 1
        f80 = (r > ups[3]) | (r < downs[3])
        factor = np.where(f80, pp / ap, 1.0)
        reset = a_seed | a_first
        start = np.array(states).reshape(-1, 1 + 10 * len(ARRAY_COLUMNS))[state_of[ai[a_seed]]]
        scales = np.where(a_first, 1.0, 0.0)
        scales[a_seed] = start[:, 0]
        st_scale = affine_scan(np.where(reset, 0.0, factor), scales)
        a_adj = ap * st_scale
        if scaled_edges:
            ah, al = ah * st_scale, al * st_scale
        col = lambda v: v[:, None]
        gam = np.where(col(reset), 0.0, d_arr)

        def scanned(family, values, first, sums, sign=1.0):
            """Greatest values (least with sign -1) from a symbol's first or stored ones on."""
            values[a_first] = col(sign * first[a_first])
            values[a_seed] = sign * start[:, 1 + 10 * family: 11 + 10 * family]
            sums[reset] = -np.inf
            return sign * max_affine_scan(values, sums, gam)

        averages = col(a_adj) / n_arr
        averages[a_first] = col(ap[a_first])
        averages[a_seed] = start[:, 1:11]
        st_price = affine_scan(gam, averages)
        st_high = scanned(1, np.repeat(col(ah), 10, axis=1), ah, col(ah) / n_arr)
        st_low = scanned(2, np.repeat(col(-al), 10, axis=1), al, col(-al) / n_arr, -1.0)
        # Envelopes of the previous advancing row feed the jumps; a batch starts with a reset.
        rise, fall = np.zeros_like(gam), np.zeros_like(gam)
        np.subtract(col(a_adj[1:]), st_low[:-1], out=rise[1:])
        np.subtract(st_high[:-1], col(a_adj[1:]), out=fall[1:])
        st_up = scanned(3, rise, ap - al, np.zeros_like(gam))
        st_down = scanned(4, fall, ap - ah, np.zeros_like(gam), -1.0)

        # Emitted rows, each computed from its symbol's previous state.
        emit = ~seed & ~dropped
        ei = np.nonzero(emit)[0]
        slot = np.full(n, -1)
        slot[ai] = np.arange(len(ai))
        e_prev = prev_adv[ei]
        e_first = e_prev < 0
        ps = slot[np.maximum(e_prev, 0)]
        ep, eh, el = p[ei], h[ei], lo[ei]
        e_pp = np.where(e_first, np.nan, p[np.maximum(e_prev, 0)])
        with np.errstate(invalid="ignore", divide="ignore"):
            er = ep / e_pp - 1
            e_flags = [np.where(e_first, 0, ((er > u) | (er < dn)).astype(np.int32))
                       for u, dn in zip(ups, downs)]
            prev_scale = st_scale[ps]
            e_scale = np.where(e_first, 1.0,
                               np.where(e_flags[3] == 1, prev_scale * (e_pp / ep), prev_scale))
        # A row that advances the state shows it; a late one is worked out from the state before.
        shown = [state[slot[ei]] for state in (st_price, st_high, st_low, st_up, st_down)]
        late = np.nonzero(~advance[ei])[0]
        if len(late):
            before = ps[late]
            adjusted = col((ep * e_scale)[late])
            top, bottom = (col((edge * e_scale if scaled_edges else edge)[late]) for edge in (eh, el))
            shown[0][late] = adjusted / n_arr + st_price[before] * d_arr
            shown[1][late] = np.maximum(top, top / n_arr + st_high[before] * d_arr)
            shown[2][late] = np.minimum(bottom, bottom / n_arr + st_low[before] * d_arr)
            shown[3][late] = np.maximum(adjusted - st_low[before], st_up[before] * d_arr)
            shown[4][late] = np.minimum(adjusted - st_high[before], st_down[before] * d_arr)
        own = pa.array(source[ei])
        table = pa.RecordBatch.from_arrays([
            batch.column("comp_code").take(own),
            pa.array(q[ei], type=pa.int64()).cast(pa.timestamp("us")),
            pa.array(ep), pa.array(eh), pa.array(el), pa.array(e_scale),
            *[pa.array(f.astype(np.int32)) for f in e_flags],
            *[list_array(values) for values in shown],
            batch.column("source_file").take(own),
            pa.array(rids[ei].astype(np.int64)),
            pa.array(advance[ei].astype(np.int32)),
            *[batch.column(name).take(own) for name in along],
        ], schema=arrow_schema)
        if pending is not None:
            table = pa.concat_batches([pending, table])

        # Carry the last symbol's state into the next batch.
        last = n - 1
        last_code = codes[last]
        k = slot[last_adv[last]] if last_adv[last] >= seg_start[last] else -1
        keep_back = None
        if arrival and len(table):
            # Rows of any symbol: last emitted wins per (comp_code, quote_dt).
            frame = pd.DataFrame({"c": table.column(0).to_numpy(zero_copy_only=False),
                                  "q": table.column(1).cast(pa.int64()).to_numpy()})
            winners = ~frame.duplicated(["c", "q"], keep="last").to_numpy()
            newest_last = int(newest_incl[last])
            hold = ((frame["c"].to_numpy() == last_code)
                    & (frame["q"].to_numpy() > newest_last - late_us))
            out_mask = winners & ~hold
            keep_back = table.filter(pa.array(winners & hold))
            table = table.filter(pa.array(out_mask))
        if k >= 0:
            carry = {"code": last_code, "newest": int(newest_incl[last]),
                     "p": float(ap[k]), "scale": float(st_scale[k]),
                     "arrays": [st_price[k], st_high[k], st_low[k], st_up[k], st_down[k]],
                     "file": files[last], "rid": rids[last],
                     "pending": keep_back if keep_back is not None and len(keep_back) else None}
        else:
            carry = None
            if keep_back is not None and len(keep_back):
                yield keep_back
        if len(table):
            yield table
    if carry is not None and carry["pending"] is not None:
        yield carry["pending"]


def scan_partitions(spark) -> int:
    """Partitions for a Python keyed scan: the shuffle setting, at least the cores."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def keyed_scan(rows: DataFrame, mode: str = "arrival", late_minutes: int = LATE_MINUTES,
               num_partitions: int | None = None, scaled_edges: bool = False,
               beside: DataFrame | None = None) -> DataFrame:
    """Run the indicator recurrence over ``rows`` (columns ``SCAN_INPUT``).

    Further columns go along with their quote to its feature row.  Values of
    ``beside`` (comp_code, quote_dt, _beside) are dealt out with the quotes, in
    the same shuffle, and go along as a list with those of their symbol and time.
    """
    order = ARRIVAL_ORDER if mode == "arrival" else TIME_ORDER
    late_us = int(late_minutes) * 60 * 1_000_000
    # An explicit count keeps adaptive execution from merging the scan's
    # partitions: the scan is CPU work, so it wants every core even when the
    # shuffled bytes are few.
    parts = num_partitions or scan_partitions(rows.sparkSession)
    if beside is not None:
        rows = rows.unionByName(beside, allowMissingColumns=True)
    dealt = rows.repartition(parts, "comp_code")
    if beside is not None:
        same_time = Window.partitionBy("comp_code", "quote_dt")
        dealt = dealt.withColumn("_beside", F.collect_list("_beside").over(same_time)).where("is_seed is not null")
    along = [field for field in dealt.schema if field.name not in SCAN_INPUT]
    clustered = (dealt.select(*SCAN_INPUT, *[field.name for field in along])
                 .sortWithinPartitions("comp_code", F.desc("is_seed"), *order))
    return clustered.mapInArrow(lambda it: _scan_partition(it, mode, late_us, scaled_edges),
                                T.StructType([*SCAN_OUTPUT.fields, *along]))


def scan_input(prepared: DataFrame) -> DataFrame:
    """Quote rows in the scan's input layout, with no stored state."""
    return prepared.select(
        *SCAN_INPUT[:8], F.lit(0).alias("is_seed"), F.lit(None).cast("string").alias("s_state"))


def state_text(scale, *arrays):
    """Stored state as exact text: scale, then every element of the arrays."""
    parts = [scale.cast("string")]
    for a in arrays:
        parts.append(F.array_join(F.transform(a, lambda x: x.cast("string")), ","))
    return F.concat_ws(",", *parts)


def _finish(scanned: DataFrame) -> DataFrame:
    rows = session_flags(scanned)
    if "_beside" not in scanned.columns:
        return rows.select(*FEATURE_COLUMNS)
    return rows.select(*FEATURE_COLUMNS, F.explode_outer("_beside").alias("_own")).select(*FEATURE_COLUMNS, "_own.*")


def build_features(quotes: DataFrame, state: DataFrame | None = None,
                   late_minutes: int = LATE_MINUTES, chunk_rows: int = CHUNK_ROWS,
                   scaled_edges: bool = False, beside: DataFrame | None = None) -> DataFrame:
    """Feature row per (comp_code, quote_dt) in one pass over arrival order.

    A symbol with more than ``chunk_rows`` quotes is scanned in chunks, each a
    task's work.

    ``state`` optionally gives each symbol's starting state as feature rows
    (the columns of this function's output); its ``quote_dt`` counts as the
    symbol's newest time.  Only newly emitted rows are returned.

    With ``scaled_edges`` envelopes and jumps follow split-adjusted highs and
    lows, so that all indicators stay in one unit after a split.

    ``beside`` has further columns for feature rows, found by comp_code and
    quote_dt; a feature row comes once for each of its rows there, or once without
    any.  They go through the scan with the quotes, so neither the quotes nor the
    much wider feature rows are shuffled for a join.
    """
    rows = scan_input(prepare_quotes(quotes, dedupe=False))
    if state is not None:
        seeds = state.select(
            "comp_code", "quote_dt", "price", "high_price", "low_price",
            F.col("source_file"), F.col("row_id").cast("long"),
            F.lit(None).cast("timestamp").alias("captured_at"),
            F.lit(1).alias("is_seed"),
            state_text(F.col("scale"), *[F.col(c) for c in ARRAY_COLUMNS]).alias("s_state"))
        rows = rows.unionByName(seeds)
    crowded = crowded_symbols(rows, chunk_rows).collect()
    if beside is not None:
        others = [name for name in beside.columns if name not in ("comp_code", "quote_dt")]
        beside = beside.select("comp_code", "quote_dt", F.struct(*others).alias("_beside"))
    scan = lambda part, beside=None: keyed_scan(part, "arrival", late_minutes, scaled_edges=scaled_edges, beside=beside)
    if not crowded:
        return _finish(scan(rows, beside))
    crowded = F.broadcast(rows.sparkSession.createDataFrame(crowded, "comp_code string"))
    split = rows.join(crowded, "comp_code", "left_semi")
    if beside is not None:
        # Crowded symbols are scanned apart from the others, and both read these values.
        beside = beside.checkpoint()
        lists = beside.join(crowded, "comp_code", "left_semi").groupBy("comp_code", "quote_dt").agg(F.collect_list("_beside").alias("_beside"))
        split, beside = split.join(lists, ["comp_code", "quote_dt"], "left"), beside.join(crowded, "comp_code", "left_anti")
    chunked = scan_in_chunks(split, ARRIVAL_ORDER, scan, chunk_rows, scaled_edges)
    return _finish(scan(rows.join(crowded, "comp_code", "left_anti"), beside).unionByName(chunked))


def time_ordered_features(quotes: DataFrame) -> DataFrame:
    """Feature row per prepared quote, walking each symbol in quote-time order
    with no lateness rule; keyed by (source_file, row_id)."""
    rows = scan_input(prepare_quotes(quotes, dedupe=False))
    return _finish(keyed_scan(rows, "time"))


def move_flags(quotes: DataFrame) -> DataFrame:
    """ch_gt_T flags against the symbol's previous quote in time order."""
    prepared = with_running(prepare_quotes(quotes), TIME_ORDER, "quote_dt", previous={"_before": F.col("price")})
    r = F.col("price") / F.col("_before") - 1
    flags = {}
    for t in MOVE_THRESHOLDS:
        up, down = t / 100, 1 / (t / 100 + 1) - 1
        flags[f"ch_gt_{t}"] = F.coalesce(((r > F.lit(up)) | (r < F.lit(down))).cast("int"),
                                         F.lit(0))
    return prepared.select("source_file", "row_id", "comp_code", "quote_dt", "price",
                           *[v.alias(k) for k, v in flags.items()])


def split_scale(quotes: DataFrame) -> DataFrame:
    """Running split factor cancelling every move flagged above 80 percent."""
    prepared = with_running(prepare_quotes(quotes), TIME_ORDER, "quote_dt", previous={"_before": F.col("price")})
    prev = F.col("_before")
    r = F.col("price") / prev - 1
    split = (r > F.lit(0.8)) | (r < F.lit(1 / 1.8 - 1))
    factor = F.when(prev.isNotNull() & split, prev / F.col("price")).otherwise(F.lit(1.0))
    scaled = with_running(prepared.withColumn("_factor", factor), TIME_ORDER, "quote_dt", product={"scale": F.col("_factor")})
    return scaled.select("source_file", "row_id", "comp_code", "quote_dt", "price", "scale",
                         (F.col("price") * F.col("scale")).alias("adjusted_price"))


def _flatten(features: DataFrame, families: list[tuple[str, str]]) -> DataFrame:
    cols = []
    for i, n in enumerate(PERIODS):
        for array_col, prefix in families:
            cols.append(F.col(array_col)[i].alias(f"{prefix}{n}"))
    return features.select("source_file", "row_id", "comp_code", "quote_dt", *cols)


def ema_bank(quotes: DataFrame) -> DataFrame:
    """Ten exponential averages of the split-adjusted price, in time order."""
    return _flatten(time_ordered_features(quotes), [("price_n", "price")])


def price_envelopes(quotes: DataFrame) -> DataFrame:
    """Ten decaying highs and lows that jump to new extremes, in time order."""
    return _flatten(time_ordered_features(quotes), [("high_n", "high"), ("low_n", "low")])


def jump_indicators(quotes: DataFrame) -> DataFrame:
    """Decaying largest rise above the previous low envelope and fall below
    the previous high envelope, in time order."""
    return _flatten(time_ordered_features(quotes),
                    [("jumpup_n", "jumpup"), ("jumpdown_n", "jumpdown")])


def latest_features(features: DataFrame) -> DataFrame:
    """Each symbol's newest split-adjusted price and ten moving averages."""
    newest = features.groupBy("comp_code").agg(
        F.max_by(F.struct("quote_dt", "price", "scale", "price_n"), "quote_dt").alias("s"))
    return newest.select(
        "comp_code", "s.quote_dt", "s.price", "s.scale",
        (F.col("s.price") * F.col("s.scale")).alias("adjusted_price"),
        *[F.col("s.price_n")[i].alias(f"price{n}") for i, n in enumerate(PERIODS)])


def adjusted_prices(features: DataFrame) -> DataFrame:
    """Raw price, high and low times the running split scale."""
    s = F.col("scale")
    return features.select("comp_code", "quote_dt",
                           (F.col("price") * s).alias("adj_price"),
                           (F.col("high_price") * s).alias("adj_high"),
                           (F.col("low_price") * s).alias("adj_low"))


def input_vector(features: DataFrame) -> "F.Column":
    """The 59 model inputs: 58 features over raw price, then the hour."""
    p = F.col("price")
    head = ["low_price", "high_price", "is_start", "is_end", *FLAG_COLUMNS]
    items = [F.col(c).cast("double") / p for c in head]
    for i in range(len(PERIODS)):
        for array_col in ARRAY_COLUMNS:
            items.append(F.col(array_col)[i] / p)
    items.append(F.hour("quote_dt").cast("double"))
    return F.array(*items)


def scanned_inputs(quotes: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows, which name feature rows by comp_code and quote_dt, with their model ``inputs``.

    Indicators are computed anew from the quotes, which are shuffled once, together with the given rows.
    """
    key = ["comp_code", "quote_dt"]
    beside = rows.select(*key, F.struct(*[name for name in rows.columns if name not in key]).alias("_row"))
    scanned = build_features(quotes, beside=beside).where("_row is not null")
    return scanned.select(*[F.col(name if name in key else f"_row.{name}") for name in rows.columns], input_vector(scanned).alias("inputs"))


def joined_inputs(features: DataFrame, rows: DataFrame) -> DataFrame:
    """Like ``scanned_inputs``, from feature rows that are stored."""
    return rows.join(features.select("comp_code", "quote_dt", input_vector(features).alias("inputs")), ["comp_code", "quote_dt"]).select(*rows.columns, "inputs")


def feature_vector(features: DataFrame) -> DataFrame:
    """Model input vector of 59 numbers per feature row."""
    return features.select("comp_code", "quote_dt", input_vector(features).alias("inputs"))


# Reference SQL (DuckDB) for the window-expressible indicators.

MOVE_FLAGS_SQL = "WITH" + PREPARED_QUOTES_SQL + """,
moves AS (
  SELECT *, price / lag(price) OVER (PARTITION BY comp_code
      ORDER BY quote_dt, captured_at, source_file, row_id) - 1 AS r
  FROM prepared)
SELECT source_file, row_id, comp_code, quote_dt, price,
  CAST(coalesce(r > 0.1 OR r < 1 / 1.1 - 1, false) AS INTEGER) AS ch_gt_10,
  CAST(coalesce(r > 0.2 OR r < 1 / 1.2 - 1, false) AS INTEGER) AS ch_gt_20,
  CAST(coalesce(r > 0.4 OR r < 1 / 1.4 - 1, false) AS INTEGER) AS ch_gt_40,
  CAST(coalesce(r > 0.8 OR r < 1 / 1.8 - 1, false) AS INTEGER) AS ch_gt_80
FROM moves
"""

SPLIT_SCALE_SQL = "WITH" + PREPARED_QUOTES_SQL + """,
moves AS (
  SELECT *, lag(price) OVER w AS prev_price
  FROM prepared
  WINDOW w AS (PARTITION BY comp_code ORDER BY quote_dt, captured_at, source_file, row_id)),
factors AS (
  SELECT *, CASE WHEN prev_price IS NOT NULL
                  AND (price / prev_price - 1 > 0.8 OR price / prev_price - 1 < 1 / 1.8 - 1)
                 THEN prev_price / price ELSE 1.0 END AS factor
  FROM moves),
scaled AS (
  SELECT *, product(factor) OVER (PARTITION BY comp_code
      ORDER BY quote_dt, captured_at, source_file, row_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS scale
  FROM factors)
SELECT source_file, row_id, comp_code, quote_dt, price, scale, price * scale AS adjusted_price
FROM scaled
"""
