"""Near-duplicate documents: an n-gram Jaccard self-join on chosen paths.

Each distinct text is the set of its five-word windows.  A run samples one shared window
after another: a set goes to the bucket of its first sampled window (the smallest under
that level's random order), and a crowded bucket is split again by the next one.  Two sets
of similarity s stay together with probability s per level, so runs are repeated until the
target recall is met even at the deepest level.  Buckets small enough are compared by
brute force on short sketches.

What the sketches link is then settled exactly: the sets of each candidate group are
brought together, in blocks if they are many, and every pair in it is compared by true
intersection and union.  Links are counted where they are found and only one link per
text, enough to keep groups connected, leaves a task.

Copies of one text share one set and are never compared.  Texts are the same if their
64-bit hashes are.  Null texts are empty.  A text of one to four words is one window; texts
without words are linked with nothing, not even with each other.  Repeated or null keys
are rows like others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import columns
from quoteflow.llm import components
from quoteflow.llm import word_hashes as wh

WINDOW = 5
#: Similarity from which texts are linked, as a fraction of whole numbers.
SIMILAR = (4, 5)
LEVELS = 6
RECALL = 0.99
#: A bucket with more sets than this is split again.
BUCKET = 64
#: Sets of a bucket that stays crowded at the last level are compared in blocks of so many.
CROWDED_BLOCK = 1024
#: Sets of one group that one task compares with each other at a time.
BLOCK = 512
#: Share of equal sketch bytes from which two sets are compared exactly.
SKETCH_MATCH = 0.6
#: Columns of the incidence matrix multiplied at a time.
MATRIX_COLUMNS = 8192


def runs_for(recall: float, similarity: float, levels: int) -> int:
    """Runs after which a pair of that similarity has met with the wanted probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** levels))


def _window_sets(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows, and how many each text has; short texts are one window."""
    begin, end = wh.word_bounds(data, starts, wh.BETWEEN_BLANKS)
    n_words = wh.per_text(begin, starts)
    words = wh.span_hashes(wh.prefix_hashes(data), begin, end)
    text_of_word = np.repeat(np.arange(len(n_words)), n_words)
    at = wh.whole_windows(text_of_word, WINDOW)
    hashes, texts = wh.window_hashes(words, WINDOW)[at], text_of_word[at]
    short = np.flatnonzero((n_words > 0) & (n_words < WINDOW))
    if len(short):
        first = np.cumsum(n_words) - n_words
        whole = [wh.window_hashes(words[first[i]:first[i] + n_words[i]], int(n_words[i]))[0] for i in short]
        hashes, texts = np.append(hashes, np.array(whole, np.uint64)), np.append(texts, short)
        order = np.argsort(texts, kind="stable")
        hashes, texts = hashes[order], texts[order]
    return hashes, np.bincount(texts, minlength=len(n_words))


def _orders(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and offsets of that many random orders of windows."""
    rng = np.random.default_rng(count)
    return (rng.integers(0, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 1 << 32, count, dtype=np.uint32))


def sketches(texts: DataFrame, runs: int) -> DataFrame:
    """Per text: ``node``, a byte ``sketch``, and ``paths``, its bucket in each run and level.

    ``texts`` has columns node and text.  Texts without words are left out.
    """
    factors, offsets = _orders(runs * LEVELS)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, data, starts in wh.text_blocks(batch["text"]):
                hashes, sizes = _window_sets(data, starts)
                filled = np.flatnonzero(sizes)
                if not len(filled):
                    continue
                first = (np.cumsum(sizes) - sizes)[filled]
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                least = np.column_stack([np.minimum.reduceat((short ^ offset) * factor, first)
                                         for factor, offset in zip(factors, offsets, strict=True)])
                paths = np.zeros(least.shape, np.uint64)
                for step in range(runs * LEVELS):
                    before = paths[:, step - 1] if step % LEVELS else np.uint64(step + 1)
                    mixed = (before ^ least[:, step]) * wh.MIX
                    paths[:, step] = mixed ^ (mixed >> np.uint64(31))
                ends = pa.array(np.arange(len(filled) + 1, dtype=np.int32) * least.shape[1])
                octets = (least.astype(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch["node"].take(pa.array(filled + low)),
                     pa.Array.from_buffers(pa.binary(), len(filled), [None, ends.buffers()[1], pa.py_buffer(octets.tobytes())]),
                     pa.ListArray.from_arrays(ends, pa.array(paths.view(np.int64).ravel()))], ["node", "sketch", "paths"])

    return texts.select("node", "text").mapInArrow(sketch, "node long, sketch binary, paths array<long>")


def _buckets(sets: DataFrame, runs: int, folder: str) -> DataFrame:
    """Every set once per run, in the first bucket of its path that isn't crowded.

    Sets still crowded at the last level are dealt into blocks, and every pair of blocks is a
    bucket, so all of them still meet.
    """
    spark = sets.sparkSession
    (sets.select(F.explode("paths").alias("path")).groupBy("path").count().where(F.col("count") > BUCKET)
     .write.parquet(f"{folder}/crowded"))
    crowded = components.small_enough(spark.read.parquet(f"{folder}/crowded"))
    rows = sets.select("node", "sketch", "paths", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
    bucket = F.lit(None).cast("long")
    for level in range(LEVELS):
        path = F.col("paths")[F.col("run") * LEVELS + level]
        known = crowded.select(F.col("path").alias(f"path{level}"), F.col("count").alias(f"count{level}"))
        rows = rows.withColumn("path", path).join(known, F.expr(f"path = path{level}"), "left").drop(f"path{level}")
        free = F.lit(True) if level == LEVELS - 1 else F.col(f"count{level}").isNull()
        bucket = F.coalesce(bucket, F.when(free, path))
    blocks = F.coalesce(F.ceil(F.col(f"count{LEVELS - 1}") / CROWDED_BLOCK), F.lit(1)).cast("long")
    rows = rows.select("node", "sketch", bucket.alias("bucket"), blocks.alias("blocks")).withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.least("own", other) * F.col("blocks") + F.greatest("own", other))
    return rows.select("node", "sketch", "bucket", F.explode(pairs).alias("pair")).select("node", "sketch", F.xxhash64("bucket", "pair").alias("bucket"))


def _compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between sets of a bucket whose sketches agree; rows come ordered by bucket."""
    held: pa.Table | None = None

    def links(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        bucket, node = table["bucket"].to_numpy(), table["node"].to_numpy()
        sketch = table["sketch"].chunk(0)
        octets = np.frombuffer(sketch.buffers()[2], np.uint8)
        width = len(sketch[0].as_py())
        octets = octets[sketch.offset * width:][:len(table) * width].reshape(len(table), width)
        found, step, at = [], 1, np.arange(len(table))
        while len(at := at[at + step < len(table)]) and len(at := at[bucket[at] == bucket[at + step]]):
            for part in np.array_split(at, len(at) // 65536 + 1):
                found.append((part[(octets[part] == octets[part + step]).sum(1) >= SKETCH_MATCH * width], step))
            step += 1
        a = np.concatenate([part for part, _ in found] or [at])
        b = np.concatenate([part + by for part, by in found] or [at])
        root = components.smallest_linked(len(table), a, b)
        tied = np.flatnonzero(root != np.arange(len(table)))
        return pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[root[tied]])], ["a", "b"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        bucket = held["bucket"].to_numpy()
        whole = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
        if whole:
            yield links(held.slice(0, whole))
            held = held.slice(whole)
    if held is not None and len(held):
        yield links(held)


def _window_lists(texts: DataFrame) -> DataFrame:
    """Per text its group and its distinct windows; each partition sends a text once."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            nodes = batch["node"].to_pylist()
            new = [i for i, node in enumerate(nodes) if node not in sent and not sent.add(node)]
            batch = batch.take(pa.array(new, pa.int64()))
            for low, high, data, starts in wh.text_blocks(batch["text"]):
                hashes, sizes = _window_sets(data, starts)
                sets = [np.unique(part).tobytes() for part in np.split(hashes, np.cumsum(sizes)[:-1])]
                yield pa.RecordBatch.from_arrays([batch["node"][low:high], batch["component"][low:high], batch["members"][low:high],
                                                  pa.array(sets, pa.binary())], ["node", "component", "members", "windows"])

    return (texts.select("node", "component", "members", "text")
            .mapInArrow(collect, "node long, component long, members long, windows binary"))


def _similar(left: list[np.ndarray], right: list[np.ndarray] | None) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of similar sets, between two lists or (each pair once) within one."""
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    split = len(left)
    both = np.zeros((split, len(right) if right else split), np.float64)
    for low in range(0, int(shared.sum()), MATRIX_COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + MATRIX_COLUMNS]))
        held = np.zeros((len(sets), min(MATRIX_COLUMNS, int(shared.sum()) - low)), np.float32)
        held[row[part], column[part] - low] = 1
        both += held[:split] @ (held[split:] if right else held).T
    union = sizes[:split, None] + (sizes[split:] if right else sizes)[None, :] - both
    linked = SIMILAR[1] * both >= SIMILAR[0] * union
    return np.nonzero(linked if right else np.triu(linked, 1))


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links within groups; rows come ordered by group, pair of blocks and block.

    Yields for each set with a link the copies it is linked with, and one link to keep.
    """
    def settle(rows: list[tuple]) -> pa.RecordBatch:
        rows = list({row[0]: row for row in rows}.values())
        nodes = np.array([row[0] for row in rows], np.int64)
        members = np.array([row[1] for row in rows], np.int64)
        sides = np.array([row[2] for row in rows])
        order = np.argsort(sides, kind="stable")
        sets = [np.frombuffer(rows[i][3], np.uint64) for i in order]
        first = int((sides == sides.min()).sum())
        two = first < len(rows)
        a, b = _similar(sets[:first], sets[first:] if two else None)
        a, b = order[a], order[b + first if two else b]
        links = np.bincount(a, members[b], len(rows)) + np.bincount(b, members[a], len(rows))
        root = components.smallest_linked(len(rows), a, b)
        linked = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]]),
                                           pa.array(links[linked].astype(np.int64))], ["a", "b", "links"])

    key, held = None, []
    for batch in batches:
        for row in zip(*(batch[name].to_pylist() for name in ("component", "pair", "node", "members", "side", "windows")), strict=True):
            if row[:2] != key:
                if len(held) > 1:
                    yield settle(held)
                key, held = row[:2], []
            held.append(row[2:])
    if len(held) > 1:
        yield settle(held)


def _group_links(sets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compare all sets of each group, every pair of its blocks in a task of its own."""
    blocks = F.ceil(F.col("texts") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(7)), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        (F.least("own", other) * F.col("blocks") + F.greatest("own", other)).alias("pair"), F.col("own").alias("side")))
    dealt = (sets.join(components.small_enough(sizes), "component").withColumn("blocks", blocks).withColumn("own", own)
             .select("component", "node", "members", "windows", F.explode(pairs).alias("p"))
             .select("component", "node", "members", "windows", "p.pair", "p.side"))
    return (dealt.repartition("component", "pair").sortWithinPartitions("component", "pair")
            .mapInArrow(_compare_groups, "a long, b long, links long"))


def join(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", recall: float = RECALL) -> DataFrame:
    """One row per document: key, node, group, n_links and component_id.

    node identifies the text and group the texts that links connect; n_links counts the other documents of similar or equal text,
    and component_id is the smallest key that links lead to.  ``folder`` is a new one in
    shared storage, for intermediate tables.
    """
    spark = docs.sparkSession
    runs = runs_for(recall, SIMILAR[0] / SIMILAR[1], LEVELS)
    text = F.coalesce(F.col(text).cast("string"), F.lit(""))
    worded = docs.select(F.col(key).alias("key"), text.alias("text")).withColumn("node", F.xxhash64("text"))
    sketches(worded, runs).groupBy("node").agg(
        F.count("*").alias("members"), F.first("sketch").alias("sketch"), F.first("paths").alias("paths")
    ).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    candidates = (_buckets(sets, runs, folder).repartition("bucket").sortWithinPartitions("bucket")
                  .mapInArrow(_compare_buckets, "a long, b long"))
    groups = components.connected_components(candidates, f"{folder}/candidates").join(sets.select("node", "members"), "node")
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    sizes = groups.groupBy("component").agg(F.count("*").alias("texts"))
    texts = worded.select("node", "text").join(components.small_enough(groups), "node")
    _group_links(_window_lists(texts), sizes).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    return components.linked_rows(worded.select("key", "node"), sets, links, f"{folder}/exact").withColumnRenamed("key", key)


def keep_one(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of similar texts, with its columns as they were.

    It is the one with the smallest key.  Of rows that repeat that key and a similar text,
    the first text by hash and then one row is kept.  Texts without words all stay.
    """
    joined = join(docs, folder, key, text).where("n_links > 0")
    best = joined.groupBy("group").agg(F.min(F.struct(F.col(key).isNull(), F.col(key).alias("key"), "node")).alias("best"))
    rows = joined.groupBy("group", "node", F.col(key).alias("key")).agg(F.count("*").alias("rows"))
    node, found = columns.unused(docs, "text node"), columns.unused(docs, "linked")
    (rows.join(best, "group").groupBy(F.col("node").alias(node))
     .agg(F.first(F.when(F.expr("node = best.node and key <=> best.key"), F.struct("key", "rows")), True).alias(found))
     .write.parquet(f"{folder}/decisions"))
    linked = components.small_enough(docs.sparkSession.read.parquet(f"{folder}/decisions").withColumn("known", F.lit(True)))
    own = columns.own(docs)
    marked = docs.withColumn(node, F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit("")))).join(
        linked.select(node, F.struct("known", found).alias(found)), node, "left")
    kept = F.col(found)[found]
    chosen = marked.where(kept["key"].eqNullSafe(F.col(key)) & kept["rows"].isNotNull())
    alone = marked.where(F.col(found).isNull()).select(own)
    return (alone.union(chosen.where(kept["rows"] == 1).select(own))
            .union(chosen.where(kept["rows"] > 1).dropDuplicates([node]).select(own)))
