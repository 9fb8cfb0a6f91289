"""Passages that a document shares with an earlier one, removed word by word.

A word goes if it lies in a window of words that also starts in a document with a smaller key.
Windows are found by recompression.  In every text, runs of one word and then, round after
round, pairs of neighbouring symbols become new symbols.  A symbol's name is a hash of what it
stands for, and which pairs merge depends on the two names alone, so all tasks name equal
passages alike but for a few symbols at their ends.  For each symbol the words that its place
and name depend on are known; where a window holds all of these, it holds the symbol in
whatever document it stands.

1. Every window is known by one of its symbols, the smallest of the longer ones.  Neighbouring
   windows of one symbol form a span, and only spans go through Spark, one for some twenty words.
2. Spans whose symbol no other document has can't be shared and are left.
3. A span that an earlier document has as well is removed whole.
4. The windows of what is left, mostly first copies and the ends of passages, are compared one
   by one.

Keys are whole numbers.  Null keys come last; rows with one key don't affect each other.  Null
texts are empty.  Windows and symbols are equal if two 64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import word_hashes as wh
from quoteflow.llm import word_texts

WINDOW = 50
#: Rounds in which pairs merge; symbols then stand for about five words.
ROUNDS = 6
#: Symbols of fewer words occur by chance and name a window only if it has no other.
LONG_SYMBOL = 4
LAST_KEY = (1 << 63) - 1


def _mixed(names: np.ndarray) -> np.ndarray:
    names = (names ^ (names >> np.uint64(31))) * wh.MIX
    return names ^ (names >> np.uint64(29))


def recompress(words: np.ndarray, text: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Name and number of words of each symbol, and the bounds of the words it depends on.

    ``text`` is the text of each word.  A symbol that depends on where its text starts or ends
    has a bound outside of it.
    """
    edge = np.ones(len(words) + 1, bool)
    edge[1:-1] = text[1:] != text[:-1]
    # Runs of one word.  A run ends where its neighbours differ, so it depends on these.
    heads = np.flatnonzero(edge[:-1] | np.concatenate([[True], words[1:] != words[:-1]]))
    ends = np.append(heads[1:], len(words))
    size = ends - heads
    name = np.where(size > 1, _mixed(words[heads] + size.astype(np.uint64)), words[heads])
    low, high, first, last = heads - 1, ends + 1, edge[heads], edge[ends]
    for number in range(rounds):
        right = (_mixed(name + np.uint64(number)) >> np.uint64(63)).astype(bool)
        pair = ~right[:-1] & right[1:] & ~last[:-1]
        second = np.concatenate([[False], pair])
        merged = np.append(pair, False)
        # Left-hand symbols look at the next symbol, right-hand ones at the one before.
        low = np.where(right & ~second & ~first, np.roll(low, 1), low)
        high = np.where(~right & ~merged & ~last, np.roll(high, -1), high)
        at = np.flatnonzero(merged)
        name[at] = _mixed(_mixed(name[at]) + name[at + 1])
        size[at] += size[at + 1]
        high[at], last[at] = high[at + 1], last[at + 1]
        stay = ~second
        name, size, low, high, heads, first, last = (x[stay] for x in (name, size, low, high, heads, first, last))
    return name, size, low, high


def _counted_below(places: np.ndarray, total: int) -> np.ndarray:
    """For 0 ... total: how many of the places are smaller."""
    return np.cumsum(np.bincount(np.clip(places + 1, 0, total + 1), minlength=total + 2))[:total + 1]


def window_names(words: np.ndarray, text: np.ndarray, sums: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """The symbol by which each window, from its start, is known; without one, the window's hash."""
    name, size, low, high = recompress(words, text)
    order = (_mixed(name) >> np.uint64(1)) | ((size < LONG_SYMBOL).astype(np.uint64) << np.uint64(63))
    begin = _counted_below(low, len(words))[at]
    stop = _counted_below(high - 1, len(words))[at + window]
    found = wh.span_hashes(sums, at, at + window)
    some = stop > begin
    level = np.frexp(np.maximum(stop - begin, 1))[1] - 1
    least = order
    for step in range(int(level.max(initial=0)) + 1):
        if step:
            half = 1 << step - 1
            least = np.minimum(least[:-half], least[half:])
        these = np.flatnonzero(some & (level == step))
        found[these] = np.minimum(least[begin[these]], least[stop[these] - (1 << step)])
    return found


def _words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Bounds and hashes of all words, words per text, and running hashes over words."""
    begin, end = wh.word_bounds(data, starts, wh.BETWEEN_BLANKS)
    words = wh.span_hashes(wh.prefix_hashes(data), begin, end)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * wh.powers(wh.BASE, len(words)), out=sums[1:])
    return begin, end, words, wh.per_text(begin, starts), sums


def _spans(docs: DataFrame, window: int) -> DataFrame:
    """Neighbouring windows known by one symbol: its name, the hash of all their words, first and last start."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, data, starts in wh.text_blocks(batch["text"]):
                _, _, words, n_words, sums = _words(data, starts)
                text = np.repeat(np.arange(len(n_words)), n_words)
                at = wh.whole_windows(text, window)
                if not len(at):
                    continue
                names = window_names(words, text, sums, at, window)
                heads = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | (text[at[1:]] != text[at[:-1]])]))
                first, last = at[heads], at[np.append(heads[1:], len(at)) - 1]
                owner, base = text[first], (np.cumsum(n_words) - n_words)[text[first]]
                rows = pa.array(owner + low)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(rows), batch["node"].take(rows), pa.array(names[heads].view(np.int64)),
                     pa.array(wh.span_hashes(sums, first, last + window).view(np.int64)),
                     pa.array((first - base).astype(np.int32)), pa.array((last - base).astype(np.int32))],
                    ["key", "node", "symbol", "span", "low", "high"])

    return docs.mapInArrow(cut, "key long, node long, symbol long, span long, low int, high int")


def _lists(column: pa.ListArray, low: int, high: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Which of the rows from ``low`` to ``high`` each element belongs to, and the elements' fields."""
    part = column.slice(low, high - low)
    size = pc.fill_null(pc.list_value_length(part), 0).to_numpy()
    elements = part.flatten()
    fields = {field.name: elements.field(i).to_numpy() for i, field in enumerate(elements.type)}
    return np.repeat(np.arange(high - low), size), fields


def _windows(texts: DataFrame, window: int) -> DataFrame:
    """Every different window of each text's ``spans``: its symbol, hash and all its starts.

    A text that repeats a few words over and over has few different windows.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, starts in wh.text_blocks(batch["text"]):
                owner, span = _lists(batch["spans"], low, high)
                _, _, _, n_words, sums = _words(data, starts)
                size = span["high"] - span["low"] + 1
                owner, symbol = np.repeat(owner, size), np.repeat(span["symbol"], size)
                start = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size - span["low"], size)
                at = start + (np.cumsum(n_words) - n_words)[owner]
                hashes = wh.span_hashes(sums, at, at + window).view(np.int64)
                order = np.lexsort((hashes, owner))
                owner, hashes, symbol = owner[order], hashes[order], symbol[order]
                heads = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])[:len(owner)])
                starts = pa.ListArray.from_arrays(pa.array(np.append(heads, len(order)).astype(np.int32)), pa.array(start[order].astype(np.int32)))
                rows = pa.array(owner[heads] + low)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(rows), batch["node"].take(rows), pa.array(symbol[heads]), pa.array(hashes[heads]), starts],
                    ["key", "node", "symbol", "hash", "starts"])

    return texts.mapInArrow(cut, "key long, node long, symbol long, hash long, starts array<int>")


def _without(texts: DataFrame) -> DataFrame:
    """The texts without the words from ``low`` up to ``high`` of each of their ``spans``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, starts in wh.text_blocks(batch["text"]):
                owner, span = _lists(batch["spans"], low, high)
                begin, end = wh.word_bounds(data, starts, wh.BETWEEN_BLANKS)
                n_words = wh.per_text(begin, starts)
                base = (np.cumsum(n_words) - n_words)[owner]
                edges = np.zeros(len(begin) + 1, np.int64)
                np.add.at(edges, span["low"] + base, 1)
                np.add.at(edges, span["high"] + base, -1)
                kept = np.cumsum(edges[:-1]) == 0
                n_kept = np.bincount(np.repeat(np.arange(len(n_words)), n_words)[kept], minlength=len(n_words))
                yield pa.RecordBatch.from_arrays(
                    [batch["known"][low:high], pa.array(n_words.astype(np.int64)), pa.array(n_words - n_kept),
                     word_texts.joined(data, begin, end, n_words, kept)], ["known", "n_words", "n_removed", "kept"])

    return texts.mapInArrow(cut, "known long, n_words long, n_removed long, kept string")


def remove(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: key, n_words, n_removed and the ``kept`` words, joined by single spaces.

    ``folder`` is a new one in shared storage, for intermediate tables.
    """
    spark = docs.sparkSession
    known, text = F.col(key).cast("long"), F.coalesce(F.col(text).cast("string"), F.lit(""))
    texts = docs.select(known.alias("known"), F.coalesce(known, F.lit(LAST_KEY)).alias("key"), text.alias("text"))
    texts = texts.withColumn("node", F.xxhash64("text"))

    spans = _spans(texts, window)
    shared = spans.groupBy("symbol").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    spans.join(shared.select("symbol"), "symbol").write.parquet(f"{folder}/spans")
    spans = spark.read.parquet(f"{folder}/spans")
    first = spans.groupBy("symbol", "span").agg(F.min("key").alias("first"))
    spans.join(first, ["symbol", "span"]).select(
        "key", "node", "symbol", "low", "high", F.expr("first < key").alias("earlier")).write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")

    opened = (judged.where("not earlier").groupBy("key", "node")
              .agg(F.collect_set(F.struct("symbol", "low", "high")).alias("spans")))
    windows = _windows(texts.join(opened, ["key", "node"]), window)
    first = windows.groupBy("symbol", "hash").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    found = windows.join(first, ["symbol", "hash"]).where("first < key").select("key", "node", F.expr(
        f"transform(starts, start -> struct(start as low, start + {window} as high))").alias("gone"))
    whole = judged.where("earlier").select("key", "node", F.expr(f"array(struct(low, high + {window} as high))").alias("gone"))
    removed = whole.union(found).groupBy("key", "node").agg(F.flatten(F.collect_list("gone")).alias("spans"))
    return _without(texts.join(removed, ["key", "node"], "left")).withColumnRenamed("known", key)
