"""Stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words in which words a period apart are equal, at least
two periods long, and which no neighbouring word continues.  All runs of a text are found:

* Every run contains a window of words that comes again one period later.  Only stretches
  covered by such repeated windows are looked at further; most texts have none.
* Ukkonen's algorithm builds the suffix tree of the stretch and of its reversal.  A tour of
  a tree lists its leaves and the depth at which neighbouring ones part, so the common
  extension of two places, the depth of their lowest common ancestor, takes constant time.
* The smallest rotation of a period is a Lyndon word, and in one of two opposite orders it
  is the longest one at its place.  There are two candidates a word; each is extended in
  both directions, and those that reach two periods are runs.

Null and empty texts have no runs.  Keys may be null or repeated; every row gives one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import word_hashes as wh
from quoteflow.llm import word_texts

MIN_LENGTH = 12
RUNS = "array<struct<start: long, length: long, period: long>>"


def suffix_tree(symbols: list[int], width: int) -> tuple[list[int], list[int], dict[int, int]]:
    """Where each node's edge starts and ends, and the children by ``node * width + symbol``.

    Symbols are below ``width`` and the last one occurs once.  Node 0 is the root; the edge of
    a leaf ends at the text's end.
    """
    total = len(symbols)
    start, end, link, child = [0], [0], [0], {}
    node = edge = length = waiting = 0
    for at, symbol in enumerate(symbols):
        waiting += 1
        inner = 0
        while waiting:
            if not length:
                edge = at
            key = node * width + symbols[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                start.append(at)
                end.append(total)
                link.append(0)
                link[inner] = node
                inner = 0
            else:
                first = start[below]
                span = end[below] - first
                if length >= span:
                    edge += span
                    length -= span
                    node = below
                    continue
                if symbols[first + length] == symbol:
                    link[inner] = node
                    length += 1
                    break
                new = child[key] = len(start)
                start += (first, at)
                end += (first + length, total)
                link += (0, 0)
                start[below] = first + length
                child[new * width + symbols[first + length]] = below
                child[new * width + symbol] = new + 1
                link[inner] = new
                inner = new
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    return start, end, child


class CommonExtensions:
    """How far the words from any two places on are the same, from the suffix tree's tour."""

    def __init__(self, symbols: np.ndarray):
        """``symbols`` are at least 1; the end is marked by the smallest, 0."""
        width, total = int(symbols.max()) + 1, len(symbols) + 1
        start, end, child = suffix_tree([*symbols.tolist(), 0], width)
        keys, nodes = np.fromiter(child.keys(), np.int64, len(child)), np.fromiter(child.values(), np.int64, len(child))
        order = np.argsort(-keys)
        nodes, bounds = nodes[order].tolist(), np.searchsorted(-keys[order], -width * np.arange(len(start) + 1)[::-1], "right")
        bounds = bounds[::-1].tolist()
        leaves, parting = [], []
        waiting, depth_of, least = [0], [0] * len(start), 0
        while waiting:
            node = waiting.pop()
            if node < 0:
                least = depth_of[~node]
                continue
            depth = depth_of[node]
            low, high = bounds[node + 1], bounds[node]
            if low == high:
                leaves.append(total - depth)
                parting.append(least)
                continue
            for below in nodes[low:high]:
                depth_of[below] = depth + end[below] - start[below]
                waiting += (below, ~node)
            waiting.pop()
        self.rank = np.empty(total, np.int64)
        self.rank[leaves] = np.arange(total)
        self.least = [np.array(parting, np.int32)]
        while 2 << len(self.least) - 1 <= total:
            step, last = 1 << len(self.least) - 1, self.least[-1]
            self.least.append(np.minimum(last[:-step], last[step:]))

    def at(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from each place of ``a`` and the different place of ``b`` on."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for step in np.unique(level):
            these, least = level == step, self.least[step]
            found[these] = np.minimum(least[low[these]], least[high[these] - (1 << step)])
        return found


def _next_below(values: list[int]) -> np.ndarray:
    """For each place the next one with a smaller value, or the length if there is none."""
    found, waiting = [len(values)] * len(values), []
    for at, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            found[waiting.pop()] = at
        waiting.append(at)
    return np.array(found)


def runs_of(symbols: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Start, length and period of every run, by start and period; equal words are equal numbers."""
    total = len(symbols)
    if total < max(2, min_length):
        return np.zeros((0, 3), np.int64)
    symbols = np.unique(symbols, return_inverse=True)[1] + 1
    forward = CommonExtensions(symbols)
    rank = forward.rank.tolist()
    at = np.tile(np.arange(total), 2)
    period = np.concatenate([_next_below(rank)[:-1], _next_below([-x for x in rank])[:-1]]) - at
    near = (period <= total // 2) & (at + period < total)
    at, period = at[near], period[near]
    after = forward.at(at, at + period)
    at, period, after = at[after > 0], period[after > 0], after[after > 0]
    if not len(at):
        return np.zeros((0, 3), np.int64)
    before = CommonExtensions(symbols[::-1]).at(total - at, total - at - period)
    length = before + period + after
    long = (length >= 2 * period) & (length >= min_length)
    start, length, period = (at - before)[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    found = np.column_stack([start, length, period])[order]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
    found = found[first]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _repeating_stretches(words: np.ndarray, text_of_word: np.ndarray, window: int) -> Iterator[tuple[int, int]]:
    """Bounds of the stretches that can hold runs: covered by windows that their text repeats nearby."""
    at = wh.whole_windows(text_of_word, window)
    hashes = wh.window_hashes(words, window)[at] + text_of_word[at].astype(np.uint64) * wh.MIX
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    first, again = at[order[:-1][same]], at[order[1:][same]]
    edges = np.zeros(len(words) + 1, np.int64)
    for places in (np.unique(first), np.unique(again)):
        edges[places] += 1
        edges[places + window] -= 1
    covered = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
    low, high = np.flatnonzero(covered[1:] & ~covered[:-1]), np.flatnonzero(~covered[1:] & covered[:-1])
    if not len(low):
        return
    stretch = np.searchsorted(low, first, "right") - 1
    nearest = np.full(len(low), len(words))
    np.minimum.at(nearest, stretch, again - first)
    for i in np.flatnonzero(2 * nearest <= high - low):
        yield int(low[i]), int(high[i])


def find(docs: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """One row per document: key, ``runs`` by start and period, and the ``collapsed`` text.

    The collapsed text keeps one period of every run, its words joined by single spaces.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, starts in wh.text_blocks(batch["text"]):
                begin, end = wh.word_bounds(data, starts, wh.BETWEEN_BLANKS)
                n_words = wh.per_text(begin, starts)
                first = np.concatenate([[0], np.cumsum(n_words)])
                words = wh.span_hashes(wh.prefix_hashes(data), begin, end)
                text_of_word = np.repeat(np.arange(len(n_words)), n_words)
                dropped, found = np.zeros(len(words) + 1, np.int64), []
                for stretch, stop in _repeating_stretches(words, text_of_word, max(1, min_length // 2)):
                    for lower, upper in _within_texts(stretch, stop, first):
                        runs = runs_of(words[lower:upper], min_length)
                        runs[:, 0] += lower
                        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
                        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
                        found.append(runs)
                runs = np.concatenate(found or [np.zeros((0, 3), np.int64)])
                owner = np.searchsorted(first, runs[:, 0], "right") - 1
                runs[:, 0] -= first[owner]
                ends = pa.array(np.searchsorted(owner, np.arange(high - low + 1)).astype(np.int32))
                structs = pa.StructArray.from_arrays([pa.array(runs[:, i].copy()) for i in range(3)], ["start", "length", "period"])
                kept = np.cumsum(dropped[:-1]) == 0
                yield pa.RecordBatch.from_arrays(
                    [batch["key"][low:high], pa.ListArray.from_arrays(ends, structs),
                     word_texts.joined(data, begin, end, n_words, kept)], ["key", "runs", "collapsed"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(search, f"key {kind}, runs {RUNS}, collapsed string").withColumnRenamed("key", key)


def _within_texts(low: int, high: int, first: np.ndarray) -> Iterator[tuple[int, int]]:
    """A stretch of words cut where a new text begins."""
    cuts = np.unique(first[(first > low) & (first < high)])
    yield from zip([low, *cuts.tolist()], [*cuts.tolist(), high], strict=True)
