"""Repeats inside and between texts and conversations, against plain Python on made-up rows."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest

from quoteflow.llm import periodic_runs
from quoteflow.llm import prefix_trie
from quoteflow.llm import queries
from quoteflow.llm import shared_passages
from quoteflow.session import new_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, key long, node string, spans int"


def counted(rows) -> collections.Counter:
    return collections.Counter(tuple(row) for row in rows)


def all_runs(words: list, min_length: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            if stop > start and length >= max(2 * period, min_length):
                found.setdefault((start, length), period)
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_of_short_texts():
    rng = random.Random(1)
    for _ in range(600):
        words = [rng.randrange(rng.choice([1, 2, 2, 3, 5])) for _ in range(rng.randrange(50))]
        for min_length in (2, 12):
            found = periodic_runs.runs_of(np.array(words, np.int64), min_length)
            assert [tuple(run) for run in found.tolist()] == all_runs(words, min_length)


def test_repeating_texts(spark):
    """Columns clash with helper names, a key is null and one repeated."""
    rng = random.Random(2)
    texts = [None, "", " \n", "one two", "la " * 30, "x y\t" * 9 + "x", "tu tu é " * 40000]
    for _ in range(60):
        words = [rng.choice("abcdefgh") for _ in range(rng.randrange(60))]
        texts.append(" ".join(words + words[-rng.randrange(1, 9):] * rng.randrange(6) + ["end"] * rng.randrange(2)))
    rows = [(i, text, 1, "x", 2) for i, text in enumerate(texts)] + [(None, texts[4], 1, "x", 2), (5, texts[5], 1, "x", 2)]
    found = periodic_runs.find(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    wanted = collections.Counter()
    for key, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = all_runs(words, 12) if len(words) < 1000 else [(0, len(words), 2)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        wanted[key, tuple(runs), " ".join(word for i, word in enumerate(words) if i not in dropped)] += 1
    assert collections.Counter((row.doc_id, tuple(map(tuple, row.runs)), row.collapsed) for row in found) == wanted
    assert periodic_runs.find(spark.createDataFrame([], SCHEMA)).count() == 0


def test_longest_run_is_reported(spark):
    report = queries.repeating_texts(spark.createDataFrame([(1, "a b " * 6 + "c " * 12 + "d"), (2, None)], "doc_id long, text string"))
    first, second = sorted(report.collect())
    assert first[:6] == (1, 2, 0, 12, 2, 6000)
    assert first.runs_sha256 == hashlib.sha256(b"0,12,2\n12,12,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"a b c d").hexdigest()
    assert second == (2, 0, None, None, None, None, *[hashlib.sha256(b"").hexdigest()] * 2)


def without_shared(rows: list[tuple], window: int) -> collections.Counter:
    first, last = {}, float("inf")
    texts = [(last if key is None else key, key, WORD.findall(text or "")) for key, text, *_ in rows]
    for order, _, words in texts:
        for i in range(len(words) - window + 1):
            part = tuple(words[i:i + window])
            first[part] = min(first.get(part, last), order)
    found = collections.Counter()
    for order, key, words in texts:
        gone = {i + j for i in range(len(words) - window + 1) if first[tuple(words[i:i + window])] < order for j in range(window)}
        found[key, len(words), len(gone), " ".join(word for i, word in enumerate(words) if i not in gone)] += 1
    return found


@pytest.mark.parametrize("vocabulary", [2, 40, 3000])
def test_shared_passages(spark, vocabulary):
    """Passages of exactly and over 50 words, edited ones, runs of a word, repeated keys and null ones."""
    rng = random.Random(vocabulary)
    words = [f"w{i}é" for i in range(vocabulary)]
    passages = [rng.choices(words, k=rng.choice([50, 51, 55, 120, 400])) for _ in range(12)]

    def piece() -> list[str]:
        kind = rng.randrange(6)
        if kind < 2:
            return rng.choice(passages)
        if kind == 2:
            edited = list(rng.choice(passages))
            edited[rng.randrange(len(edited))] = "edit"
            return edited
        if kind == 3:
            return rng.choices(words, k=rng.choice([1, 2])) * rng.randrange(1, 90)
        return rng.choices(words, k=rng.randrange(1, 150))

    rows = [(rng.choice([i, i, i, i, 5, None]), rng.choice([" ", "\n "]).join(word for _ in range(rng.randrange(6)) for word in piece()), 1, "x", 2)
            for i in range(150)]
    rows += [(500, None, 1, "x", 2), (501, "", 1, "x", 2), rows[7]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert counted(shared_passages.remove(docs, new_work_dir(spark, "passages")).collect()) == without_shared(rows, 50)


def test_no_documents_share_nothing(spark):
    assert shared_passages.remove(spark.createDataFrame([], SCHEMA), new_work_dir(spark, "passages")).count() == 0


def trie_of(turns: list[tuple], branches: dict[int, tuple[int, int]]) -> collections.Counter:
    """All nodes by sequences of whole turns."""
    stored = collections.defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            stored[conv].append((turn is not None, turn or 0, role or "", text or ""))
    stored = {conv: [turn[2:] for turn in sorted(part)] for conv, part in stored.items()}
    whole = {}
    for conv, own in stored.items():
        base, shared = branches.get(conv, (conv, 0))
        whole[conv] = tuple(stored.get(base, [])[:shared] + own[shared:])
    members, children = collections.defaultdict(list), collections.defaultdict(list)
    for conv, sequence in whole.items():
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node]) + (len(members[node]) - 1) * len(WORD.findall(node[-1][1] if node else ""))
        if node:
            children[node[:-1]].append(node)
    return collections.Counter(
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(whole[c]) == len(node)).encode()).hexdigest())
        for node, convs in members.items())


@pytest.mark.parametrize("block", [4, 4096])
def test_conversation_trie(spark, monkeypatch, block):
    """Made-up turns; some conversations start like a missing, a shorter or a very long one."""
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    monkeypatch.setattr(prefix_trie, "ID_BLOCK", block)
    rng = random.Random(block)
    turns = [(conv, turn or None, "user" if turn else rng.choice(["user", None]), rng.choice(["a b", "a  b c", None, "", "hello \n you"]))
             for conv in range(200) if conv % 17 != 3 and conv != 40 for turn in range(60 if conv in (60, 61) else rng.randrange(1, 6))]
    turns += [turns[5], (None, 1, "user", "belongs to no conversation")]
    branches = {conv: (conv - conv % 20, conv % 7) for conv in range(150)}
    made = prefix_trie.build(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3),
        spark.createDataFrame([(conv, *branch) for conv, branch in branches.items()], "conv_id long, base_id long, shared long"),
        new_work_dir(spark, "trie"))
    assert counted(made.collect()) == trie_of(turns, branches)


def test_trie_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    branches = spark.createDataFrame([], "conv_id long, base_id long, shared long")
    assert prefix_trie.build(none, branches, new_work_dir(spark, "trie")).count() == 0
