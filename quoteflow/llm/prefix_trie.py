"""What conversations have in common from their first turn on: a trie of turns.

A node is a different sequence of first turns; the root is the empty one.  A conversation may
be a branch: it starts with the first turns of another one and goes on with its own.

Texts stay where they are.  A turn is an affine map ``v -> v * p + x`` modulo 2**64 with numbers
from its hash; a sequence of turns is the composition of their maps, and two sequences are
equal if the maps are.  Maps have inverses, so the map of a branch follows from those of stored
conversations: head of the base, then the own turns without the map of those left out.  Members
of a node refer to stored turns by SHA-256, and the job ends with an error if two members of a
node refer to different last turns.

Every node belongs to its smallest member.  A conversation's own nodes are the last ones on its
path, so sums over subtrees are sums over members and no walk through the tree is needed.
Conversations of any length are cut into blocks for running products and sums.

Turns without conversation id belong to none and are left out.  Null roles and texts are empty,
null turn numbers come first; equal ones are ordered by role and then by the text's hash.
"""

from __future__ import annotations

import hashlib
import inspect
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.ranks import with_rank

#: Turns of one conversation that one task composes or sums.
BLOCK = 4096
#: Neighbouring conversation ids whose ends go to their node as one row.
ID_BLOCK = 4096


def compose(first: tuple[np.ndarray, np.ndarray], then: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The map that applies one map and then another."""
    return first[0] * then[0], first[1] * then[0] + then[1]


def without_head(whole: tuple[np.ndarray, np.ndarray], head: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The map that, after that of the head, gives the whole; factors are odd."""
    inverse = head[0].copy()
    for _ in range(5):
        inverse = inverse * (np.uint64(2) - head[0] * inverse)
    factor = whole[0] * inverse
    return factor, whole[1] - head[1] * factor


def running_maps(new: np.ndarray, factor: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Composition of each row's map with all before it, from the last row that is ``new``."""
    factor, offset = factor.copy(), offset.copy()
    since = np.arange(len(new)) - np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    step = 1
    while step <= since.max(initial=0):
        at = np.flatnonzero(since >= step)
        factor[at], offset[at] = compose((factor[at - step], offset[at - step]), (factor[at], offset[at]))
        step *= 2
    return factor, offset


def _numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy().view(np.uint64) for name in names]


def _with_running_maps(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """The rows, ``factor`` and ``offset`` composed over each group in order."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, carried = None, None
        for batch in batches:
            if not len(batch):
                continue
            keys = np.column_stack([batch[name].to_numpy() for name in group])
            new = np.concatenate([[True], (keys[1:] != keys[:-1]).any(1)])
            factor, offset = running_maps(new, *_numbers(batch, "factor", "offset"))
            if held is not None and (held == keys[0]).all():
                same = slice(0, int(np.append(np.flatnonzero(new[1:]) + 1, len(new))[0]))
                factor[same], offset[same] = compose(carried, (factor[same], offset[same]))
            held, carried = keys[-1], (factor[-1:].copy(), offset[-1:].copy())
            for name, values in (("factor", factor), ("offset", offset)):
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values.view(np.int64)))
            yield batch

    return rows.repartition(*group).sortWithinPartitions(*group, order).mapInArrow(scan, rows.schema)


def _with_maps(rows: DataFrame, columns: list[str], formula: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """The rows' ``columns``, then ``factor`` and ``offset`` from the maps that the formula names."""
    names = list(inspect.signature(formula).parameters)
    kept = rows.select(*columns).schema

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = [tuple(part.to_numpy().view(np.uint64) for part in batch[name].flatten()) for name in names]
            made = [pa.array(values.view(np.int64)) for values in formula(*maps)]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in columns), *made], [*columns, "factor", "offset"])

    return rows.select(*columns, *names).mapInArrow(apply, kept.add("factor", "long").add("offset", "long"))


MAP = "struct(factor, offset)"
#: The map of no turns.
NOTHING = "named_struct('factor', 1L, 'offset', 0L)"


def stored_prefixes(turns: DataFrame) -> DataFrame:
    """Every stored turn with its place from 1, the map of all turns up to it, its words and digest."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        F.xxhash64(F.lit(1), role, text).bitwiseOR(F.lit(1)).alias("factor"), F.xxhash64(F.lit(2), role, text).alias("offset"),
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias("digest"))
    ranked = with_rank(known, "conv_id", F.asc_nulls_first("turn"), "role", "digest")
    first = ranked.groupBy("conv_id").agg(F.min("rank").alias("first"))
    placed = (ranked.join(first, "conv_id").withColumn("place", F.expr("rank - first + 1"))
              .withColumn("block", F.expr(f"(place - 1) div {BLOCK}"))
              .select("conv_id", "block", "place", "words", "digest", "factor", "offset"))
    in_block = _with_running_maps(placed, ["conv_id", "block"], "place")
    blocks = in_block.where(f"place % {BLOCK} = 0").select("conv_id", "block", "factor", "offset")
    before = _with_running_maps(blocks, ["conv_id"], "block").select("conv_id", F.expr("block + 1").alias("block"), F.expr(MAP).alias("first"))
    both = (in_block.withColumn("then", F.expr(MAP)).join(before, ["conv_id", "block"], "left")
            .withColumn("first", F.coalesce("first", F.expr(NOTHING))))
    return _with_maps(both, ["conv_id", "place", "words", "digest"], lambda first, then: compose(first, then))


def paths(stored: DataFrame, branches: DataFrame) -> DataFrame:
    """Every conversation's first 1, 2, ... turns: depth, their map, and the last one's words and digest."""
    branches = branches.where("shared > 0").select("conv_id", "base_id", F.col("shared").cast("long").alias("shared"))
    base = stored.withColumnRenamed("conv_id", "base_id")
    heads = branches.join(base, "base_id").where("place <= shared").select(
        "conv_id", F.col("place").alias("depth"), "words", "digest", "factor", "offset")
    longest = heads.groupBy("conv_id").agg(F.max_by(F.struct("depth", "factor", "offset"), "depth").alias("h"))
    left_out = stored.join(branches, "conv_id").where("place = shared").select("conv_id", F.expr(MAP).alias("cut"))
    known = (branches.select("conv_id", "shared").join(longest, "conv_id", "left").join(left_out, "conv_id", "left")
             .select("conv_id", "shared", F.coalesce("h.depth", F.lit(0)).alias("given"),
                     F.expr(f"if(h is null, {NOTHING}, struct(h.factor, h.offset))").alias("head"), "cut"))
    own = (stored.join(known, "conv_id", "left").where("shared is null or place > shared")
           .withColumn("depth", F.expr("place - coalesce(shared, 0) + coalesce(given, 0)"))
           .withColumn("head", F.coalesce("head", F.expr(NOTHING))).withColumn("cut", F.coalesce("cut", F.expr(NOTHING))).withColumn("whole", F.expr(MAP)))
    return heads.union(_with_maps(own, ["conv_id", "depth", "words", "digest"],
                                  lambda head, whole, cut: compose(head, without_head(whole, cut))))


def _members(paths: DataFrame, ids: DataFrame) -> DataFrame:
    """Every conversation's nodes, the root included: depth, the ``owner``, its number of members and words."""
    node = ["depth", "factor", "offset"]
    equal = F.assert_true(F.expr("min(digest) = max(digest)"), F.lit("different turns have one hash"))
    nodes = paths.groupBy(*node).agg(F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.min("words").alias("words"),
                                     equal.alias("checked")).where("checked is null").drop("checked")
    root = ids.agg(F.min("conv_id").alias("owner"), F.count("*").alias("members")).first()
    top = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(root.owner).cast("long").alias("owner"),
                     F.lit(root.members).cast("long").alias("n_convs"), F.lit(0).cast("long").alias("words"))
    return paths.select("conv_id", *node).join(nodes, node).select(top.columns).union(top)


def _sums_from_depth(own: DataFrame) -> DataFrame:
    """For each own node the sum of ``value`` over it and the conversation's deeper ones."""
    own = own.withColumn("block", F.expr(f"depth div {BLOCK}"))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = own.groupBy("conv_id", "block").agg(F.sum("value").alias("sum")).withColumn("later", F.sum("sum").over(deeper))
    in_block = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    return (own.withColumn("here", F.sum("value").over(in_block)).join(blocks.select("conv_id", "block", "later"), ["conv_id", "block"])
            .withColumn("value", F.expr("here + coalesce(later, 0)")).drop("block", "here", "later"))


def _end_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending and joined by commas.

    Ids reach their node as ready texts of neighbouring ones, which are hashed one after
    the other, so a node's task holds one text at a time.
    """
    texts = (ends.groupBy("owner", "depth", F.floor(F.col("conv_id") / ID_BLOCK).alias("part"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[name].to_pylist() for name in ("owner", "depth", "ids")), strict=True):
                if key == node:
                    state.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(part) for part in zip(*done, strict=True)], ["owner", "depth", "ends"])
        if node:
            yield pa.RecordBatch.from_pydict({"owner": [node[0]], "depth": [node[1]], "ends": [state.hexdigest()]})

    return (texts.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "part")
            .select("owner", "depth", "ids").mapInArrow(digest, "owner long, depth long, ends string"))


def build(turns: DataFrame, branches: DataFrame, folder: str) -> DataFrame:
    """One row per node of the conversations' trie.

    ``turns`` has conv_id, turn, role and text.  ``branches`` has one row for each conversation
    that starts with the first ``shared`` turns of ``base_id`` (all, if it has fewer) and goes
    on with its own turns after its first ``shared``.  Others are as stored, and branches of
    conversations without any stored turn are left out.  ``folder`` is a
    new one in shared storage, for intermediate tables.

    A node has its smallest member's ``conv_id``, its ``depth``, the ``parent_conv_id``, the
    numbers of members, children and leaves below it, the tokens saved by storing shared turns
    below it once, and a hash of the conversations that end at it.
    """
    spark = turns.sparkSession

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    prefixes = stored("prefixes", stored_prefixes(turns))
    ids = prefixes.select("conv_id").distinct()
    branches = branches.join(ids, "conv_id", "left_semi")
    members = stored("members", _members(stored("paths", paths(prefixes, branches)), ids))

    mine = F.expr("conv_id = owner")
    convs = stored("conversations", members.groupBy("conv_id").agg(
        F.max("depth").alias("length"), F.min(F.when(mine, F.col("depth"))).alias("top"),
        F.max(F.when(~mine, F.struct("depth", "owner"))).alias("above"),
        F.sum(F.when(mine, F.expr("(n_convs - 1) * words"))).alias("saved")))
    attached = convs.where("top > 0").groupBy(F.col("above.owner").alias("conv_id"), F.expr("top - 1").alias("depth")).agg(
        F.count("*").alias("attached"))
    leaves = convs.where("top is not null").join(attached.withColumnRenamed("depth", "length"), ["conv_id", "length"], "left_anti")
    totals = convs.where("top is not null").select("conv_id", "saved").join(
        leaves.select("conv_id", F.lit(1).alias("leaf")), "conv_id", "left").withColumn("leaf", F.coalesce("leaf", F.lit(0)))
    below = members.where(~mine).select("conv_id", "owner", "depth").join(totals, "conv_id").groupBy(
        F.col("owner").alias("conv_id"), "depth").agg(F.sum("saved").alias("saved_below"), F.sum("leaf").alias("leaves_below"))
    ends = _end_hashes(convs.select(F.expr("if(top is null, above.owner, conv_id)").alias("owner"), F.col("length").alias("depth"), "conv_id"))

    own = _sums_from_depth(members.where(mine).select("conv_id", "depth", "n_convs", F.expr("(n_convs - 1) * words").alias("value")))
    nodes = (own.join(convs.select("conv_id", "length", "top", "above"), "conv_id")
             .join(totals.select("conv_id", "leaf"), "conv_id").join(attached, ["conv_id", "depth"], "left")
             .join(below, ["conv_id", "depth"], "left").join(ends.withColumnRenamed("owner", "conv_id"), ["conv_id", "depth"], "left"))
    return nodes.select(
        "conv_id", "depth", F.expr("case when depth > top then conv_id when depth > 0 then above.owner end").alias("parent_conv_id"),
        "n_convs", F.expr("if(depth < length, 1L, 0L) + coalesce(attached, 0L)").alias("n_children"),
        F.expr("leaf + coalesce(leaves_below, 0L)").alias("n_leaves"),
        F.expr("value + coalesce(saved_below, 0L)").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
