"""Near-duplicate vectors: all pairs above a cosine, in tiles ordered by principal components.

Unit vectors are rotated so that their leading coordinates hold most of their length.  Two
vectors above the threshold lie within a known distance, so they are at most one cell apart
in a grid over the first two coordinates.  Cells are dealt into tiles, and only tiles of
neighbouring cells are compared, each pair of tiles in a task.  There the products of the
leading coordinates come first; the rest of a product is at most the product of the
remaining norms, and where even that can't reach the threshold the pair is done.  What
is left is computed in full in double precision.

The rotation is fitted to a bounded sample.  Any rotation gives the same result, so only
speed depends on it.  Equal vectors are compared once, for all of them.  Vectors that are
null, zero, of another than the usual length, or hold null or non-finite values are linked
with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import components

SAMPLE = 10_000
TILE = 4096
ROWS = 512
LEADING = 16
#: Allowed error of products in single precision.
SLACK = 1e-4


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _units(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / largest
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Directions in the order of how much of the sampled vectors' length they hold."""
    rows = vectors.select("vector").orderBy("node").limit(sample).toPandas()["vector"]
    units = _units(np.array(rows.tolist(), np.float64))
    return np.linalg.eigh(units.T @ units)[1][:, ::-1]


def linked_pairs(left: np.ndarray, right: np.ndarray | None, axes: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of unit vectors with at least that cosine, between two tiles or within one."""
    def turned(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rotated = units @ axes
        return rotated[:, :LEADING].astype(np.float32), np.sqrt((rotated[:, LEADING:] ** 2).sum(axis=1)).astype(np.float32)

    other = left if right is None else right
    (lead, rest), (other_lead, other_rest) = turned(left), turned(other)
    for low in range(0, len(left), ROWS):
        bound = lead[low:low + ROWS] @ other_lead.T
        bound += rest[low:low + ROWS, None] * other_rest[None, :]
        a, b = np.nonzero(bound >= threshold - SLACK)
        a += low
        if right is None:
            a, b = a[a < b], b[a < b]
        if len(a) > bound.size // 8:
            exact = (left[low:low + ROWS] @ other.T)[a - low, b]
        else:
            exact = np.concatenate([np.einsum("ij,ij->i", left[a[i:i + 65536]], other[b[i:i + 65536]])
                                    for i in range(0, len(a), 65536)] or [np.zeros(0)])
        yield a[exact >= threshold], b[exact >= threshold]


def _cells(vectors: DataFrame, axes: np.ndarray, threshold: float) -> DataFrame:
    """node, members, vector, and the grid cell of the first two coordinates."""
    width = np.sqrt(2 - 2 * threshold) + SLACK

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = np.floor(_units(_matrix(batch["vector"])) @ axes[:, :2] / width).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells[:, 0]), pa.array(cells[:, -1])], [*batch.schema.names, "x", "y"])

    return vectors.mapInArrow(place, "node long, members long, vector array<double>, x int, y int")


def _tile_pairs(cells: DataFrame) -> DataFrame:
    """Every vector once for each pair of tiles it takes part in."""
    parts = cells.groupBy("x", "y").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"))
    near = F.explode(F.expr("flatten(transform(sequence(-1, 1), i -> transform(sequence(-1, 1), j -> struct(x + i as nx, y + j as ny))))"))
    reach = (parts.withColumn("n", near).select("x", "y", "parts", "n.nx", "n.ny").alias("a")
             .join(parts.select(F.col("x").alias("nx"), F.col("y").alias("ny"), F.col("parts").alias("others")), ["nx", "ny"])
             .groupBy("x", "y", "parts").agg(F.collect_list(F.struct("nx", "ny", "others")).alias("near")))
    return (cells.join(components.small_enough(reach), ["x", "y"])
            .withColumn("own", F.expr("struct(x, y, cast(pmod(xxhash64(node), parts) as int) as part)"))
            .withColumn("other", F.explode(F.expr(
                "flatten(transform(near, n -> transform(sequence(0, n.others - 1), p -> struct(n.nx as x, n.ny as y, p as part))))")))
            .select("node", "members", "vector", F.xxhash64(F.least("own", "other"), F.greatest("own", "other")).alias("pair"),
                    F.expr("int(own > other)").alias("side")))


def join(table: DataFrame, folder: str, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """One row per vector: key, node, group, n_links and component_id.

    n_links counts the other vectors of at least that cosine; component_id is the smallest
    key that links lead to.  ``folder`` is a new one in shared storage.
    """
    spark = table.sparkSession
    values = F.col(vector).cast("array<double>")
    sound = F.exists(values, lambda v: v != 0) & ~F.exists(values, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = table.select(F.col(key).alias("key"), F.when(sound, values).alias("vector"))
    usual = rows.where("vector is not null").groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    usual = usual["size"] if usual else 0
    rows = rows.withColumn("node", F.when(F.size("vector") == usual, F.xxhash64("vector")))
    rows.where("node is not null").groupBy("node").agg(F.count("*").alias("members"), F.first("vector").alias("vector")).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    axes = principal_axes(vectors) if usual and vectors.head(1) else np.eye(1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come ordered by pair of tiles and side."""
        def settle(tiles: pa.Table) -> pa.RecordBatch:
            tiles = tiles.combine_chunks()
            node, members = tiles["node"].to_numpy(), tiles["members"].to_numpy()
            units = _units(_matrix(tiles["vector"].chunk(0)))
            first = int((tiles["side"].to_numpy() == tiles["side"][0].as_py()).sum())
            links, root = np.zeros(len(node), np.int64), np.arange(len(node))
            two = first < len(node)
            for a, b in linked_pairs(units[:first], units[first:] if two else None, axes, threshold):
                b = b + first if two else b
                np.add.at(links, a, members[b])
                np.add.at(links, b, members[a])
                root = components.smallest_linked(len(node), np.append(a, np.arange(len(node))), np.append(b, root))
            linked = np.flatnonzero(links)
            return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]]), pa.array(links[linked])], ["a", "b", "links"])

        held: list[pa.Table] = []
        for batch in batches:
            pairs = batch["pair"].to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(pairs)) + 1).tolist(), len(pairs)]
            for low, high in zip(bounds, bounds[1:], strict=False):
                if low < high:
                    part = pa.Table.from_batches([batch.slice(low, high - low)])
                    if held and held[0]["pair"][0] != part["pair"][0]:
                        yield settle(pa.concat_tables(held))
                        held = []
                    held.append(part)
        if held:
            yield settle(pa.concat_tables(held))

    (_tile_pairs(_cells(vectors, axes, threshold)).repartition("pair").sortWithinPartitions("pair", "side")
     .mapInArrow(compare, "a long, b long, links long").write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")
    return components.linked_rows(rows, vectors, links, f"{folder}/exact").withColumnRenamed("key", key)
