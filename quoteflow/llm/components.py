"""Connected components of links too many for one machine.

Links are pairs of numbers in columns ``a`` and ``b``.  Every round ties each node's larger
neighbours, then its smaller ones, to the smallest it knows of, so chains shorten quickly
and every component ends as a star around its smallest node.  A round's links are written
to shared storage before the next, which keeps the plan short and survives lost executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers that may be sent to every executor: some tens of megabytes.
SMALL_ROWS = 1_000_000


def small_enough(rows: DataFrame, limit: int = SMALL_ROWS) -> DataFrame:
    """Marked for broadcast if the rows, counted first, are few; else for a shuffled join."""
    return F.broadcast(rows) if rows.count() <= limit else rows


def smallest_linked(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For links between 0 ... count-1 held in one task: the smallest node each can reach."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _tie(links: DataFrame, larger: Column) -> DataFrame:
    """Tie each node's neighbours (``b`` of ``a``) that fit the condition to its smallest one."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.join(least, "a").where(larger).select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """One row per linked node: ``node`` and the smallest node of its ``component``.

    ``folder`` is a new one in shared storage, for the rounds' links.
    """
    spark, done, turn = links.sparkSession, None, 0
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        path = f"{folder}/{turn}"
        links.distinct().write.parquet(path)
        links = spark.read.parquet(path)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == done:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        done, turn = state, turn + 1
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _tie(both, F.col("b") > F.col("a")).where("a <> b")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        links = (large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))))


def linked_rows(rows: DataFrame, classes: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """One row per row of ``rows`` (key, node): key, node, group, n_links and component_id.

    ``classes`` has the number of ``members``, equal rows, of each node; ``links`` has for
    a linked node ``a`` how many rows it is linked with and one linked node ``b``.  n_links
    counts the other rows linked with or equal to a row, group is the smallest node and
    component_id the smallest key that links lead to.  A node without class has no links.
    """
    exact = connected_components(links.select("a", "b"), folder)
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = (classes.select("node", "members").join(exact, "node", "left").join(counts, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    found = rows.select("key", "node").join(known, "node", "left")
    smallest = found.where("component is not null").groupBy("component").agg(F.min("key").alias("smallest"))
    return (found.join(smallest, "component", "left")
            .select("key", "node", F.coalesce("component", "node").alias("group"),
                    F.coalesce(F.col("links") + F.col("members") - 1, F.col("members") - 1, F.lit(0)).alias("n_links"),
                    F.coalesce("smallest", "key").alias("component_id")))
