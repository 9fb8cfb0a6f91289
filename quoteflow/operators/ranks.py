"""Global ranks and exact quantiles without one task that holds all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.session import checkpoint_root

#: monotonically_increasing_id() counts rows in the low bits, partitions above them.
ROW_BITS = 33


def with_rank(rows: DataFrame, *order: str | Column, column: str = "rank") -> DataFrame:
    """All rows with their place, from 1, in the order of some columns.

    The rows are range-partitioned and sorted, and numbered in their partition.  Each
    partition's first rank follows from the others' sizes, a table of one row per partition.
    The sorted rows are checkpointed, so both steps see the same partitions.
    """
    checkpoint_root(rows.sparkSession)
    placed = rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", ROW_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    first = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    in_part = F.col("_place").bitwiseAND((1 << ROW_BITS) - 1)
    return (placed.withColumn("_part", part).join(F.broadcast(first), "_part")
            .withColumn(column, F.col("_before") + in_part + 1).drop("_part", "_before", "_place"))


def quantiles(values: DataFrame, levels: dict[str, list[float]]) -> DataFrame:
    """Interpolated quantiles of each ``target``'s non-null ``value``s: target, edges, n.

    ``levels`` lists the wanted shares of each target.  Values are counted first and their
    counts summed in order, so a value that most rows have is one row like any other.  Only
    the values at the wanted ranks are gathered.
    """
    checkpoint_root(values.sparkSession)
    counted = values.where("value is not null").groupBy("target", "value").agg(F.count("*").alias("_times"))
    placed = (counted.orderBy("target", "value").withColumn("_place", F.monotonically_increasing_id()).checkpoint()
              .withColumn("_part", F.shiftright("_place", ROW_BITS)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").agg(F.sum("_times").alias("_size")).select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_part").orderBy("_place")
    ranked = (placed.join(F.broadcast(starts), "_part").withColumn("last", F.col("_start") + F.sum("_times").over(inside) - 1)
              .withColumn("first", F.col("last") - F.col("_times") + 1))
    sizes = ranked.groupBy("target").agg(F.sum("_times").alias("n"), F.min("first").alias("_lowest"))
    shares = F.create_map(*[x for target, own in levels.items() for x in (F.lit(target), F.array(*[F.lit(float(s)) for s in own]))])
    at = sizes.withColumn("_at", F.transform(shares[F.col("target")], lambda share: share * (F.col("n") - 1)))
    found = ranked.join(F.broadcast(at), "target").select("target", "n", "value", (F.col("first") - F.col("_lowest")).alias("first"),
                                                          (F.col("last") - F.col("_lowest")).alias("last"), F.posexplode("_at").alias("level", "at"))
    # The two ranks around a place share it; a place on a rank belongs to that one alone.
    weight = F.when(F.floor("at").between(F.col("first"), F.col("last")), 1 - (F.col("at") - F.floor("at"))).otherwise(0.0) + F.when(
        (F.floor("at") + 1).between(F.col("first"), F.col("last")), F.col("at") - F.floor("at")).otherwise(0.0)
    edges = found.withColumn("weight", weight).where("weight > 0").groupBy("target", "n", "level").agg(F.sum(F.col("weight") * F.col("value")).alias("edge"))
    return edges.groupBy("target", "n").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("level", "edge"))), lambda e: e["edge"]).alias("edges"))
