"""Sets that no sampled window tells apart still meet, all of them."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from quoteflow.llm import jaccard_join
from quoteflow.session import new_work_dir


@pytest.mark.parametrize("block", [jaccard_join.CROWDED_BLOCK, 40])
def test_all_sets_of_a_crowded_bucket_meet(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "CROWDED_BLOCK", block)
    count = jaccard_join.BUCKET * 2
    sets = spark.range(count).select(F.col("id").alias("node"), F.lit(b"same").alias("sketch"),
                                     F.sequence(F.lit(1).cast("long"), F.lit(jaccard_join.LEVELS).cast("long")).alias("paths"))
    rows = jaccard_join._buckets(sets, 1, new_work_dir(spark, "buckets")).groupBy("bucket").agg(F.collect_list("node").alias("nodes")).collect()
    met = {pair for row in rows for pair in itertools.combinations(sorted(row.nodes), 2)}
    assert len(met) == count * (count - 1) // 2
