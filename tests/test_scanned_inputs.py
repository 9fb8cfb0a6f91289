"""Model inputs from a scan of the quotes equal those of stored feature rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quoteflow.operators import features as fe
from quoteflow.plans import runs
from quoteflow.session import checkpoint_root
from quoteflow.sources import tables as tb


def test_rows_get_the_inputs_of_their_feature_row(spark, small):
    quotes = tb.quotes(spark, small)
    features = fe.build_features(quotes).checkpoint()
    rows = (features.where("hour(quote_dt) < 13").select("comp_code", "quote_dt", F.explode(F.array(F.lit("a"), F.lit("b"))).alias("run_id")))
    order = ["comp_code", "quote_dt", "run_id"]
    got, want = (found.orderBy(*order).collect() for found in (fe.scanned_inputs(quotes, rows), fe.joined_inputs(features, rows)))
    assert len(got) == rows.count()
    for mine, other in zip(got, want, strict=True):
        assert mine[:3] == other[:3]
        assert mine.inputs == pytest.approx(other.inputs, rel=1e-9)


def test_training_stores_no_indicators(spark, medium):
    def stored():
        folder = checkpoint_root(spark).removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)

    before = stored()
    runs.fit_signal_model(spark, medium)
    # The indicators alone are 400 bytes a row.
    assert stored() - before < 300 * runs.build_features(spark, medium).count()


def test_columns_beside_crowded_symbols_are_computed_once(spark, small):
    quotes = tb.quotes(spark, small)
    keys = quotes.select("comp_code", "quote_dt").distinct().withColumn("note", F.lit("a"))
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = fe.build_features(quotes, chunk_rows=150, beside=keys.mapInArrow(counted, keys.schema))
    assert rows.where("note = 'a'").count() == fe.build_features(quotes).count()
    assert computed.value == keys.count()


def test_quotes_are_shuffled_once_for_model_inputs(spark, small):
    quotes = tb.quotes(spark, small)
    rows = quotes.select("comp_code", "quote_dt").withColumn("note", F.lit("a"))
    plan = fe.scanned_inputs(quotes, rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
