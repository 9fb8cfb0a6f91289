"""Running values by day against plain windows, a third of all rows in one symbol."""

from __future__ import annotations

import math

import numpy as np
from quoteflow.operators.ranks import quantiles


def test_quantiles_with_one_value_on_most_rows(spark):
    rng = np.random.default_rng(6)
    values = np.where(rng.uniform(size=5000) < 0.9, 0.0, rng.normal(size=5000))
    rows = [("most", float(value)) for value in values] + [("few", 3.0), ("few", 5.0), ("few", None), ("none", None)]
    levels = [0.0, 0.03, 0.25, 0.5, 0.951, 1.0]
    found = {row.target: row for row in quantiles(spark.createDataFrame(rows, "target string, value double").repartition(6), {
        "most": levels, "few": [0.25, 1.0], "none": [0.5]}).collect()}
    assert np.allclose(found["most"].edges, np.quantile(values, levels), atol=1e-12) and found["most"].n == 5000
    assert found["few"].edges == [3.5, 5.0] and "none" not in found
