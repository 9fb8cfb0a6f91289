"""The price-change classifier: holdout, quality and warm start."""

from __future__ import annotations

import math

import numpy as np
import pytest
from quoteflow.plans import runs
from quoteflow.plans import training as tr


@pytest.fixture(scope="module")
def features(spark, medium):
    return runs.build_features(spark, medium).checkpoint()


def test_inputs_from_the_quotes_equal_those_of_stored_indicators(spark, medium, features):
    """Prices and split scales are enough for training; no indicators need to be stored."""
    prices = runs._prices_once(spark, medium)
    assert not {"price_n", "high_n"} & set(prices.columns)
    scanned, stored = (tr.price_change_data(rows, inputs)[0].orderBy("comp_code", "quote_dt").toPandas()
                       for rows, inputs in ((prices, runs._inputs(spark, medium)), (features, None)))
    assert len(scanned) > 1000
    assert scanned[["comp_code", "quote_dt"]].equals(stored[["comp_code", "quote_dt"]])
    assert np.allclose(np.stack(scanned["inputs"]), np.stack(stored["inputs"]), rtol=1e-9)
    assert np.allclose(scanned["price_ret"], stored["price_ret"])
