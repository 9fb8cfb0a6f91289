"""The block-wise scans give the values of the row-by-row recurrences."""

from __future__ import annotations

import numpy as np
import pytest

from quoteflow.operators.scan_math import affine_scan, max_affine_scan
from quoteflow.schemas import PERIODS


@pytest.mark.parametrize("rows", [0, 1, 2, 15, 16, 17, 1000, 7_000])
def test_scans_equal_the_recurrence(rows):
    rng = np.random.default_rng(rows)
    reset = (rng.random(rows) < 0.003)[:, None]
    reset[:1] = True
    periods = np.array(PERIODS, float)
    price = rng.uniform(1, 100, (rows, 1)) + np.zeros(10)
    price[1:3] = -np.inf if rows > 1000 else price[1:3]
    reset[2:4] = True
    decay = np.where(reset, 0.0, 1 - 1 / periods)
    share = np.where(reset, -np.inf, price / periods)
    sums = np.where(np.isinf(price), 0.0, price)
    average, top = np.zeros(10), np.full(10, -np.inf)
    averages, tops = affine_scan(decay, sums), max_affine_scan(price, share, decay)
    assert averages.shape == tops.shape == (rows, 10)
    for i in range(rows):
        average = decay[i] * average + sums[i]
        top = price[i] if reset[i] else np.maximum(price[i], share[i] + decay[i] * top)
        np.testing.assert_allclose(averages[i], average, rtol=1e-12)
        np.testing.assert_allclose(tops[i], top, rtol=1e-12)
