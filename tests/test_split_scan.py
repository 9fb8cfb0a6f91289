"""A crowded symbol scanned in chunks has the rows of the plain scan."""

from __future__ import annotations

import numpy as np
import pytest

from quoteflow.operators import features as fe
from quoteflow.schemas import ARRAY_COLUMNS, FLAG_COLUMNS
from quoteflow.sources import tables as tb


@pytest.mark.parametrize("chunk_rows", [150, 999])
def test_chunks_equal_the_plain_scan(spark, small, chunk_rows):
    quotes = tb.quotes(spark, small).checkpoint()
    key = ["comp_code", "quote_dt"]
    want = fe.build_features(quotes).toPandas().sort_values(key).reset_index(drop=True)
    got = fe.build_features(quotes, chunk_rows=chunk_rows).toPandas().sort_values(key).reset_index(drop=True)
    assert want["comp_code"].value_counts().max() > chunk_rows
    assert got[[*key, "source_file", "row_id", *FLAG_COLUMNS]].equals(want[[*key, "source_file", "row_id", *FLAG_COLUMNS]])
    for column in ("price", "high_price", "low_price", "scale"):
        assert np.allclose(got[column], want[column], rtol=1e-9, equal_nan=True), column
    for column in ARRAY_COLUMNS:
        assert np.allclose(np.stack(got[column]), np.stack(want[column]), rtol=1e-9, atol=1e-9), column
