"""Feature store: seeding, packing, merging, legacy lookups and jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from quoteflow.plans import runs
from quoteflow.schemas import FEATURE_COLUMNS


def test_pack_keeps_stored_values(spark, medium):
    items = spark.read.parquet(f"{medium}/feature_store.parquet")
    packed = {(r.comp_code, r.quote_dt): r.vals2 for r in runs.pack_values(spark, medium).collect()}
    for item in items.collect():
        vals2 = packed[(item.comp_code, item.quote_dt)]
        for k, v in item.vals.items():
            if k in vals2:
                assert vals2[k] == v


def test_lookup_prefers_complete_items(spark, medium):
    got = runs.lookup_features(spark, medium).collect()
    assert len({(r.comp_code, r.quote_dt) for r in got}) == len(got)
    for r in got:
        if r.origin == "store":
            assert r.vals is not None
        else:
            assert all(not k in ("comp_code", "quote_dt", "source_file") for k in r.vals)


def test_json_roundtrip_is_exact(spark, small):
    written = runs.build_features(spark, small)
    back = runs.feature_json_roundtrip(spark, small)
    cols = FEATURE_COLUMNS
    assert back.select(*cols).exceptAll(written.select(*cols)).count() == 0
    assert written.select(*cols).exceptAll(back.select(*cols)).count() == 0
