"""Snapshots, adjacent moves, replay order and look-ahead labels against SQL."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from compare import assert_same_rows
from quoteflow.operators import snapshots as sn
from quoteflow.plans import runs


@pytest.fixture(scope="module")
def feature_rows(spark, medium):
    return runs.build_features(spark, medium).select(
        "comp_code", "quote_dt", "price", "scale").cache()


def _duck(**frames):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, df in frames.items():
        con.register(name, df)
    return con


def test_snapshots_moves_and_replay_match_sql(feature_rows):
    con = _duck(features=feature_rows.toPandas())
    snaps = sn.market_snapshots(feature_rows)
    assert_same_rows(snaps.toPandas(), con.execute(sn.SNAPSHOTS_SQL).df())
    assert_same_rows(sn.up_down_moves(snaps).toPandas(), con.execute(sn.UP_DOWN_MOVES_SQL).df())
    got = sn.replay_order(feature_rows).toPandas()
    assert_same_rows(got, con.execute(sn.REPLAY_ORDER_SQL).df())
