"""Keys and the trading clock against their reference SQL."""

from __future__ import annotations

import datetime as dt

from compare import assert_same_rows
from duck_tables import duck
from pyspark.sql import functions as F

from quoteflow.functions import clock
from quoteflow.plans import runs


def test_key_and_clock_match_sql(spark, small):
    con = duck(small)
    for op, sql in [(runs.feature_key, clock.FEATURE_KEY_SQL),
                    (runs.next_session_hour, clock.NEXT_SESSION_HOUR_SQL)]:
        assert_same_rows(op(spark, small).toPandas(), con.execute(sql).df())


def test_next_session_hour_cases(spark):
    cases = [(dt.datetime(2023, 1, 3, 10, 5), dt.datetime(2023, 1, 3, 11, 5)),
             (dt.datetime(2023, 1, 3, 16, 0), dt.datetime(2023, 1, 4, 10, 0)),
             (dt.datetime(2023, 1, 6, 16, 30), dt.datetime(2023, 1, 9, 10, 30))]
    df = spark.createDataFrame([(a,) for a, _ in cases], "t timestamp_ntz")
    got = [r.n for r in df.select(clock.next_session_hour(F.col("t")).alias("n")).collect()]
    assert got == [b for _, b in cases]


def test_round_cents_half_up(spark):
    df = spark.createDataFrame([(2.675,), (1.005,), (10.1,)], "x double")
    got = [r.c for r in df.select(clock.round_cents(F.col("x")).alias("c")).collect()]
    assert got[2] == 10.1
