"""File bookkeeping and log monitoring against SQL and hand-built logs."""

from __future__ import annotations

import datetime as dt

from compare import assert_same_rows
from duck_tables import duck

from quoteflow.operators import monitoring as mo
from quoteflow.plans import runs


def test_listing_queries_match_sql(spark, medium):
    con = duck(medium)
    for op, sql in [(runs.recent_files, mo.RECENT_FILES_SQL),
                    (runs.unprocessed_files, mo.UNPROCESSED_FILES_SQL),
                    (runs.latest_log_stream, mo.LATEST_LOG_STREAM_SQL)]:
        assert_same_rows(op(spark, medium).toPandas(), con.execute(sql).df())


def test_hourly_errors_match_sql(spark, medium):
    logs = spark.read.parquet(f"{medium}/job_logs.parquet")
    got = mo.hourly_errors(mo.error_lines(logs)).toPandas()
    want = duck(medium).execute(mo.HOURLY_ERRORS_SQL).df()
    assert_same_rows(got, want)


def test_series_pairing(spark):
    t0 = dt.datetime(2023, 1, 2, 10, 0, tzinfo=dt.timezone.utc)
    # Log lines made up for the test.
    lines = [" OVU ", "note", "JNK", "  [1.0, 2.0]", "[3.0]", "BTR", "KNI", "[4.5, 5]",
             "ABCD", "[9.0]", "GFR", "[bad", "GFR", "[7.0]", "JNK", "[8.0]",
             "BAD", "[1,2] x", "BAE", "[1,null]", "BAF", "[NaN]", "BAG", "[01]", "BAH", "[1,]", "LNG", str([0.25] * 50_000), "EXP", "[ -1.5e3 ,2]"]
    rows = [("app_hist_simulator/2023/01/02/x", t0 + dt.timedelta(seconds=i), m)
            for i, m in enumerate(lines)]
    logs = spark.createDataFrame(rows, "log_stream string, event_ts timestamp, message string")
    got = {r.comp_code: r.series for r in mo.series_from_logs(logs).collect()}
    assert got == {"JNK": [8.0], "KNI": [4.5, 5.0], "GFR": [7.0], "LNG": [0.25] * 50_000, "EXP": [-1500.0, 2.0]}


def test_oldest_pending_ranks(spark, medium):
    got = runs.oldest_pending(spark, medium).collect()
    assert [r.rank for r in got] == [1, 2, 3, 4]
    assert [r.captured_at for r in got] == sorted(r.captured_at for r in got)


def test_missing_captures_are_weekday_hours_without_pages(spark, medium):
    for r in runs.missing_captures(spark, medium).collect():
        assert r.check_dt.weekday() < 5 and 10 <= r.check_dt.hour <= 18
