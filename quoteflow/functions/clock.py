"""Scalar column expressions for keys, clocks and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(x: Column) -> Column:
    """Half-up rounding to cents, the same in every engine: floor(x*100 + 0.5)/100."""
    return F.floor(x * 100 + F.lit(0.5)) / 100


def hour_tick(ts: Column) -> Column:
    """A wall-clock time truncated to its hour, kept as ``timestamp_ntz``."""
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def feature_key(code: Column, quote_dt: Column) -> Column:
    """``events/date=<yyyyMMddHH>/<code>_<yyyyMMddHHmmss>.json``."""
    return F.concat(F.lit("events/date="), F.date_format(quote_dt, "yyyyMMddHH"),
                    F.lit("/"), code, F.lit("_"),
                    F.date_format(quote_dt, "yyyyMMddHHmmss"), F.lit(".json"))


def next_session_hour(ts: Column) -> Column:
    """One hour later on the trading clock.

    Past 16 o'clock the clock jumps 17 more hours to the next morning, and a
    Saturday or Sunday result moves on two days.
    """
    step = ts + F.expr("INTERVAL 1 HOUR")
    step = F.when(F.hour(step) > 16, step + F.expr("INTERVAL 17 HOURS")).otherwise(step)
    weekend = F.dayofweek(step).isin(1, 7)
    return F.when(weekend, step + F.expr("INTERVAL 2 DAYS")).otherwise(step)


# Reference SQL (DuckDB) for the key and clock functions over the quotes table.
FEATURE_KEY_SQL = """
SELECT DISTINCT comp_code, quote_dt,
  'events/date=' || strftime(quote_dt, '%Y%m%d%H') || '/' || comp_code || '_'
    || strftime(quote_dt, '%Y%m%d%H%M%S') || '.json' AS obj_key
FROM quotes WHERE length(comp_code) > 0
"""

NEXT_SESSION_HOUR_SQL = """
WITH t AS (SELECT DISTINCT quote_dt FROM quotes),
s1 AS (SELECT quote_dt, quote_dt + INTERVAL 1 HOUR AS s FROM t),
s2 AS (SELECT quote_dt, CASE WHEN hour(s) > 16 THEN s + INTERVAL 17 HOUR ELSE s END AS s
       FROM s1)
SELECT quote_dt, CASE WHEN dayofweek(s) IN (0, 6) THEN s + INTERVAL 2 DAY ELSE s END AS next_dt
FROM s2
"""
