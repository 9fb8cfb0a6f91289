"""Raw quote rows to typed, validated quotes and a reject layer.

The checks run in a fixed order and the first failure names the reject
reason.  One ``select`` computes every parsed value and the reason, so the
clean and reject outputs are two filters of the same projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import parsing as ps
from quoteflow.schemas import QUOTE_COLUMNS, RAW_COLUMNS

MAX_CODE_LENGTH = 10
# Quotes must be later than this wall-clock time.
OLDEST_QUOTE = dt.datetime(2020, 1, 1)
INTEGER = r"^[+-]?[0-9]+$"
# Reject reasons, in the order the checks run.
REASONS = ["bad_id", "bad_code", "bad_low_high", "bad_time", "future_time", "old_time",
           "bad_price"]


def parse_raw(raw: DataFrame) -> DataFrame:
    """Raw columns plus every parsed value and the first failing check."""
    id_text = ps.strip_blanks(F.col("id"))
    low_high = ps.tokens(F.col("Low_High"))
    low = ps.decimal_or_null(F.get(low_high, 0))
    high = ps.decimal_or_null(F.get(low_high, 1))
    price = ps.decimal_or_null(F.get(ps.tokens(F.col("Latest_Price_Previous_Close")), 0))
    quote_dt = ps.parse_quote_time(F.col("Time_Date"))
    captured = ps.capture_stamp(F.col("source_file"))
    code = F.upper(F.col("Code"))
    row = F.expr("try_add(try_cast(_id AS BIGINT), 1L)")
    parsed = raw.withColumn("_id", id_text).select(*RAW_COLUMNS, "_id", row.alias("_row"), code.alias("_code"),
                        low_high.alias("_lh"), low.alias("_low"), high.alias("_high"),
                        price.alias("_price"), quote_dt.alias("_qdt"),
                        captured.alias("_cap"))
    checks = [
        ("bad_id", ~F.coalesce(F.col("_id").rlike(INTEGER), F.lit(False)) | F.col("_row").isNull()),
        ("bad_code", F.col("_code").isNull() | (F.length("_code") > MAX_CODE_LENGTH)),
        ("bad_low_high", F.col("Low_High").isNull() | (F.size("_lh") != 2)
         | F.col("_low").isNull() | F.col("_high").isNull()),
        ("bad_time", F.col("_qdt").isNull()),
        ("future_time", ~F.coalesce(ps.new_york_instant(F.col("_qdt")) < F.col("_cap"),
                                    F.lit(False))),
        ("old_time", ~(F.col("_qdt") > F.lit(OLDEST_QUOTE).cast("timestamp_ntz"))),
        ("bad_price", ~F.coalesce(F.col("_price") > 0, F.lit(False))),
    ]
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return parsed.withColumn("error_message", reason)


def clean_quotes(parsed: DataFrame) -> DataFrame:
    """Typed quotes of the rows that pass every check."""
    ok = parsed.filter(F.col("error_message").isNull())
    return ok.select(
        F.col("_row").alias("row_id"),
        F.col("_qdt").alias("quote_dt"), F.col("_code").alias("comp_code"),
        F.col("_price").alias("price"), F.col("_low").alias("low_price"),
        F.col("_high").alias("high_price"), "source_file",
        F.col("_cap").alias("captured_at")).select(*QUOTE_COLUMNS)


def quarantine_quotes(parsed: DataFrame) -> DataFrame:
    """Failing raw rows, unchanged, with the first failing check."""
    return parsed.filter(F.col("error_message").isNotNull()).select(*RAW_COLUMNS,
                                                                    "error_message")


def clean_raw_quotes(raw: DataFrame) -> DataFrame:
    return clean_quotes(parse_raw(raw))


def parse_quote_time(raw: DataFrame) -> DataFrame:
    """Distinct quote time texts with their wall-clock and UTC values."""
    times = raw.select("Time_Date").distinct()
    wall = ps.parse_quote_time(F.col("Time_Date"))
    return times.select("Time_Date", wall.alias("quote_dt"),
                        ps.new_york_instant(wall).alias("quote_utc"))


def parse_price_pairs(raw: DataFrame) -> DataFrame:
    """Distinct price cells with their two numbers and token count."""
    cells = (raw.select(F.col("Latest_Price_Previous_Close").alias("cell"))
             .union(raw.select(F.col("Low_High").alias("cell")))
             .filter(F.col("cell").isNotNull()).distinct())
    return cells.select("cell", ps.parse_price_pair(F.col("cell")).alias("p")).select(
        "cell", "p.first", "p.second", "p.n_tokens")


# Reference SQL (DuckDB): the same checks in the same order over raw_quotes.
_PARSED_RAW_SQL = r"""
WITH t AS (
  SELECT *,
    trim(id) AS id_t,
    upper(Code) AS code_u,
    CASE WHEN Low_High IS NULL THEN NULL
         WHEN trim(replace(Low_High, ',', '')) = '' THEN []::VARCHAR[]
         ELSE regexp_split_to_array(trim(replace(Low_High, ',', '')), '\s+') END AS lh,
    CASE WHEN Latest_Price_Previous_Close IS NULL THEN NULL
         WHEN trim(replace(Latest_Price_Previous_Close, ',', '')) = '' THEN []::VARCHAR[]
         ELSE regexp_split_to_array(trim(replace(Latest_Price_Previous_Close, ',', '')),
                                    '\s+') END AS pt,
    try_strptime(upper(trim(Time_Date)), '%I:%M %p %d.%m.%Y') AS qdt,
    strptime(regexp_extract(source_file, '_([0-9]{14})_[0-9]+\.[^./]+$', 1),
             '%Y%m%d%H%M%S') AS cap
  FROM raw_quotes),
n AS (
  SELECT *,
    CASE WHEN regexp_full_match(lh[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(lh[1] AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(lh[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(lh[2] AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(pt[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(pt[1] AS DOUBLE) END AS price,
    timezone('America/New_York', qdt) AS qutc
  FROM t),
r AS (
  SELECT *,
    CASE WHEN NOT coalesce(regexp_full_match(id_t, '[+-]?[0-9]+'), false)
           OR coalesce(TRY_CAST(id_t AS BIGINT), 9223372036854775807) = 9223372036854775807 THEN 'bad_id'
         WHEN code_u IS NULL OR length(code_u) > 10 THEN 'bad_code'
         WHEN lh IS NULL OR len(lh) <> 2 OR low IS NULL OR high IS NULL THEN 'bad_low_high'
         WHEN qdt IS NULL THEN 'bad_time'
         WHEN NOT coalesce(qutc < timezone('UTC', cap), false) THEN 'future_time'
         WHEN NOT (qdt > TIMESTAMP '2020-01-01 00:00:00') THEN 'old_time'
         WHEN NOT coalesce(price > 0, false) THEN 'bad_price'
    END AS error_message
  FROM n)
"""

CLEAN_QUOTES_SQL = _PARSED_RAW_SQL + """
SELECT CAST(id_t AS BIGINT) + 1 AS row_id, qdt AS quote_dt, code_u AS comp_code, price,
  low AS low_price, high AS high_price, source_file, timezone('UTC', cap) AS captured_at
FROM r WHERE error_message IS NULL
"""

QUARANTINE_SQL = _PARSED_RAW_SQL + """
SELECT id, Name, Latest_Price_Previous_Close, Low_High, change, Time_Date, Code,
  source_file, date, error_message
FROM r WHERE error_message IS NOT NULL
"""
