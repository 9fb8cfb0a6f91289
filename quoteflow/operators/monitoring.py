"""File bookkeeping and pipeline monitoring over listings and job logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import parsing as ps

LAYERS = ["html", "csv", "rejected", "clean"]
RECENT_DAYS = 7
PENDING_FILES = 4
# New York hours whose previous hour must hold a captured page.
CHECK_HOURS = list(range(10, 19))
SAMPLING_JOB = "hist_simulator"
# A printed sample series: a symbol line, then a line holding a JSON array.
SYMBOL_LOW, SYMBOL_HIGH = "AAA", "ZZZ"
ERROR_PREFIXES = ["[ERROR]", "Traceback"]


def _as_of_row(files: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """One-row frame holding as_of (default: the newest modification time)."""
    if as_of is not None:
        return files.sparkSession.range(1).select(F.lit(as_of).cast("timestamp").alias("_as_of"))
    return files.agg(F.max("modified_at").alias("_as_of"))


def recent_files(files: DataFrame, layer: str | None = None,
                 as_of: dt.datetime | None = None, days: int = RECENT_DAYS) -> DataFrame:
    """Files modified fewer than ``days`` calendar days (UTC) before as_of."""
    if layer is not None:
        files = files.filter(F.col("layer") == layer)
    joined = files.crossJoin(F.broadcast(_as_of_row(files, as_of)))
    age = F.datediff(F.to_date("_as_of"), F.to_date("modified_at"))
    return (joined.filter((age >= 0) & (age < days) & (F.col("modified_at") <= F.col("_as_of")))
            .select(*files.columns))


def _after_layer(path):
    return F.regexp_replace(path, r"^[^/]*/", "")


def unprocessed_files(files: DataFrame, log: DataFrame) -> DataFrame:
    """Inputs without an output: raw files not cleaned or rejected, clean files
    not in the process log, pages without a raw file.  '.part' objects are
    ignored."""
    real = files.filter(~F.col("path").endswith(".part"))
    outputs = (real.filter(F.col("layer").isin("clean", "rejected"))
               .select(_after_layer(F.col("path")).alias("_name")).distinct())
    raw_stems = (real.filter(F.col("layer") == "csv")
                 .select(ps.capture_stem(F.col("path")).alias("_stem")).distinct())
    logged = log.select(F.col("obj_key").alias("path")).distinct()
    csv = (real.filter(F.col("layer") == "csv")
           .withColumn("_name", _after_layer(F.col("path")))
           .join(outputs, "_name", "left_anti"))
    clean = real.filter(F.col("layer") == "clean").join(logged, "path", "left_anti")
    html = (real.filter(F.col("layer") == "html")
            .withColumn("_stem", ps.capture_stem(F.col("path")))
            .join(raw_stems, "_stem", "left_anti"))
    cols = ["path", "layer", "captured_at"]
    return csv.select(*cols).unionByName(clean.select(*cols)).unionByName(html.select(*cols))


def oldest_pending(pending: DataFrame, n: int = PENDING_FILES) -> DataFrame:
    """The n oldest pending clean files by capture time, ranked from 1.

    A top-n (each partition keeps its n best before a final merge), so no
    full sort of the listing happens.
    """
    top = (pending.filter(F.col("layer") == "clean")
           .orderBy("captured_at", "path").limit(n))
    return top.select(F.row_number().over(Window.orderBy("captured_at", "path")).alias("rank"),
                      "path", "captured_at")


def missing_captures(pages: DataFrame, hours: list[int] | None = None) -> DataFrame:
    """Weekday New York check hours whose previous hour has no captured page.

    Checks run over every weekday between the first and last capture dates
    (New York).  A page counts for the check that ends the hour it was taken
    in, so pages are counted per hour bucket and joined to the check grid,
    whose size is bounded by the calendar.
    """
    hours = hours or CHECK_HOURS
    wall = F.from_utc_timestamp("captured_at", ps.QUOTE_ZONE).cast("timestamp_ntz")
    stamped = pages.select(wall.alias("_wall"))
    counts = (stamped.groupBy((F.date_trunc("hour", "_wall").cast("timestamp_ntz")
                               + F.expr("INTERVAL 1 HOUR")).alias("check_dt"))
              .agg(F.count(F.lit(1)).alias("pages_in_prev_hour")))
    span = stamped.agg(F.min(F.to_date("_wall")).alias("_d0"), F.max(F.to_date("_wall")).alias("_d1"))
    days = span.select(F.explode(F.sequence("_d0", "_d1")).alias("_day")).filter(
        ~F.dayofweek("_day").isin(1, 7))
    checks = days.select(F.explode(F.array(*[
        F.make_timestamp_ntz(F.year("_day"), F.month("_day"), F.dayofmonth("_day"),
                             F.lit(h), F.lit(0), F.lit(0)) for h in hours])).alias("check_dt"))
    joined = checks.join(counts, "check_dt", "left")
    return (joined.filter(F.col("pages_in_prev_hour").isNull())
            .select("check_dt", F.lit(0).cast("long").alias("pages_in_prev_hour")))


def empty_layer_alerts(files: DataFrame, feature_rows: DataFrame,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """Recent-file counts of each layer plus the feature row count; alert on 0."""
    recent = recent_files(files, as_of=as_of).groupBy("layer").agg(
        F.count(F.lit(1)).alias("n_recent"))
    spark = files.sparkSession
    expected = spark.createDataFrame([(x,) for x in LAYERS], "layer string")
    per_layer = expected.join(recent, "layer", "left").select(
        "layer", F.coalesce("n_recent", F.lit(0)).cast("long").alias("n_recent"))
    feats = feature_rows.agg(F.count(F.lit(1)).cast("long").alias("n_recent")).select(
        F.lit("features").alias("layer"), "n_recent")
    return per_layer.unionByName(feats).withColumn("alert", F.col("n_recent") == 0)


_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# A whole line that is a JSON array of numbers and nothing else; long arrays take no stack.
NUMBER_ARRAY = rf"^\[\s*+(?:{_NUMBER}\s*+(?:,\s*+{_NUMBER}\s*+)*+)?\]$"


def latest_log_stream(logs: DataFrame, job: str = SAMPLING_JOB) -> DataFrame:
    """The stream of ``job`` with the newest line; ties go to the greatest name."""
    streams = (logs.filter(F.col("log_stream").contains(f"_{job}/"))
               .groupBy("log_stream").agg(F.max("event_ts").alias("last_ts")))
    return streams.orderBy(F.desc("last_ts"), F.desc("log_stream")).limit(1)


def series_from_logs(logs: DataFrame) -> DataFrame:
    """Sample price series printed in logs: a symbol line, then an array line.

    Per stream, in (event_ts, message) order on trimmed lines, a symbol line
    is exactly three characters between 'AAA' and 'ZZZ'.  An array line
    (starting '[') pairs with the latest symbol line before it when no other
    array line came between; unparsable arrays drop their pair, and the last
    pair per symbol wins.
    """
    text = ps.strip_blanks(F.col("message"))
    lines = logs.select("log_stream", "event_ts", "message", text.alias("_t"))
    order = Window.partitionBy("log_stream").orderBy("event_ts", "message")
    lines = lines.withColumn("_pos", F.row_number().over(order))
    is_sym = (F.length("_t") == 3) & (F.col("_t") >= SYMBOL_LOW) & (F.col("_t") <= SYMBOL_HIGH)
    is_arr = F.col("_t").startswith("[")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumns({
        "_sym_pos": F.max(F.when(is_sym, F.col("_pos"))).over(before),
        "_arr_pos": F.max(F.when(is_arr, F.col("_pos"))).over(before),
        "_sym": F.last(F.when(is_sym, F.col("_t")), ignorenulls=True).over(before),
        "_is_arr": is_arr,
    })
    pairs = lines.filter(F.col("_is_arr") & F.col("_sym_pos").isNotNull()
                         & (F.col("_arr_pos").isNull() | (F.col("_arr_pos") < F.col("_sym_pos"))))
    parsed = pairs.select("log_stream", F.col("_sym").alias("comp_code"), "_pos",
                          F.when(F.col("_t").rlike(NUMBER_ARRAY), F.from_json("_t", "array<double>")).alias("series"))
    parsed = parsed.filter(F.col("series").isNotNull())
    return parsed.groupBy("log_stream", "comp_code").agg(
        F.max_by("series", "_pos").alias("series"))


def sample_quotes_report(logs: DataFrame, job: str = SAMPLING_JOB) -> DataFrame:
    """Series printed by the newest stream of the sampling job."""
    newest = latest_log_stream(logs, job).select("log_stream")
    return (series_from_logs(logs.join(F.broadcast(newest), "log_stream", "left_semi"))
            .select("comp_code", "series"))


def error_lines(logs: DataFrame) -> DataFrame:
    """Error lines with their job: the stream name between the first '_' and '/'."""
    text = ps.strip_blanks(F.col("message"))
    is_error = F.lit(False)
    for prefix in ERROR_PREFIXES:
        is_error = is_error | text.startswith(prefix)
    job = F.regexp_extract("log_stream", r"^[^_/]*_([^/]*)/", 1)
    return logs.filter(is_error).select(job.alias("job"), "event_ts")


def hourly_errors(errors: DataFrame) -> DataFrame:
    """Error count per job and tumbling UTC hour."""
    return (errors.groupBy("job", F.window("event_ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_errors"))
            .select("job", F.col("w.start").alias("window_start"), "n_errors"))


# Reference SQL (DuckDB) over the stored tables.
RECENT_FILES_SQL = """
WITH a AS (SELECT max(modified_at) AS as_of FROM quote_files)
SELECT f.* FROM quote_files f, a
WHERE CAST(a.as_of AS DATE) - CAST(f.modified_at AS DATE) BETWEEN 0 AND 6
  AND f.modified_at <= a.as_of
"""

UNPROCESSED_FILES_SQL = r"""
WITH real AS (SELECT * FROM quote_files WHERE NOT ends_with(path, '.part')),
outs AS (SELECT DISTINCT regexp_replace(path, '^[^/]*/', '') AS name FROM real
         WHERE layer IN ('clean', 'rejected')),
stems AS (SELECT DISTINCT regexp_extract(path, '([^/]+_[0-9]{14}_[0-9]+)\.[^./]+$', 1) AS stem
          FROM real WHERE layer = 'csv')
SELECT path, layer, captured_at FROM real
WHERE layer = 'csv' AND regexp_replace(path, '^[^/]*/', '') NOT IN (SELECT name FROM outs)
UNION ALL
SELECT path, layer, captured_at FROM real
WHERE layer = 'clean' AND path NOT IN (SELECT obj_key FROM process_log)
UNION ALL
SELECT path, layer, captured_at FROM real
WHERE layer = 'html'
  AND regexp_extract(path, '([^/]+_[0-9]{14}_[0-9]+)\.[^./]+$', 1) NOT IN (SELECT stem FROM stems)
"""

LATEST_LOG_STREAM_SQL = """
SELECT log_stream, max(event_ts) AS last_ts FROM job_logs
WHERE contains(log_stream, '_hist_simulator/')
GROUP BY log_stream ORDER BY last_ts DESC, log_stream DESC LIMIT 1
"""

HOURLY_ERRORS_SQL = r"""
SELECT regexp_extract(log_stream, '^[^_/]*_([^/]*)/', 1) AS job,
  time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start, count(*) AS n_errors
FROM job_logs
WHERE starts_with(regexp_replace(message, '^\s+', ''), '[ERROR]')
   OR starts_with(regexp_replace(message, '^\s+', ''), 'Traceback')
GROUP BY ALL
"""
