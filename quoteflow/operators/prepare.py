"""Row-level preparation of clean quotes before the indicator scan.

All of these are narrow, codegen-friendly column expressions or one window
per symbol; none needs Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.day_windows import with_running
from quoteflow.schemas import LATE_MINUTES, MIN_PRICE, QUOTE_COLUMNS

ARRIVAL_ORDER = ["captured_at", "source_file", "row_id"]
TIME_ORDER = ["quote_dt", "captured_at", "source_file", "row_id"]


def is_finite(col: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return (col.isNotNull() & ~F.isnan(col)
            & (col != F.lit(float("inf"))) & (col != F.lit(float("-inf"))))


def valid_price(col: Column) -> Column:
    return is_finite(col) & (col >= F.lit(MIN_PRICE))


def filter_min_price(quotes: DataFrame) -> DataFrame:
    """Drop quotes below one cent; NaN, null and infinite prices go too."""
    return quotes.filter(valid_price(F.col("price")))


def repaired_high(price: Column, high: Column) -> Column:
    bad = (high.isNull() | F.isnan(high) | (high < F.lit(MIN_PRICE))
           | (high < price) | (high > price * 2))
    return F.when(bad, price).otherwise(high)


def repaired_low(price: Column, low: Column) -> Column:
    bad = (low.isNull() | F.isnan(low) | (low < F.lit(MIN_PRICE))
           | (low < price / 2) | (low > price))
    return F.when(bad, price).otherwise(low)


def repair_high_low(quotes: DataFrame) -> DataFrame:
    """Replace an implausible high or low with the quote price.

    High must lie in [p, 2p] and low in [p/2, p], both at least one cent.
    """
    p = F.col("price")
    return quotes.withColumns({
        "high_price": repaired_high(p, F.col("high_price")),
        "low_price": repaired_low(p, F.col("low_price")),
    })


def prepare_quotes(quotes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Quotes the indicator scan accepts: a symbol, a finite price of at least
    one cent, repaired high and low.  With ``dedupe`` a row read twice
    (same ``source_file`` and ``row_id``) is kept once; the keyed scan does
    that itself, so it passes ``dedupe=False``.
    """
    df = quotes.select(*QUOTE_COLUMNS).filter(
        F.col("comp_code").isNotNull() & (F.length("comp_code") > 0))
    df = repair_high_low(filter_min_price(df))
    if dedupe:
        df = df.dropDuplicates(["source_file", "row_id"])
    return df


def session_flags(quotes: DataFrame) -> DataFrame:
    """is_start for quotes at or before the 9 o'clock hour, is_end from 16."""
    hour = F.hour("quote_dt")
    return quotes.withColumns({
        "is_start": (hour <= 9).cast("int"),
        "is_end": (hour >= 16).cast("int"),
    })


def drop_late_quotes(prepared: DataFrame, minutes: int = LATE_MINUTES) -> DataFrame:
    """Drop a quote ``minutes`` or more behind its own symbol's newest quote.

    Lateness is judged per symbol in arrival order, against the largest
    ``quote_dt`` of the symbol's earlier arrivals, so a slow symbol never
    loses rows because of a fast one (unlike a global watermark).  The
    newest accepted time equals the running maximum over all earlier
    arrivals, because neither a dropped nor a late row can raise it.
    """
    rows = with_running(prepared, ARRIVAL_ORDER, "captured_at", largest={"_newest": F.col("quote_dt")})
    newest = F.col("_newest")
    late = newest.isNotNull() & (
        F.col("quote_dt") <= newest - F.expr(f"INTERVAL {int(minutes)} MINUTES"))
    return rows.filter(~late).drop("_newest")


# Reference SQL (DuckDB) for the row-level steps, over the stored tables.
PREPARED_QUOTES_SQL = """
prepared AS (
  SELECT row_id, quote_dt, comp_code, price,
    CASE WHEN low_price IS NULL OR isnan(low_price) OR low_price < 1e-2
              OR low_price < price / 2 OR low_price > price THEN price ELSE low_price END
      AS low_price,
    CASE WHEN high_price IS NULL OR isnan(high_price) OR high_price < 1e-2
              OR high_price < price OR high_price > 2 * price THEN price ELSE high_price END
      AS high_price,
    source_file, captured_at
  FROM quotes
  WHERE length(comp_code) > 0 AND isfinite(price) AND price >= 1e-2
  QUALIFY row_number() OVER (PARTITION BY source_file, row_id ORDER BY captured_at) = 1
)"""

MIN_PRICE_FILTER_SQL = """
SELECT * FROM quotes WHERE isfinite(price) AND price >= 1e-2
"""

HIGH_LOW_REPAIR_SQL = """
SELECT source_file, row_id, comp_code, quote_dt, price,
  CASE WHEN low_price IS NULL OR isnan(low_price) OR low_price < 1e-2
            OR low_price < price / 2 OR low_price > price THEN price ELSE low_price END
    AS low_price,
  CASE WHEN high_price IS NULL OR isnan(high_price) OR high_price < 1e-2
            OR high_price < price OR high_price > 2 * price THEN price ELSE high_price END
    AS high_price
FROM quotes WHERE isfinite(price) AND price >= 1e-2
"""

SESSION_FLAGS_SQL = """
SELECT source_file, row_id, quote_dt,
  CAST(hour(quote_dt) <= 9 AS INTEGER) AS is_start,
  CAST(hour(quote_dt) >= 16 AS INTEGER) AS is_end
FROM quotes
"""

LATE_QUOTE_FILTER_SQL = "WITH" + PREPARED_QUOTES_SQL + """,
newest AS (
  SELECT *, max(quote_dt) OVER (PARTITION BY comp_code
      ORDER BY captured_at, source_file, row_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_newest
  FROM prepared)
SELECT row_id, quote_dt, comp_code, price, low_price, high_price, source_file, captured_at
FROM newest
WHERE prev_newest IS NULL OR quote_dt > prev_newest - INTERVAL 50 MINUTE
"""
