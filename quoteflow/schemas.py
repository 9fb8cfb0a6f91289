"""Column names, periods and schemas of every stored layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Averaging periods of the running indicators: N = 2, 4, ..., 1024.
PERIODS = [2 ** (i + 1) for i in range(10)]
# Move thresholds in percent for the ch_gt_T flags.
MOVE_THRESHOLDS = [10, 20, 40, 80]
# The five indicator families, in model-input order within one period.
FAMILIES = ["price", "high", "low", "jumpup", "jumpdown"]
ARRAY_COLUMNS = ["price_n", "high_n", "low_n", "jumpup_n", "jumpdown_n"]
FLAG_COLUMNS = ["ch_gt_10", "ch_gt_20", "ch_gt_40", "ch_gt_80"]

# Minutes behind a symbol's newest quote at which a quote is dropped.
LATE_MINUTES = 50
# Smallest valid price: one cent.
MIN_PRICE = 0.01

# Stored item names that differ from column names.
STORED_NAMES = {"ch_gt_10": "ch>10", "ch_gt_20": "ch>20", "ch_gt_40": "ch>40",
                "ch_gt_80": "ch>80", "is_start": "start", "is_end": "end"}

QUOTES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("quote_dt", T.TimestampNTZType()),
    T.StructField("comp_code", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
])
QUOTE_COLUMNS = [f.name for f in QUOTES.fields]

RAW_COLUMNS = ["id", "Name", "Latest_Price_Previous_Close", "Low_High", "change",
               "Time_Date", "Code", "source_file", "date"]
RAW_QUOTES = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

ARRAY10 = T.ArrayType(T.DoubleType())

FEATURES = T.StructType([
    T.StructField("comp_code", T.StringType()),
    T.StructField("quote_dt", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
    T.StructField("is_start", T.IntegerType()),
    T.StructField("is_end", T.IntegerType()),
    *[T.StructField(c, T.IntegerType()) for c in FLAG_COLUMNS],
    *[T.StructField(c, ARRAY10) for c in ARRAY_COLUMNS],
    T.StructField("source_file", T.StringType()),
    T.StructField("row_id", T.LongType()),
])
FEATURE_COLUMNS = [f.name for f in FEATURES.fields]

FEATURE_ITEMS = T.StructType([
    T.StructField("comp_code", T.StringType()),
    T.StructField("quote_dt", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("vals", T.MapType(T.StringType(), T.DoubleType())),
])

SIGNALS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("tick_dt", T.TimestampNTZType()),
    T.StructField("comp_code", T.StringType()),
    T.StructField("buy_action", T.DoubleType()),
    T.StructField("buy_price", T.DoubleType()),
    T.StructField("sell_price", T.DoubleType()),
])


def indicator_names() -> list[str]:
    """Flat indicator names in model-input order: price2, high2, ... jumpdown1024."""
    return [f"{fam}{n}" for n in PERIODS for fam in FAMILIES]


def stored_value_names() -> list[str]:
    """Every value name of a stored feature item, under its stored name."""
    base = ["price", "high_price", "low_price", "scale", "start", "end",
            "ch>10", "ch>20", "ch>40", "ch>80"]
    return base + indicator_names()
