"""What became of every raw and clean quote on its way to the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators import cleaning as cl
from quoteflow.operators import prepare as pr


def raw_fates(raw: DataFrame) -> DataFrame:
    """Raw rows by capture date and the check that they fail, or 'passed'."""
    return cl.parse_raw(raw).select(F.lit("raw").alias("layer"), F.col("date").alias("capture_date"),
                                    F.coalesce("error_message", F.lit("passed")).alias("fate"), F.lit(1).cast("long").alias("rows"))


def clean_fates(quotes: DataFrame, features: DataFrame) -> DataFrame:
    """Clean rows by capture date and what happened to them on the way to ``features``.

    Copies of a row are 'repeat' but for one, whose fate is its own.
    """
    row = ["source_file", "row_id"]
    once = quotes.groupBy(*row).agg(F.count("*").alias("copies"), *[F.first(name).alias(name) for name in quotes.columns if name not in row])
    stored = features.select(*row, F.lit(True).alias("stored"))
    on_time = pr.drop_late_quotes(pr.prepare_quotes(quotes)).select(*row, F.lit(True).alias("on_time"))
    fate = (F.when(F.coalesce(F.length("comp_code"), F.lit(0)) == 0, "no_symbol").when(~pr.valid_price(F.col("price")), "bad_price")
            .when(F.col("on_time").isNull(), "late").when(F.col("stored").isNull(), "replaced").otherwise("feature"))
    fates = F.array(F.struct(fate.alias("fate"), F.lit(1).cast("long").alias("rows")),
                    F.struct(F.lit("repeat").alias("fate"), (F.col("copies") - 1).alias("rows")))
    return once.join(stored, row, "left").join(on_time, row, "left").select(
        F.lit("clean").alias("layer"), F.date_format("captured_at", "yyyyMMdd").alias("capture_date"), F.explode(fates).alias("f")).select(
        "layer", "capture_date", "f.fate", "f.rows").where("rows > 0")


def layer_quality_report(raw: DataFrame, quotes: DataFrame, features: DataFrame) -> DataFrame:
    """Rows of each layer, capture date and fate, and their share of that layer's day."""
    counts = raw_fates(raw).union(clean_fates(quotes, features)).groupBy("layer", "capture_date", "fate").agg(F.sum("rows").alias("n_rows"))
    day = F.sum("n_rows").over(Window.partitionBy("layer", "capture_date"))
    return counts.withColumn("share", F.col("n_rows") / day)
