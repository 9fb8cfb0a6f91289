"""Weekly refresh: captured page files to stored feature rows, in one committed run.

A run reads the pages that no earlier run has taken and writes all layers under one folder:
raw rows, rows without a link, clean quotes, rejected rows and feature rows, each by capture
or quote date, then each symbol's newest feature row and the list of its files.  The run counts
from its last write on, a commit of a single row.  Readers look only at committed runs, so they
never see half of one, and a run that breaks off anywhere is simply done again.

Each symbol goes on from its newest feature row, which a run finds in the one before it and not
in the whole history.  Taking files in several runs, older captures first, therefore gives the
rows of a single run.  One refresh of a folder may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.operators import cleaning as cl
from quoteflow.operators import extract as ex
from quoteflow.operators import features as fe
from quoteflow.operators import store as st
from quoteflow.schemas import FEATURES, QUOTES, RAW_COLUMNS, RAW_QUOTES
from quoteflow.sources import layers

REJECTED = T.StructType([*RAW_QUOTES.fields, T.StructField("error_message", T.StringType())])
#: The layers of a folder with the columns that readers get.
LAYERS = {
    "csv": RAW_QUOTES,
    "no_link": REJECTED,
    "clean": QUOTES,
    "rejected": REJECTED,
    "features": FEATURES,
    "newest": FEATURES,
    "files": T.StructType([T.StructField("source_file", T.StringType())]),
}
COMMITS = T.StructType([T.StructField("run", T.StringType()), T.StructField("number", T.LongType())])


def _store(rows: DataFrame, folder: str, layer: str, run: str) -> None:
    """Write one run's rows of a layer, by date where they have one."""
    by = ["date", "run"] if "date" in rows.columns else ["run"]
    layers.cluster_for_write(rows.withColumn("run", F.lit(run)), by[0]).write.mode("append").partitionBy(*by).parquet(f"{folder}/{layer}")


def _commit(spark: SparkSession, folder: str, run: str, number: int) -> None:
    spark.createDataFrame([(run, number)], COMMITS).coalesce(1).write.mode("append").parquet(f"{folder}/commits")


def _rows(spark: SparkSession, folder: str, layer: str) -> DataFrame:
    """All rows of a layer with their run, of unfinished runs too."""
    return layers.read_layer(spark, f"{folder}/{layer}", T.StructType([*LAYERS[layer].fields, T.StructField("run", T.StringType())]))


def _last_commit(spark: SparkSession, folder: str) -> tuple[str | None, int]:
    last = layers.read_layer(spark, f"{folder}/commits", COMMITS).agg(F.max(F.struct("number", "run")).alias("last")).first().last
    return (last.run, last.number) if last else (None, 0)


def read_layer(spark: SparkSession, folder: str, layer: str) -> DataFrame:
    """A layer's rows from the committed runs; of feature rows with one key the last written."""
    commits = layers.read_layer(spark, f"{folder}/commits", COMMITS)
    rows = _rows(spark, folder, layer).join(F.broadcast(commits), "run")
    if layer == "newest":
        rows = rows.where(F.col("run").eqNullSafe(F.lit(_last_commit(spark, folder)[0])))
    elif layer == "features":
        others = [name for name in FEATURES.fieldNames() if name not in ("comp_code", "quote_dt")]
        rows = (rows.groupBy("comp_code", "quote_dt").agg(F.max_by(F.struct(*others), "number").alias("row"))
                .select("comp_code", "quote_dt", "row.*"))
    return rows.select(*LAYERS[layer].fieldNames())


def _newest(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy("comp_code").agg(F.max_by(F.struct(*FEATURES.fieldNames()), "quote_dt").alias("row"))
    return newest.select("row.*")


def import_items(items: DataFrame, folder: str) -> None:
    """Take stored feature items over as the folder's first run."""
    spark, run = items.sparkSession, uuid.uuid4().hex
    rows = st.seed_features(items.dropDuplicates(["comp_code", "quote_dt"])).where("price is not null")
    _store(rows.withColumn("date", F.date_format("quote_dt", "yyyyMMdd")), folder, "features", run)
    _store(_newest(_rows(spark, folder, "features").where(F.col("run") == run)), folder, "newest", run)
    _commit(spark, folder, run, _last_commit(spark, folder)[1] + 1)


def refresh(pages: DataFrame, folder: str) -> DataFrame:
    """Take all pages (path, captured_at, html) that no run has taken; returns the new feature rows.

    Files whose name isn't that of a capture are left out.
    """
    spark, run = pages.sparkSession, uuid.uuid4().hex
    before, number = _last_commit(spark, folder)

    def written(layer: str) -> DataFrame:
        return _rows(spark, folder, layer).where(F.col("run") == run).select(*LAYERS[layer].fieldNames())

    named = pages.withColumn("source_file", ex.raw_file_name(F.col("path"))).where("source_file is not null")
    todo = named.join(read_layer(spark, folder, "files"), "source_file", "left_anti")
    rows = ex.extract_rows(todo).persist(StorageLevel.MEMORY_AND_DISK)
    _store(rows.where("Code is not null").select(*RAW_COLUMNS), folder, "csv", run)
    _store(rows.where("Code is null").select(*RAW_COLUMNS, F.lit("no_link").alias("error_message")), folder, "no_link", run)
    rows.unpersist()

    parsed = cl.parse_raw(written("csv"))
    clean = cl.clean_quotes(parsed)
    _store(clean.withColumn("date", F.date_format("captured_at", "yyyyMMdd")), folder, "clean", run)
    _store(cl.quarantine_quotes(parsed), folder, "rejected", run)

    newest = _rows(spark, folder, "newest").where(F.col("run").eqNullSafe(F.lit(before))).select(*FEATURES.fieldNames())
    features = fe.build_features(written("clean"), state=newest)
    _store(features.withColumn("date", F.date_format("quote_dt", "yyyyMMdd")), folder, "features", run)
    _store(_newest(newest.union(written("features"))), folder, "newest", run)
    _store(todo.select("source_file").distinct(), folder, "files", run)
    _commit(spark, folder, run, number + 1)
    return written("features")
