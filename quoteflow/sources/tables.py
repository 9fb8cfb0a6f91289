"""Reading the stored tables of a pipeline folder.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  Reads go
through ``spark.read.parquet`` so that filters and projections reach the
scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quoteflow.session import ensure_utc


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored table by name."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "quotes")


def raw_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_quotes")


def quote_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "quote_pages")


def quote_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "quote_files")


def process_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "process_log")


def feature_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feature_store")


def legacy_feature_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "legacy_feature_docs")


def symbol_renames(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "symbol_renames")


def strategy_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "strategy_signals")


def job_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "job_logs")
