"""Files of the layers as text: headered CSV copies of quote rows, and captured pages.

Jobs have written several column orders and sets over time, so values are bound by the
names in each file's header.  A file is one task's small piece of work; its records, which
may hold quoted commas and line breaks, are typed and compared as rows.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions import parsing as ps

CLEAN_COLUMNS = {"row_id": "bigint", "quote_dt": "timestamp_ntz", "comp_code": "string", "price": "double",
                 "low_price": "double", "high_price": "double"}
TEXT_COLUMNS = ["id", "Name", "Latest_Price_Previous_Close", "Low_High", "change", "Time_Date", "Code", "error_message"]
NAMES = [*CLEAN_COLUMNS, *TEXT_COLUMNS]


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record of each file, its values under the names of the file's header."""
    for batch in batches:
        for path, layer, body in zip(*(batch[name].to_pylist() for name in ("path", "layer", "body")), strict=True):
            wanted = CLEAN_COLUMNS if layer == "clean" else TEXT_COLUMNS
            # A file cut inside a quote has one value up to its end.
            csv.field_size_limit(max(len(body), csv.field_size_limit()))
            records = (record for record in csv.reader(io.StringIO(body, newline="")) if record)
            header = next(records, [])
            present = [name for name in wanted if name in header]
            rows = [{name: value or None for name, value in zip(header, record, strict=False) if name in present} for record in records]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(rows)), pa.array(range(1, len(rows) + 1), pa.int64()), pa.array([layer] * len(rows)),
                     pa.array([present] * len(rows), pa.list_(pa.string())),
                     *(pa.array([row.get(name) for row in rows], pa.string()) for name in NAMES)],
                    ["source_file", "row_no", "layer", "present", *NAMES])


def read_files(files: DataFrame) -> DataFrame:
    """Rows of CSV files (path, layer, body), typed; with ``present``, the listed columns a file has.

    An empty cell is null, and so is a value that isn't of its column's type.
    """
    schema = "source_file string, row_no bigint, layer string, present array<string>, " + ", ".join(f"`{name}` string" for name in NAMES)
    text = files.select("path", "layer", "body").mapInArrow(_records, schema)
    return text.withColumns({name: F.col(name).try_cast(kind) for name, kind in CLEAN_COLUMNS.items()})


INTEGER = re.compile(r"[+-]?[0-9]{1,18}")
NUMBER = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|nan|[+-]?inf", re.IGNORECASE)
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?")


def kind_of(value: str) -> str:
    """The narrowest type that a cell's text fits."""
    return ("bigint" if INTEGER.fullmatch(value) else "double" if NUMBER.fullmatch(value)
            else "timestamp_ntz" if TIME.fullmatch(value) else "string")


def _kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The columns in each file's header, with the types that their values fit."""
    for batch in batches:
        found = []
        for layer, body in zip(batch["layer"].to_pylist(), batch["body"].to_pylist(), strict=True):
            csv.field_size_limit(max(len(body), csv.field_size_limit()))
            records = (record for record in csv.reader(io.StringIO(body, newline="")) if record)
            header = next(records, [])
            kinds: list[set[str]] = [set() for _ in header]
            for record in records:
                for own, value in zip(kinds, record, strict=False):
                    if value:
                        own.add(kind_of(value))
            found += [(layer, name, place, sorted(own)) for place, (name, own) in enumerate(zip(header, kinds, strict=True))]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(part) for part in zip(*found, strict=True)][:3] + [
                pa.array([row[3] for row in found], pa.list_(pa.string()))], ["layer", "name", "place", "kinds"])


def infer_columns(files: DataFrame) -> DataFrame:
    """One row per layer: ``columns``, the name and type of every column that any of its files has.

    A type fits all values of all files: whole numbers and others are double, any other mix is
    text, and so is a column without values.  Columns stand where most files have them.
    """
    found = files.select("layer", "body").where("body is not null").mapInArrow(_kinds, "layer string, name string, place bigint, kinds array<string>")
    merged = found.groupBy("layer", "name").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("kinds")))).alias("kinds"),
                                                F.mode("place", True).alias("place"))
    kind = F.when(F.size("kinds") == 1, F.col("kinds")[0]).when(
        F.col("kinds") == F.array(F.lit("bigint"), F.lit("double")), "double").otherwise("string")
    column = F.struct("place", "name", kind.alias("type"))
    return merged.groupBy("layer").agg(F.transform(F.array_sort(F.collect_list(column)), lambda c: F.struct(
        c["name"].alias("name"), c["type"].alias("type"))).alias("columns"))


def _content(names: list[str]) -> Column:
    """The values of those of the columns that ``present`` lists, null and empty text alike."""
    return F.array(*[F.when(F.array_contains("present", name), F.coalesce(F.col(name).cast("string"), F.lit(""))) for name in names])


def _table_rows(rows: DataFrame, quotes: DataFrame, raw_quotes: DataFrame) -> DataFrame:
    """Different rows of the layers' tables for the files at hand, as their files would show them."""
    present = rows.groupBy("source_file", "layer").agg(F.first("present").alias("present"))
    tables = []
    for layer, table, names in (("clean", quotes, list(CLEAN_COLUMNS)), ("csv", raw_quotes, TEXT_COLUMNS[:-1])):
        own = table.select("source_file", *names).join(present.where(F.col("layer") == layer), "source_file")
        tables.append(own.select("source_file", _content(names).alias("content")))
    return tables[0].union(tables[1]).distinct()


def _file_rows(rows: DataFrame) -> DataFrame:
    return rows.withColumn("content", F.when(F.col("layer") == "clean", _content(list(CLEAN_COLUMNS)))
                           .when(F.col("layer") == "csv", _content(TEXT_COLUMNS[:-1])))


def check_files(rows: DataFrame, quotes: DataFrame, raw_quotes: DataFrame) -> DataFrame:
    """The files' rows with ``in_table``: whether the layer's table has such a row of that file.

    It is null for rejected rows, which have no table.
    """
    known = _table_rows(rows, quotes, raw_quotes).withColumn("known", F.lit(True))
    found = _file_rows(rows).join(known, ["source_file", "content"], "left")
    return found.select("source_file", "row_no", "layer", *NAMES,
                        F.when(F.col("layer") != "rejected", F.coalesce("known", F.lit(False))).alias("in_table"))


def missing_rows(rows: DataFrame, quotes: DataFrame, raw_quotes: DataFrame) -> DataFrame:
    """Table rows that their own file lacks, such as one cut short: source_file and values."""
    return _table_rows(rows, quotes, raw_quotes).join(_file_rows(rows), ["source_file", "content"], "left_anti")


def scan_pages(spark: SparkSession, folder: str, glob: str = "*.html") -> DataFrame:
    """Captured page files anywhere under a folder, each as one row: path, captured_at, html.

    ``path`` is that of the html layer, ``html/<site>_<stamp>_<page>.html``.
    """
    text = spark.read.option("wholetext", True).option("recursiveFileLookup", True).option("pathGlobFilter", glob).text(folder)
    name = F.regexp_extract(F.col("_metadata.file_path"), "[^/]+$", 0)
    return text.select(F.concat(F.lit("html/"), name).alias("path"), F.col("value").alias("html")).select(
        "path", ps.capture_stamp(F.col("path")).alias("captured_at"), "html")
