"""CSV copies and page files of the layers, on made-up files and the stored ones."""

from __future__ import annotations

import datetime as dt

from quoteflow.plans import runs
from quoteflow.sources import csv_layers
from quoteflow.sources import tables as tb

CLEAN = "clean/date=20230705/site_20230705133117_0.csv"
RAW = "csv/date=20231019/site_20231019143101_1.csv"
FILES = [
    (CLEAN, "clean", "comp_code,extra,quote_dt,price,high_price,low_price,row_id\r\nABC,x,2023-07-05 09:13:00,nan,2.5,,1\r\nDEF,x,soon,1.0,2,3,two\r\n"),
    (RAW, "csv", 'id,Code,Name\n0,ABC,"A ""B"", C\nD"\n\n0,ABC,other\n'),
    ("rejected/date=1/a_20230705133117_0.csv", "rejected", "id,error_message\r\n7, bad \r\n"),
    ("clean/date=1/b_20230705133117_0.csv", "clean", "row_id\r\n"), ("clean/date=1/c_20230705133117_0.csv", "clean", ""),
]


def test_columns_bind_by_name(spark):
    quotes = spark.createDataFrame([(1, dt.datetime(2023, 7, 5, 9, 13), "ABC", float("nan"), None, 2.5, CLEAN), (9, None, "GONE", 1.0, 1.0, 1.0, CLEAN)],
                                   "row_id long, quote_dt timestamp_ntz, comp_code string, price double, low_price double, high_price double, source_file string")
    raw = spark.createDataFrame([("0", 'A "B", C\nD', "not in this file", None, None, None, "ABC", RAW)],
                                "id string, Name string, Latest_Price_Previous_Close string, Low_High string, change string, Time_Date string, Code string, source_file string")
    rows = csv_layers.read_files(spark.createDataFrame(FILES, "path string, layer string, body string"))
    found = {(r.layer, r.row_no): r for r in csv_layers.check_files(rows, quotes, raw).collect()}
    assert {key: r.in_table for key, r in found.items()} == {("clean", 1): True, ("clean", 2): False, ("csv", 1): True, ("csv", 2): False, ("rejected", 1): None}
    second = found["clean", 2]
    assert (second.comp_code, second.quote_dt, second.row_id, second.low_price) == ("DEF", None, None, 3.0)
    assert found["rejected", 1].error_message == " bad "
    assert [r.content[2] for r in csv_layers.missing_rows(rows, quotes, raw).collect()] == ["GONE"]


def test_most_stored_copies_equal_their_tables(spark, small):
    counts = {r.in_table: r["count"] for r in runs.scan_quotes_csv(spark, small).groupBy("in_table").count().collect()}
    assert counts[True] > 20 * counts.get(False, 0)


def test_page_files_are_scanned_whole(spark, small, tmp_path):
    pages = tb.quote_pages(spark, small).limit(3).collect()
    for number, page in enumerate(pages):
        folder = tmp_path / str(number)
        folder.mkdir()
        (folder / page.path.rpartition("/")[2]).write_text(page.html, encoding="utf-8", newline="")
    found = csv_layers.scan_pages(spark, str(tmp_path)).collect()
    assert {(r.path, r.captured_at, r.html) for r in found} == {(p.path, p.captured_at, p.html) for p in pages}


def test_file_cut_inside_a_quote(spark):
    """Made up: the open value is longer than the reader's usual limit."""
    files = spark.createDataFrame([(RAW, "csv", 'id,Name\n0,"' + "long\n" * 100_000)], "path string, layer string, body string")
    row, = csv_layers.read_files(files).collect()
    assert (row.id, len(row.Name)) == ("0", 500_000)
