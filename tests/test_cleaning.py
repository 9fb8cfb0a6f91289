"""Cleaning and page extraction against SQL, worked cases and a stdlib parser."""

from __future__ import annotations

import datetime as dt
import re
from html.parser import HTMLParser

import pandas as pd
from compare import assert_same_rows
from duck_tables import duck

from quoteflow.functions import parsing as ps
from quoteflow.operators import cleaning as cl
from quoteflow.plans import runs
from quoteflow.schemas import RAW_QUOTES


def test_clean_and_quarantine_match_sql(spark, medium):
    con = duck(medium)
    assert_same_rows(runs.clean_raw_quotes(spark, medium).toPandas(),
                     con.execute(cl.CLEAN_QUOTES_SQL).df())
    assert_same_rows(runs.quarantine_quotes(spark, medium).toPandas(),
                     con.execute(cl.QUARANTINE_SQL).df())
    assert_same_rows(runs.parse_price_pair(spark, medium).toPandas(),
                     con.execute(ps.PRICE_PAIR_SQL).df())


def test_clean_plus_rejected_is_input(spark, medium):
    raw = spark.read.parquet(f"{medium}/raw_quotes.parquet")
    parsed = cl.parse_raw(raw)
    assert cl.clean_quotes(parsed).count() + cl.quarantine_quotes(parsed).count() == raw.count()


def test_worked_cleaning_cases(spark):
    base = {"id": "1", "Name": "ASD Inc.", "Latest_Price_Previous_Close": "10.10 9.52",
            "Low_High": "10.01 10.20", "change": "+0.58 +6.09%",
            "Time_Date": "04:15 PM 07.02.2020", "Code": "ASD",
            "source_file": "csv/date=20200207/site_20200207213100_1.csv", "date": "20200207"}
    changes = [({}, None), ({"id": "asd"}, "bad_id"), ({"Code": "1" * 19}, "bad_code"),
               ({"Latest_Price_Previous_Close": "asd"}, "bad_price"),
               ({"Latest_Price_Previous_Close": "1,234.50 1,200.00"}, None),
               ({"Low_High": "10.01"}, "bad_low_high"),
               ({"Time_Date": "04:15 PM 31.02.2020"}, "bad_time"),
               ({"Time_Date": "04:31 PM 07.02.2020"}, "future_time"),
               ({"Time_Date": "12:00 AM 01.01.2020"}, "old_time")]
    rows = [{**base, **c} for c, _ in changes]
    df = spark.createDataFrame(pd.DataFrame(rows)[RAW_QUOTES.fieldNames()], RAW_QUOTES)
    got = cl.parse_raw(df).select("Latest_Price_Previous_Close", "Time_Date", "Code", "id",
                                  "Low_High", "error_message").collect()
    assert [r.error_message for r in got] == [want for _, want in changes]
    clean = cl.clean_raw_quotes(df).orderBy("price").collect()
    assert (clean[0].row_id, clean[0].quote_dt, clean[0].comp_code, clean[0].price,
            clean[0].low_price, clean[0].high_price) == (
        2, dt.datetime(2020, 2, 7, 16, 15), "ASD", 10.10, 10.01, 10.20)
    assert clean[1].price == 1234.5


class _Table(HTMLParser):
    """Collects the quote table's header and body rows of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables, self.cur, self.cell, self.row, self.in_cell = [], None, None, None, False
        self.href = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.cur = {"rows": []}
        elif tag == "tr" and self.cur is not None:
            self.row = {"cells": [], "href": None}
        elif tag in ("td", "th") and self.row is not None:
            self.cell, self.in_cell = [], True
        elif tag == "br" and self.in_cell:
            self.cell.append(" ")
        elif tag == "a" and self.row is not None and self.row["href"] is None:
            self.row["href"] = dict(attrs).get("href")

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self.in_cell:
            self.row["cells"].append("".join(self.cell).strip())
            self.in_cell = False
        elif tag == "tr" and self.row is not None:
            self.cur["rows"].append(self.row)
            self.row = None
        elif tag == "table" and self.cur is not None:
            self.tables.append(self.cur)
            self.cur = None

    def handle_data(self, data):
        if self.in_cell:
            self.cell.append(data)


def _expected_rows(pages: pd.DataFrame) -> pd.DataFrame:
    out = []
    for rec in pages.itertuples():
        parser = _Table()
        parser.feed(rec.html)
        table = next((t for t in parser.tables
                      if t["rows"] and any("Latest Price" in c for c in t["rows"][0]["cells"])),
                     None)
        if table is None:
            continue
        heads = []
        for h in table["rows"][0]["cells"]:
            h = h.replace("+/-", "change").replace("%", "").replace(":", "")
            heads.append(h.replace(" ", "_").replace(".", "").rstrip("_"))
        name = rec.path.rsplit("/", 1)[1].rsplit(".", 1)[0]
        stamp = re.search(r"_(\d{14})_", name).group(1)
        for i, row in enumerate(table["rows"][1:]):
            if not row["href"]:
                continue
            cells = dict(zip(heads, row["cells"]))
            seg = row["href"].rstrip().rsplit("/", 1)[-1]
            out.append({"id": str(i), **{k: cells.get(k) for k in
                        ["Name", "Latest_Price_Previous_Close", "Low_High", "change",
                         "Time_Date"]},
                        "Code": seg.split("-", 1)[0].upper(),
                        "source_file": f"csv/date={stamp[:8]}/{name}.csv", "date": stamp[:8]})
    return pd.DataFrame(out)


def test_extraction_matches_stdlib_parser(spark, medium):
    pages = pd.read_parquet(f"{medium}/quote_pages.parquet")
    want = _expected_rows(pages)
    got = runs.extract_pages_to_raw(spark, medium).toPandas()
    assert len(want) > 0
    assert_same_rows(got, want)
