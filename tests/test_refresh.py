"""Page extraction, and the refresh from page files to feature rows."""

from __future__ import annotations

import collections
import html

import pytest
from pyspark.sql import functions as F

from quoteflow.functions import parsing as ps
from quoteflow.operators import extract as ex
from quoteflow.plans import refresh
from quoteflow.session import new_work_dir
from quoteflow.sources import tables as tb

#: Made-up page text with references by name and number, wrong ones too.
REFERENCES = ["L&#8217;Or&eacute;al &euro;", "a & b;c &amp;lt; &nope; &#128; &#x1F600; &#0; &#xD800; &NotEqualTilde; &;", "plain", "&amp;", ""]

HEADER = "<th>Name</th><th></th><th>Latest Price<br>Previous Close</th><th></th><th>Low<br/>High</th><th>Name</th>"
#: Made-up pages: attributes and tags in all forms, tables cut short, news that only quote the header.
PAGES = {
    "single quotes and upper case": f"""<TABLE CLASS='q'><THEAD><TR>{HEADER}</TR></THEAD><TBODY>
        <TR><TD><A title="x" HREF='/stocks/abc-stock'>A &amp; B</A></TD><TD>-</TD><TD>1.5<BR>2</TD><TD></TD><TD>1<BR>2</TD><TD>other</TD></TR></TBODY></TABLE>""",
    "no header group": f"<table><tr>{HEADER}</tr><tr><td><a href=/stocks/abc-stock>A &amp; B</a><td>-</td><td>1.5<br>2</td><td></td><td>1<br>2</td></tr></table>",
    "news first": f"""<table><tr><td>Latest Price news</td></tr></table><table><thead><tr>{HEADER}</tr></thead>
        <tr><td><a href="/stocks/abc-stock">A &#38; B</a></td><td/><td>1.5<br>2</td><td></td><td>1<br>2</td></tr></table>""",
    "cut short": f"<table><thead><tr>{HEADER}</tr></thead><tbody><tr><td><a href='/x-y'>A",
    "only news": "<table><tr><td>Latest Price</td></tr></table>",
    "long and broken": "<table>" + "<tr><td>" * 200_000,
    "empty": "",
    "none": None,
}


def test_references_are_decoded_as_by_browsers(spark):
    texts = spark.createDataFrame([(text,) for text in [*REFERENCES, None]], "text string")
    for row in texts.select("text", ps.decode_entities(F.col("text")).alias("decoded")).collect():
        assert row.decoded == (None if row.text is None else html.unescape(row.text))


@pytest.mark.parametrize("name", PAGES)
def test_quote_table_of_any_page(spark, name):
    pages = spark.createDataFrame([("html/site_20240102150000_1.html", None, PAGES[name])], "path string, captured_at timestamp, html string")
    rows = [(r.id, r.Name, r.Code, r.Latest_Price_Previous_Close, r.Low_High, r.change) for r in ex.extract_quote_table(pages).collect()]
    good = list(PAGES)[:3]
    assert rows == ([("0", "A & B", "ABC", "1.5 2", "1 2", None)] if name in good else [])


def rounded(value):
    """Running indicators differ in their last digits with where a run starts."""
    return [rounded(part) for part in value] if isinstance(value, list | tuple) else round(value, 5) + 0.0 if isinstance(value, float) else value


def counted(rows) -> collections.Counter:
    return collections.Counter(str(rounded(tuple(row))) for row in rows.select(sorted(rows.columns)).collect())


@pytest.fixture(scope="module")
def pages(spark, small):
    return tb.read_table(spark, small, "page_files")


@pytest.fixture(scope="module")
def whole_run(spark, small, pages):
    folder = new_work_dir(spark, "refresh")
    refresh.import_items(tb.feature_store(spark, small), folder)
    return folder, counted(refresh.refresh(pages, folder))


def test_a_run_that_breaks_off_leaves_no_trace(spark, small, pages, whole_run, monkeypatch):
    """Every write of a run fails once, before or after its rows are stored."""
    folder = new_work_dir(spark, "refresh")
    refresh.import_items(tb.feature_store(spark, small), folder)
    before = counted(refresh.read_layer(spark, folder, "features"))
    store = refresh._store
    for broken in ["csv", "clean", "features", "files"]:
        def fail(rows, folder, layer, run):
            store(rows, folder, layer, run)
            if layer == broken:
                raise OSError("made to fail")

        monkeypatch.setattr(refresh, "_store", fail)
        with pytest.raises(OSError, match="made to fail"):
            refresh.refresh(pages, folder)
        assert counted(refresh.read_layer(spark, folder, "features")) == before
    monkeypatch.setattr(refresh, "_store", store)
    assert counted(refresh.refresh(pages, folder)) == whole_run[1]
    assert refresh.read_layer(spark, folder, "csv").count() == refresh.read_layer(spark, whole_run[0], "csv").count()
