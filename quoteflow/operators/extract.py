"""Captured pages to raw quote rows.

A page's quote table is the first ``<table>`` whose header holds
'Latest Price'.  Pages are split at the ends of their tables; header, rows and
cells are cut out with regular expressions whose time grows with the page
alone, as native column expressions.  Tags may be in either case, attributes in
either kind of quotes, and headers may repeat.  A page without such a table, or
one that is cut short within it, gives no rows.  Nested tables are not
supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import parsing as ps
from quoteflow.schemas import RAW_COLUMNS

QUOTE_TABLE_MARKER = "Latest Price"
TABLE = r"(?is)<table\b[^>]*>(.*)$"
HEADER = r"(?is)<thead\b.*?</thead\s*>"
#: A header without a group of its own: the first row with header cells.
HEADER_ROW = r"(?is)<tr\b[^>]*>\s*<th\b.*?</tr\s*>"
HEADER_CELL = r"(?is)<th\b[^>]*>(.*?)</th\s*>"
ROW = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
#: Cells are told apart by where they start, since their end tags may be left out.
CELL_START = r"(?i)<t[dh]\b[^>]*>"
LINK = r"""(?is)<a\b[^>]*?\shref\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""


def normalize_header(text):
    """Header text to a column name, in order: '+/-' becomes 'change', '%'
    and ':' are dropped, spaces become '_', '.' is dropped, trailing '_'
    is stripped."""
    out = F.replace(text, F.lit("+/-"), F.lit("change"))
    out = F.regexp_replace(out, "[%:]", "")
    out = F.replace(out, F.lit(" "), F.lit("_"))
    out = F.replace(out, F.lit("."), F.lit(""))
    return F.regexp_replace(out, "_+$", "")


def _header(table):
    grouped = F.regexp_extract(table, HEADER, 0)
    return F.when(grouped != "", grouped).otherwise(F.regexp_extract(table, HEADER_ROW, 0))


def quote_tables(pages: DataFrame) -> DataFrame:
    """(path, captured_at, table html, its header) for pages that have a quote table."""
    parts = F.split("html", r"(?i)</table\s*>")
    ended = F.slice(parts, 1, F.size(parts) - 1)
    tables = F.transform(ended, lambda part: F.regexp_extract(part, TABLE, 1))
    first = F.get(F.filter(tables, lambda table: _header(table).contains(QUOTE_TABLE_MARKER)), 0)
    return (pages.where("html is not null").select("path", "captured_at", first.alias("table"))
            .filter(F.col("table").isNotNull()).withColumn("header", _header(F.col("table"))))


def table_rows(tables: DataFrame) -> DataFrame:
    """One row per body row: position, row html and normalized header names."""
    head_cells = F.regexp_extract_all("header", F.lit(HEADER_CELL), F.lit(1))
    headers = F.transform(head_cells, lambda c: normalize_header(ps.cell_text(c)))
    body_rows = F.regexp_extract_all(F.replace("table", F.col("header"), F.lit("")), F.lit(ROW), F.lit(1))
    return tables.select("path", "captured_at", headers.alias("headers"),
                         F.posexplode(body_rows).alias("pos", "row_html"))


def link_target(link):
    """The address in a link's attribute, without its quotes."""
    return ps.decode_entities(F.regexp_replace(link, "^[\"']|[\"']$", ""))


def raw_file_name(path, layer: str = "csv"):
    """'<layer>/date=<yyyyMMdd>/<stem>.csv' of a captured page path."""
    stem = ps.capture_stem(path)
    date = F.date_format(ps.capture_stamp(path), "yyyyMMdd")
    return F.concat(F.lit(f"{layer}/date="), date, F.lit("/"), stem, F.lit(".csv"))


def extract_rows(pages: DataFrame) -> DataFrame:
    """Every body row of every quote table, with its first link (or null)."""
    rows = table_rows(quote_tables(pages))
    href = link_target(F.regexp_extract("row_html", LINK, 1))

    def value(header: str):
        """Text of the cell below the first header of that name; null without one."""
        place = F.array_position("headers", F.lit(header)).cast("int")
        return F.when(place > 0, ps.cell_text(F.get("_cells", place - 1))).alias(header)

    cells = F.split("row_html", CELL_START)
    out = rows.withColumn("_cells", F.slice(cells, 2, F.size(cells))).select(
        F.col("pos").cast("string").alias("id"),
        *[value(header) for header in RAW_COLUMNS[1:6]],
        F.when(href != "", ps.symbol_from_href(href)).alias("Code"),
        raw_file_name(F.col("path")).alias("source_file"),
        F.date_format(ps.capture_stamp(F.col("path")), "yyyyMMdd").alias("date"),
        "path")
    return out


def extract_quote_table(pages: DataFrame) -> DataFrame:
    """Raw text rows of the quote tables; rows without a link are left out."""
    return extract_rows(pages).filter(F.col("Code").isNotNull()).select(*RAW_COLUMNS)


def rows_without_link(pages: DataFrame) -> DataFrame:
    """Quote-table rows with no link: they cannot be given a symbol."""
    return (extract_rows(pages).filter(F.col("Code").isNull())
            .select(*RAW_COLUMNS, F.lit("no_link").alias("error_message")))


def quote_links(pages: DataFrame) -> DataFrame:
    """Distinct link targets inside the quote tables, with their symbols."""
    links = F.regexp_extract_all("table", F.lit(LINK), F.lit(1))
    hrefs = quote_tables(pages).select(F.explode(links).alias("link")).select(link_target(F.col("link")).alias("href")).distinct()
    return hrefs.withColumn("code", ps.symbol_from_href(F.col("href")))
