"""Column expressions that turn captured text into typed values.

All are native Spark expressions (regular expressions, ``try_`` casts and
date parsing), so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace including the non-breaking space that decoded '&nbsp;' leaves.
WS = r"[\s\u00a0]"
# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Quote time text such as '04:15 PM 07.02.2020': hour, minute, AM/PM, day first.
QUOTE_TIME_FORMAT = "h:m a d.M.yyyy"
QUOTE_ZONE = "America/New_York"
# File names '<site>_<yyyyMMddHHmmss>_<page>.<ext>', with their folder.
CAPTURE_NAME = r"^(.*/)?([^/]+)_([0-9]{14})_([0-9]+)\.[^./]+$"

# A character reference, text without one, or a lone '&'.
REFERENCE_OR_TEXT = r"(?s)&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);|[^&]+|&"
# Numbers that stand for Windows characters, as browsers read them.
WINDOWS_NUMBERS = range(0x80, 0xA0)
LAST_CHARACTER = 0x10FFFF
REPLACEMENT = "\ufffd"


def strip_blanks(col: Column) -> Column:
    return F.regexp_replace(col, rf"^{WS}+|{WS}+$", "")


def tokens(col: Column) -> Column:
    """Whitespace-separated tokens of a trimmed cell, thousands commas removed."""
    cleaned = F.regexp_replace(strip_blanks(col), ",", "")
    return F.when(cleaned == "", F.array().cast("array<string>")).otherwise(
        F.split(cleaned, f"{WS}+"))


def decimal_or_null(token: Column) -> Column:
    """The token as a double when it is a plain finite decimal, else null."""
    return F.when(token.rlike(DECIMAL), token.cast("double"))


def parse_price_pair(col: Column) -> Column:
    """struct(first, second, n_tokens) of a two-value price cell."""
    t = tokens(col)
    return F.struct(decimal_or_null(F.get(t, 0)).alias("first"),
                    decimal_or_null(F.get(t, 1)).alias("second"),
                    F.size(t).alias("n_tokens"))


def parse_quote_time(col: Column) -> Column:
    """Wall-clock quote time of 'h:mm AM|PM d.M.yyyy' text; null if it does not parse."""
    text = F.upper(strip_blanks(col))
    return F.try_to_timestamp(text, F.lit(QUOTE_TIME_FORMAT)).cast("timestamp_ntz")


def new_york_instant(wall: Column) -> Column:
    """A New York wall-clock time as a UTC instant."""
    return F.to_utc_timestamp(wall.cast("timestamp"), QUOTE_ZONE)


def capture_stamp(path: Column) -> Column:
    """The UTC capture instant from a file name's 14-digit stamp."""
    stamp = F.regexp_extract(path, CAPTURE_NAME, 3)
    return F.try_to_timestamp(F.nullif(stamp, F.lit("")), F.lit("yyyyMMddHHmmss"))


def capture_stem(path: Column) -> Column:
    """'<site>_<stamp>_<page>' of a captured file name."""
    m = F.regexp_extract(path, CAPTURE_NAME, 2)
    return F.when(m != "", F.concat_ws("_", m, F.regexp_extract(path, CAPTURE_NAME, 3),
                                       F.regexp_extract(path, CAPTURE_NAME, 4)))


def capture_metadata(path: Column) -> Column:
    """struct(stamp_at, date, page) from '<site>_<yyyyMMddHHmmss>_<page>.<ext>'."""
    stamp_at = capture_stamp(path)
    page = F.regexp_extract(path, CAPTURE_NAME, 4)
    return F.struct(stamp_at.alias("stamp_at"),
                    F.date_format(stamp_at, "yyyyMMdd").alias("date"),
                    F.when(stamp_at.isNotNull(), page.cast("int")).alias("page"))


def symbol_from_href(href: Column) -> Column:
    """Upper-cased last path segment of a link, up to its first '-'."""
    segment = F.regexp_extract(href, r"([^/]*)$", 1)
    return F.upper(F.substring_index(segment, "-", 1))


def named_characters() -> dict[str, str]:
    """Text of every reference that isn't simply a character's number."""
    windows = {f"#{i}": bytes([i]).decode("cp1252", "replace") for i in WINDOWS_NUMBERS}
    return windows | {name[:-1]: text for name, text in html.entities.html5.items() if name.endswith(";")}


def _decode_reference(reference: Column, known: Column) -> Column:
    """Text of one reference between '&' and ';'; unknown names stay as they are."""
    name = F.substr(reference, F.lit(2), F.length(reference) - 2)
    digits = F.regexp_extract(name, "^#([0-9]+)$", 1)
    number = F.when(digits != "", digits.cast("int")).when(
        name.startswith("#"), F.conv(F.substr(name, F.lit(3)), 16, 10).cast("int"))
    real = (number > 0) & (number <= LAST_CHARACTER) & ~number.between(0xD800, 0xDFFF)
    text = F.decode(F.unhex(F.lpad(F.hex(F.when(real, number).otherwise(ord(REPLACEMENT))), 8, "0")), "UTF-32")
    named = F.element_at(known, F.when(number.isNotNull(), F.concat(F.lit("#"), number)).otherwise(name))
    return F.coalesce(named, F.when(number.isNotNull(), text), reference)


def decode_entities(col: Column) -> Column:
    """Text with its character references, by name or number, replaced once."""
    # One text becomes the map, so that the plan stays small.
    known = F.str_to_map(F.lit("\x02".join(f"{name}\x01{text}" for name, text in named_characters().items())), F.lit("\x02"), F.lit("\x01"))
    parts = F.transform(F.regexp_extract_all(col, F.lit(REFERENCE_OR_TEXT), F.lit(0)), lambda part: F.when(
        part.startswith("&") & part.endswith(";"), _decode_reference(part, known)).otherwise(part))
    return F.when(F.contains(col, F.lit("&")), F.array_join(parts, "")).otherwise(col)


def cell_text(cell: Column) -> Column:
    """Visible text of a table cell: line breaks become one space, tags go,
    entities are decoded and outer blanks trimmed."""
    text = F.regexp_replace(cell, r"(?i)<br\s*/?>", " ")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    return strip_blanks(decode_entities(text))


# Reference SQL (DuckDB) for the cell parsers over raw_quotes.
PRICE_PAIR_SQL = r"""
WITH cells AS (
  SELECT DISTINCT Latest_Price_Previous_Close AS cell FROM raw_quotes
  WHERE Latest_Price_Previous_Close IS NOT NULL
  UNION
  SELECT DISTINCT Low_High FROM raw_quotes WHERE Low_High IS NOT NULL),
toks AS (
  SELECT cell, CASE WHEN trim(replace(cell, ',', '')) = '' THEN []::VARCHAR[]
    ELSE regexp_split_to_array(trim(replace(cell, ',', '')), '\s+') END AS t
  FROM cells)
SELECT cell,
  CASE WHEN regexp_full_match(t[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       THEN CAST(t[1] AS DOUBLE) END AS first,
  CASE WHEN regexp_full_match(t[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       THEN CAST(t[2] AS DOUBLE) END AS second,
  CAST(len(t) AS INTEGER) AS n_tokens
FROM toks
"""
