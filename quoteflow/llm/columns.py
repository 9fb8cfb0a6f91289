"""Names for helper columns next to those of any table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unused(table: DataFrame, name: str) -> str:
    """The name, lengthened until the table has no column of it in any case."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def own(table: DataFrame) -> list[Column]:
    """The table's columns, whatever characters their names hold."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in table.columns]


def position(table: DataFrame, name: str) -> int:
    """Where the column stands, whatever the case of its name."""
    return [column.lower() for column in table.columns].index(name.lower())
