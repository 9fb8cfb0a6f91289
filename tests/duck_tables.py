"""The stored tables of a folder in DuckDB."""

from __future__ import annotations

import os

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of a folder as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{base_dir}/{name}')")
    return con
