"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pytest

TABLES = ("ratings", "item_catalog", "reviews", "history_lines", "points", "labeled_points", "stop_words", "deliveries")


def table_folder(root: str, name: str) -> str:
    """A folder of tables below ``root``; a test whose folder isn't there is skipped."""
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {name} beside the others")
    return path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table registered as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value, digits: int = 9):
    """A hashable, order-stable form of a nested value; floats rounded to ``digits`` significant digits."""
    if value is None:
        return None
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return str(value)
        return float(f"{value:.{digits}g}") if value != 0 else 0.0
    if isinstance(value, bool):
        return value
    if isinstance(value, dict):
        return tuple(canon(v, digits) for v in value.values())
    if hasattr(value, "asDict") and hasattr(value, "__fields__"):
        return tuple(canon(v, digits) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, digits) for v in value)
    return value


def rows_of_spark(df, digits: int = 9) -> list:
    return [canon(tuple(r), digits) for r in df.collect()]


def rows_of_sql(con, sql: str, digits: int = 9) -> list:
    return [canon(tuple(r), digits) for r in con.execute(sql).fetchall()]


def same_rows(spark_rows: list, sql_rows: list) -> tuple[bool, str]:
    """Multiset equality with a short description of the first differences."""
    a = sorted(spark_rows, key=repr)
    b = sorted(sql_rows, key=repr)
    if a == b:
        return True, ""
    only_a = [r for r in a if r not in set(b)][:3]
    only_b = [r for r in b if r not in set(a)][:3]
    return False, f"{len(a)} vs {len(b)} rows; only in spark: {only_a!r:.600}; only in sql: {only_b!r:.600}"
