"""Helpers shared by the tests: data folders and row-set comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("raw_region", "raw_nation", "raw_customer", "raw_supplier", "raw_part",
          "raw_partsupp", "raw_orders", "raw_lineitem", "order_revisions")


def data_dir(scale: str) -> str:
    """Folder of the raw tables at a scale such as 'sf0.001', or 'odd' for the dirty copy."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duckdb_rows(location: str, sql: str, where: dict | None = None) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL over the raw tables of a folder; ``where`` filters named tables."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(location, f"{name}.parquet")
        if os.path.exists(path):
            cond = (where or {}).get(name, "TRUE")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}') WHERE {cond}")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return ("f", value)
    if isinstance(value, Decimal):
        return ("d", value.normalize() if value == value else value)
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None))
    return ("v", value)


def _sort_key(row):
    return tuple((v is None, str(v[1] if isinstance(v, tuple) else v)) for v in row)


def _equal(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "f" or b[0] == "f":
        x, y = float(a[1]), float(b[1])
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a[1] == b[1]


def assert_same_rows(spark_df, location: str, sql: str, ordered: bool = False) -> int:
    """Assert the DataFrame holds exactly the rows of the DuckDB query (as a multiset)."""
    columns, expected = duckdb_rows(location, sql)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    return assert_rows_equal(spark_df.collect(), expected, ordered)


def assert_rows_equal(actual, expected, ordered: bool = False) -> int:
    """Assert two row lists hold the same rows (as multisets unless ``ordered``)."""
    actual = [tuple(_norm(v) if v is not None else None for v in r) for r in actual]
    expected = [tuple(_norm(v) if v is not None else None for v in r) for r in expected]
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    for a, e in zip(actual, expected):
        ok = all(_equal(x, y) for x, y in zip(a, e))
        assert ok, f"row differs:\n spark  {a}\n duckdb {e}"
    return len(actual)
