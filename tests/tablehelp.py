"""Data folders from TEST_DATA_DIR and order-insensitive row comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from reelhouse.sources.schemas import TABLE_NAMES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and odd")
    return root


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in [*TABLE_NAMES, "survey", "question_type", "question", "customer_survey_response"]:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def bag(rows) -> list[tuple]:
    """Rows as a sorted list of tuples: an order-insensitive multiset."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> list[tuple]:
    return bag(tuple(r) for r in df.collect())


def duck_rows(root: str, sql: str) -> list[tuple]:
    return bag(duck(root).execute(sql).fetchall())
