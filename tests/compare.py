"""Comparing a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

from carelake.sources.tables import FEED_TABLES, MASTER_TABLES


def duckdb_rows(data_dir: str, sql: str, **tables) -> list[tuple]:
    """Rows of ``sql`` over the raw tables and any Arrow ``tables`` given by name."""
    con = duckdb.connect()
    for name, rows in tables.items():
        con.register(name, rows)
    for name in MASTER_TABLES + FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v, places: int | None):
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        return ("num", round(v, places if places is not None else 9))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows, places: int | None = None) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_rows, duck_rows, places: int | None = None) -> None:
    left = normalized([tuple(r) for r in spark_rows], places)
    right = normalized(duck_rows, places)
    assert len(left) == len(right), (len(left), len(right))
    mismatches = [(a, b) for a, b in zip(left, right) if a != b]
    assert not mismatches, mismatches[:5]
