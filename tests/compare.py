"""Helpers for comparing a Spark result with a DuckDB reference statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("reviews", "incoming_reviews", "stop_words", "corpus_lines")


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    # Floats are rounded for ordering only; they are compared with a tolerance afterwards.
    return tuple((0, "") if v is None else
                 (1, round(v, 6)) if isinstance(v, float) else (2, repr(v)) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str,
                     rel: float = 1e-9, abs_: float = 1e-9) -> int:
    """Same column names and the same multiset of rows (floats within tolerance)."""
    rel_ = con.sql(sql)
    assert list(spark_df.columns) == list(rel_.columns), (spark_df.columns, rel_.columns)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in rel_.fetchall()), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, w)), f"{g} != {w}"
    return len(got)
