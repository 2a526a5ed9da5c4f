"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb

from opsframe.sources.tables import OPERATIONAL_TABLES

# The folder that holds sf0.001, sf0.01 and odd.
DATA_DIR = os.environ["TEST_DATA_DIR"]

SHARED_TABLES = ("customer", "part", "orders", "lineitem", "supplier", "nation", "region",
                 "embeddings", "events", "documents", "labels", "conversations")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in OPERATIONAL_TABLES + SHARED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    # Floats sort by a rounded form so that last-digit differences in sums
    # do not reorder rows; values themselves are compared with a tolerance.
    return tuple((x is None, str(type(x)), f"{x:.6f}" if isinstance(x, float) else str(x))
                 for x in row)


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql, rel_tol=1e-9):
    columns = df.columns
    got, want = rows_of_spark(df, columns), rows_of_duck(con, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b, c in zip(g, w, columns):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), f"{c}: {g} != {w}"
            else:
                assert a == b, f"{c}: {g} != {w}"
