"""Helpers to compare a Spark result with a DuckDB result of the reference SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("txn_lines", "landed_files", "totals_lines", "pos_sales")


def duckdb_rows(tables_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.select(*columns).collect()]


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def same_value(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], float_cols: set[int] = frozenset(), ordered=False):
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    if not ordered:

        def k(row):
            return tuple(
                f"{v + 0.0:.4f}" if isinstance(v, float) and i in float_cols else str(v) for i, v in enumerate(row)
            )

        got = sorted(got, key=k)
        want = sorted(want, key=k)
    for g, w in zip(got, want):
        assert all(same_value(a, b) for a, b in zip(g, w)), f"{g} != {w}"
