"""Helpers to compare a Spark result with rows from DuckDB or from a brute-force computation."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb

RAW_TABLES = ["viewers", "films", "film_ratings", "page_lines", "point_lines", "matrix_entries", "delivery_lines"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 0.0, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, expected_cols, expected_rows, ordered: bool = False, rel_tol: float = 1e-6):
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    got = [tuple(r) for r in spark_df.collect()]
    a = [tuple(_norm(v) for v in r) for r in got] if ordered else normalized(got)
    b = [tuple(_norm(v) for v in r) for r in expected_rows] if ordered else normalized(expected_rows)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel_tol, abs_tol=1e-6), (x, y)
            elif isinstance(u, tuple) and isinstance(v, tuple):
                assert len(u) == len(v) and all(
                    math.isclose(p, q, rel_tol=rel_tol, abs_tol=1e-6) if isinstance(p, float) else p == q
                    for p, q in zip(u, v)
                ), (x, y)
            else:
                assert u == v, (x, y)
