"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from loomwork.plans import catalog, matrices, pages, ratings, streams
from loomwork.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duckdb_rows

MODULES = [catalog, ratings, pages, matrices, streams]
ORDERED = {"movies_per_year", "first_rows", "heavy_hitter_films", "top_rated_films"}


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    cols, rows = duckdb_rows(data_dir, REFERENCE_SQL[name])
    result = job(name)(spark, data_dir)
    assert_same_rows(result, cols, rows, ordered=name in ORDERED)
