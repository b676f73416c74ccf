"""Rating analytics on made-up events: values against plain Python, and tasks that grow in number, not in size."""

from __future__ import annotations

import pytest

from loomwork.operators import ratings
from loomwork.plans import ratings as rating_jobs


def made_up_events(spark):
    rows = [(k % 50, k % 31, str(k % 5 + 1), 1_500_000_000 + k % 1000 * 86_400) for k in range(2000)]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating string, timestamp int")


def test_more_events_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ratings, "ROWS_PER_TASK", 20)
    found = ratings.events(made_up_events(spark))
    assert found.rdd.getNumPartitions() == 100
    assert found.count() == len({tuple(r) for r in made_up_events(spark).collect()})


def test_viewer_activity_in_more_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(ratings, "ROWS_PER_TASK", 20)
    made_up_events(spark).write.parquet(str(tmp_path / "film_ratings.parquet"))
    found = rating_jobs.viewer_activity(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() == 100
    rows = {tuple(r) for r in made_up_events(spark).collect()}
    for r in found.collect():
        mine = [x for x in rows if x[0] == r.user_id]
        latest = {x[1]: int(x[2]) for x in sorted(mine, key=lambda x: (x[3], x[2]))}
        assert (r.events, r.films, r.mean_rating) == (len(mine), len(latest), pytest.approx(sum(latest.values()) / len(latest)))


def test_quality_report_joins_films_not_ratings(spark, monkeypatch):
    monkeypatch.setattr(ratings, "ROWS_PER_TASK", 20)
    raw = made_up_events(spark)
    viewers = spark.createDataFrame([(k,) for k in range(40)], "no long")
    films = spark.createDataFrame([(str(k),) for k in range(25)], "id string")
    found = ratings.quality_report(raw.unionByName(raw.limit(70)), viewers, films)
    rows = {tuple(r) for r in raw.collect()}
    known = [r for r in rows if r[0] < 40]
    ok = sum(r[1] < 25 for r in known)
    expected = {"repeat": 2070 - len(rows), "unknown_viewer": len(rows) - len(known), "unknown_film": len(known) - ok, "ok": ok}
    assert {r.reason: r.rows for r in found.collect()} == {k: n for k, n in expected.items() if n}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [user_id" in plan
