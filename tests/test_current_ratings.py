"""Merges into the table of current ratings: small writes, stops, repeats and new bases."""

from __future__ import annotations

import os
import random

import pytest

from loomwork.operators.merge import CurrentRatings

SCHEMA = "user_id long, movie_id long, rating int, timestamp int"


def plain_current(events):
    pairs = {}
    for user, film, rating, time in set(events):
        pairs.setdefault((user, film), set()).add((time, rating))
    return sorted((*pair, max(seen)[1], max(seen)[0], len(seen)) for pair, seen in pairs.items())


def current(store):
    return sorted((r.user_id, r.movie_id, r.rating, int(r.rated_at.timestamp()), r.versions) for r in store.read().collect())


def written(root):
    return {os.path.join(d, f): os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(root) for f in files if f.endswith(".parquet")}


def test_merges_in_any_order_and_twice(spark, tmp_path):
    rng = random.Random(1)
    events = [(rng.randint(1, 9), rng.randint(1, 5), rng.randint(1, 5), rng.randint(1, 4)) for _ in range(150)]
    store = CurrentRatings(spark, str(tmp_path / "store"), merges=3)
    assert current(store) == []
    batches = [events[k::7] for k in range(7)]
    seen = []
    for batch in [*batches, batches[2], [], batches[0]]:
        store.merge(spark.createDataFrame(batch, SCHEMA))
        seen += batch
        assert current(store) == plain_current(seen)


def test_stop_between_writes_loses_nothing(spark, tmp_path, monkeypatch):
    store = CurrentRatings(spark, str(tmp_path), merges=2)
    first, second = [(1, 1, 3, 10), (2, 1, 4, 10)], [(1, 1, 5, 11)]
    store.merge(spark.createDataFrame(first, SCHEMA))

    def stop(self):
        os.makedirs(f"{self.root}/base/1-unfinished")  # a base that was begun and not finished
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(CurrentRatings, "rebase", stop)
        with pytest.raises(RuntimeError):
            store.merge(spark.createDataFrame(second, SCHEMA))
    assert current(store) == plain_current(first + second)
    store.merge(spark.createDataFrame(second, SCHEMA))  # the batch is sent again
    assert current(store) == plain_current(first + second)


def test_small_merge_writes_little(spark, tmp_path):
    store = CurrentRatings(spark, str(tmp_path))
    many = spark.range(200_000).selectExpr("id % 5000 as user_id", "id div 5000 as movie_id", "3 as rating", "cast(id as int) as timestamp")
    store.merge(many)
    store.rebase()
    before = written(tmp_path)
    store.merge(spark.createDataFrame([(1, 1, 5, 10**9)], SCHEMA))
    after = written(tmp_path)
    assert before.items() <= after.items()
    assert len(after) - len(before) <= 2 and sum(after.values()) - sum(before.values()) < 10_000
    assert (1, 1, 5, 10**9, 2) in current(store)
