"""Best films by predicted score against a plain ranking, and how much of the search the bound saves."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomwork.operators import recommend


@pytest.fixture(scope="module")
def factors(spark):
    rng = np.random.default_rng(3)
    users, films = rng.normal(size=(70, 4)), rng.normal(size=(400, 4)) * rng.exponential(size=(400, 1)) ** 2
    users[5], films[7], films[9] = 0, films[8], films[8]  # no preference, and equal films
    tables = [[(k * 3, x.astype(np.float32).tolist()) for k, x in enumerate(m)] for m in (users, films)]
    return tables, recommend.Factors(*(spark.createDataFrame(t, "id long, features array<float>") for t in tables))


def plain_lists(tables, k, seen):
    users, films = tables
    ids, v = np.array([i for i, _ in films]), np.array([x for _, x in films], np.float32)
    for user, u in users:
        score = np.zeros(len(v), np.float32)
        for d, x in enumerate(np.float32(u)):
            score += x * v[:, d]
        left = [i for i in np.lexsort((ids, -score)) if (user, ids[i]) not in seen][:k]
        yield from ((user, rank, int(ids[i]), float(score[i])) for rank, i in enumerate(left, 1))


def test_bound_keeps_the_best(spark, factors, monkeypatch):
    monkeypatch.setattr(recommend, "USER_BLOCK", 10)
    monkeypatch.setattr(recommend, "FILM_BLOCK", 40)
    tables, model = factors
    rng = np.random.default_rng(4)
    seen = {(int(u) * 3, int(f) * 3) for u, f in rng.integers(0, (70, 400), size=(3000, 2))} | {(9, f * 3) for f in range(395)}
    listed = spark.createDataFrame(sorted(seen), "user_id long, movie_id long")
    assert sorted(map(tuple, recommend.top_k(model, 10).collect())) == sorted(plain_lists(tables, 10, set()))
    assert sorted(map(tuple, recommend.top_k(model, 10, listed).collect())) == sorted(plain_lists(tables, 10, seen))


def test_bound_leaves_most_pairs_unscored(spark, factors, monkeypatch):
    monkeypatch.setattr(recommend, "USER_BLOCK", 10)
    monkeypatch.setattr(recommend, "FILM_BLOCK", 40)
    scored = []
    score = recommend.score_blocks

    def counted(pairs, k):
        scored.append(pairs.agg(F.sum(F.size("users") * F.size("films"))).first()[0] or 0)
        return score(pairs, k)

    monkeypatch.setattr(recommend, "score_blocks", counted)
    recommend.top_k(factors[1], 5)
    assert 0 < sum(scored) < 70 * 400 / 2


def test_equal_viewers_fill_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(recommend, "USER_BLOCK", 10)
    monkeypatch.setattr(recommend, "FILM_BLOCK", 40)
    sizes = []
    score = recommend.score_blocks

    def counted(pairs, k):
        sizes.append(pairs.agg(F.max(F.size("users"))).first()[0])
        return score(pairs, k)

    monkeypatch.setattr(recommend, "score_blocks", counted)
    alike = spark.range(600).select("id", F.array(*[F.lit(x).cast("float") for x in (0.5, 1.0, -0.25, 0.1)]).alias("features"))
    rows = [(k, x.astype(np.float32).tolist()) for k, x in enumerate(np.random.default_rng(5).normal(size=(400, 4)))]
    found = recommend.top_k(recommend.Factors(alike, spark.createDataFrame(rows, "id long, features array<float>")), 5)
    assert len(sizes) == 2 and max(sizes) < 60
    assert found.count() == 3000 and found.select("rank", "movie_id").distinct().count() == 5
