"""Sparse lines of any width, and gradient descent on them, against plain Python and NumPy."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomwork.operators.descent import as_sparse, fit_logistic
from loomwork.sources.points import parse_points, parse_sparse_points


def lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_no long, line string")


def test_wide_lines_parse(spark):
    rng = np.random.default_rng(0)
    wide = [" ".join([str(k), *(f"{i + 1}:{v}" for i, v in enumerate(rng.integers(-9, 9, 200_000)))]) for k in range(3)]
    points, rejected = parse_sparse_points(lines(spark, [*wide, "1 7:2.5 3:-1", "0", "2.5 0003:1  5:+2 "]))
    found = {r.line_no: r for r in points.collect()}
    assert rejected.count() == 0
    for k, text in enumerate(wide):
        assert found[k].indices == list(range(200_000))
        assert found[k].values == [float(t.split(":")[1]) for t in text.split(" ")[1:]]
    assert [tuple(found[k])[1:] for k in (3, 4, 5)] == [(1.0, [2, 6], [-1.0, 2.5]), (0.0, [], []), (2.5, [2, 4], [1.0, 2.0])]


def test_bad_lines_are_quarantined(spark):
    bad = ["", "  ", "nan 1:2", "1 0:2", "1 13:1", "1 12:abc", "1 11:", "1 2:3 2:3", "1 2:3 02:4", "1 :3", "x", "1 2:3\n", "1\t2:3", "1 99999999999999999999:1", "1 3:1:2"]
    good = ["1 2:3", " 2 12:1.5 1:-2 ", "-1.5"]
    points, rejected = parse_points(lines(spark, bad + good))
    assert sorted(r.line_no for r in rejected.collect()) == list(range(len(bad)))
    reasons = {r.line_no: r.reason for r in rejected.collect()}
    assert (reasons[0], reasons[2], reasons[7], reasons[8]) == ("blank line", "bad token", "repeated index", "repeated index")
    features = {r.line_no - len(bad): (r.label, r.features) for r in points.collect()}
    assert features == {0: (1.0, [0, 3.0] + [0.0] * 10), 1: (2.0, [-2.0] + [0.0] * 10 + [1.5]), 2: (-1.5, [0.0] * 12)}


def test_exploded_features_ignore_bad_lines(spark):
    points, _ = parse_points(lines(spark, ["1 2:3", "1 12:abc", "0 2:3 2:4", "0 1:5"]))
    cells = points.select("line_no", F.posexplode("features")).where("col != 0").collect()
    assert sorted(map(tuple, cells)) == [(0, 1, 3.0), (3, 0, 5.0)]


@pytest.mark.parametrize("fraction", [1.0, 0.5])
def test_wide_descent_matches_numpy(spark, fraction):
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(4, 200_000)), np.array([0.0, 1.0, 1.0, 0.0])
    start = rng.normal(size=200_000) / 1000
    dense = spark.createDataFrame([(k, y[k].item(), x[k].tolist()) for k in range(4)], "line_no long, label double, features array<double>")
    found = fit_logistic(as_sparse(dense).repartition(3), start, step=0.1, reg=1.0, iterations=4, fraction=fraction, seed=7)
    w, expected = start, []
    for t in range(1, 5):
        draw = [int(hashlib.md5(f"7:{t}:{k}".encode()).hexdigest()[:8], 16) / 2**32 for k in range(4)]
        used = np.array(draw) < fraction
        if not used.any():
            continue
        m = x[used] @ w
        loss = (np.logaddexp(0, m) - y[used] * m).mean() + w @ w / 2
        eta = 0.1 / np.sqrt(t)
        w = w * (1 - eta) - eta * ((np.exp(-np.logaddexp(0, -m)) - y[used]) @ x[used]) / used.sum()
        expected.append((t, loss, w))
    assert [r[0] for r in found] == [r[0] for r in expected] and found
    for (_, loss, weights), (_, loss2, weights2) in zip(found, expected):
        assert loss == pytest.approx(loss2)
        assert np.allclose(weights, weights2)
