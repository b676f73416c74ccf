"""Page words, the word classifier, themes and wide decompositions against plain Python and NumPy."""

from __future__ import annotations

import json
import math
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from loomwork.functions.hashing import hash_fraction
from loomwork.operators import page_texts
from loomwork.operators.wide import project, sparse_svd
from loomwork.plans import pages as jobs
from loomwork.sources import pages


def plain_words(boilerplate):
    try:
        found = json.loads(boilerplate.replace("\t", " "))
    except ValueError:
        return []
    texts = [found.get(k) for k in ("title", "body")] if isinstance(found, dict) else []
    return [w.lower() for t in texts if t for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", t)]


def typed_pages(spark, data_dir):
    typed, _ = pages.parse_pages(spark.read.parquet(f"{data_dir}/page_lines.parquet"))
    u = hash_fraction(jobs.SPLIT_SEED, F.col("urlid"))
    return typed.select("line_no", "label", "boilerplate", u.alias("u")).collect()


def test_words_of_odd_texts(spark):
    texts = ['{"title":"Ab\tc","body":"d-e1 É é\\nX"}', '{"title":null,"body":"a"}', '{"title":"a"', '["title"]', "", "x", '{"body":""}', '{"title":"q","body":"r"} ']
    found = spark.createDataFrame(list(enumerate(texts)), "k int, t string").select("k", page_texts.text_words(F.col("t")).alias("w"))
    assert [r.w for r in sorted(found.collect())] == [plain_words(t) for t in texts]


def test_word_classifier_matches_plain_counts(spark, data_root):
    for folder in ("sf0.01", "odd"):
        rows = [r for r in typed_pages(spark, f"{data_root}/{folder}") if r.label in (0.0, 1.0)]
        train = [r for r in rows if r.u is None or r.u < 0.9]
        counts = [Counter(w for r in train if r.label == k for w in plain_words(r.boilerplate)) for k in (0, 1)]
        n, total, v = [sum(r.label == k for r in train) for k in (0, 1)], [sum(c.values()) for c in counts], len(counts[0] | counts[1])
        expected = {}
        for r in rows:
            if r.u is not None and r.u >= 0.9:
                words = [w for w in plain_words(r.boilerplate) if w in counts[0] or w in counts[1]]
                odds = [math.log((counts[1][w] + 1) / (total[1] + v)) - math.log((counts[0][w] + 1) / (total[0] + v)) for w in words]
                expected[r.line_no] = (math.log((n[1] + 1) / (n[0] + 1)) + sum(odds), r.label)
        found = jobs.page_text_classification_run(spark, f"{data_root}/{folder}").collect()
        assert {r.line_no: r.margin for r in found} == pytest.approx({k: m for k, (m, _) in expected.items()}, abs=1e-6)
        assert all(r.label == expected[r.line_no][1] and r.prediction == (r.margin > 0) for r in found)


def test_themes_match_numpy(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = typed_pages(spark, data_dir)
    counts = [Counter(plain_words(r.boilerplate)) for r in rows]
    spread = Counter(w for c in counts for w in c)
    names = sorted(spread)
    a = np.array([[c[w] * math.log(len(rows) / spread[w]) for w in names] for c in counts])
    length = np.linalg.norm(a, axis=1, keepdims=True)
    a = np.divide(a, length, out=np.zeros_like(a), where=length > 0)
    values = np.linalg.svd(a, compute_uv=False)
    found = jobs.page_themes(spark, data_dir).collect()
    assert sorted({(r.theme, r.singular_value) for r in found}) == [(k + 1, pytest.approx(values[k])) for k in range(10)]
    v = np.linalg.svd(a)[2][0]
    v = v * np.sign(v[np.argmax(np.abs(v))])
    best = {names[i]: v[i] for i in np.argsort(-np.abs(v), kind="stable")[:10]}
    assert {r.word: r.weight for r in found if r.theme == 1} == pytest.approx(best, abs=1e-5)


def test_wide_matrix_matches_numpy(spark):
    rng = np.random.default_rng(5)
    rows, dense = [], np.zeros((1000, 50_000))
    for k in range(1000):
        at = np.sort(rng.choice(50_000, 60, replace=False) if k % 4 else rng.choice(300, 60, replace=False))
        dense[k, at] = rng.normal(size=60) + 1
        rows.append((k, at.tolist(), dense[k, at].tolist()))
    table = spark.createDataFrame(rows, "line_no long, indices array<int>, values array<double>").repartition(4)
    s, v = sparse_svd(table, 50_000, 10)
    assert np.allclose(s, np.sqrt(np.linalg.eigvalsh(dense @ dense.T)[::-1][:10]), rtol=1e-6)
    left = {r.line_no: r.weights for r in project(table, v).collect()}
    assert np.allclose([left[k] for k in range(1000)], dense @ v)
    assert np.allclose(v.T @ v, np.eye(10), atol=1e-8)
