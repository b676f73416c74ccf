"""Matrices, vectors, the recommender and the rating streams on hand-made and generated rows."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomwork.operators import matrices, ratings, recommend, vectors
from loomwork.plans.matrices import gram_spectrum
from loomwork.streaming import ratings as stream_jobs


def _entries(spark, dense):
    rows = [(i, j, float(v)) for i, r in enumerate(dense) for j, v in enumerate(r) if v != 0]
    return spark.createDataFrame(rows, "i long, j long, value double")


def _dense(df, n, m):
    out = np.zeros((n, m))
    for r in df.collect():
        out[r.i, r.j] = r.value
    return out


def test_matrix_fixtures(spark):
    a = _entries(spark, [[1, 2], [3, 4]])
    assert np.array_equal(_dense(matrices.add(a, a), 2, 2), [[2, 4], [6, 8]])
    assert np.array_equal(_dense(matrices.multiply(a, a), 2, 2), [[7, 10], [15, 22]])
    m = _entries(spark, [[1, 1], [2, 2]])
    assert np.array_equal(_dense(matrices.transpose(m), 2, 2), [[1, 2], [1, 2]])
    assert sorted((r.i, r.value) for r in matrices.column(m, 0).collect()) == [(0, 1.0), (1, 2.0)]


def test_transpose_multiply_matches_numpy(spark):
    rng = np.random.default_rng(1)
    a = rng.integers(-3, 4, size=(6, 4)) * (rng.random((6, 4)) < 0.6)
    b = rng.integers(-3, 4, size=(6, 5)) * (rng.random((6, 5)) < 0.6)
    got = _dense(matrices.transpose_multiply(_entries(spark, a), _entries(spark, b)), 4, 5)
    assert np.array_equal(got, a.T @ b)


def test_compare_cells_fixture(spark):
    a = spark.createDataFrame([(0, j, float(v)) for j, v in enumerate([1, 2, 3])], "i long, j long, value double")
    b = spark.createDataFrame([(0, j, float(v)) for j, v in enumerate([1, 4, 9])], "i long, j long, value double")
    rows = sorted(matrices.compare(a, b).collect(), key=lambda r: r.j)
    assert [r.eq for r in rows] == [True, False, False]
    assert [r.lt for r in rows] == [False, True, True]


def test_vector_fixtures(spark):
    df = spark.createDataFrame([(1, [0.0, 1.5, 2.0]), (2, [1.0, 0.0, 2.0, 3.0]), (3, [3.0, 4.0])], "line_no long, features array<double>")
    prof = {r.line_no: r for r in vectors.profile(df).collect()}
    assert prof[1].mean == pytest.approx(1.1666666666666667)
    assert (prof[2].nonzeros, prof[2].argmax) == (3, 3)
    norm = {r.line_no: r for r in vectors.normalize(df).collect()}
    assert norm[3].l2 == 5.0 and list(norm[3].unit) == pytest.approx([0.6, 0.8])
    half = spark.createDataFrame([(1, [0.5, 0.5, 0.5])], "line_no long, features array<double>")
    assert vectors.dot_query(half, [0.5, 0.5, 0.5], 3).first().dot == pytest.approx(0.75)
    with pytest.raises(ValueError):
        vectors.dot_query(half, [1.0], 3)


def test_gram_spectrum_and_svd_laws(spark):
    rows = spark.createDataFrame([(0, [3.0, 0.0, 0.0]), (1, [0.0, 5.0, 0.0]), (2, [0.0, 0.0, 6.0])], "line_no long, features array<double>")
    g, n, _ = matrices.gram_matrix(rows, 3)
    values, _ = matrices.eigen_decomposition(g)
    assert list(values) == pytest.approx([36.0, 25.0, 9.0])
    rng = np.random.default_rng(2)
    a = rng.normal(size=(4, 7))
    wide = spark.createDataFrame([(i, list(map(float, r))) for i, r in enumerate(a)], "line_no long, features array<double>")
    s, v = matrices.svd(wide, 7, 7)
    assert len(s) == 4
    assert np.allclose(s, np.linalg.svd(a, compute_uv=False), rtol=1e-6)
    assert np.allclose(v.T @ v, np.eye(4), atol=1e-8)
    u = np.array([r.u for r in sorted(matrices.left_factor(wide, s, v).collect(), key=lambda r: r.line_no)])
    assert np.allclose(u.T @ u, np.eye(4), atol=1e-6)
    assert np.allclose(u * s @ v.T, a, atol=1e-6)


def test_spectrum_of_lines_with_bad_ones_among_them(spark, tmp_path):
    rng = np.random.default_rng(6)
    x = rng.integers(-9, 10, (40, 12))
    good = [" ".join(["1", *(f"{i + 1}:{v}" for i, v in enumerate(row) if v)]) for row in x]
    # Made-up faults: a word for a number, a repeated index, an index beyond the width and a blank line.
    texts = [*good, "1 2:x", "1 2:3 2:4", "1 13:1", ""]
    spark.createDataFrame(list(enumerate(texts)), "line_no long, line string").write.parquet(str(tmp_path / "point_lines.parquet"))
    found = gram_spectrum(spark, str(tmp_path)).orderBy("idx").collect()
    cov = np.cov(x, rowvar=False)
    assert [r.eigenvalue for r in found] == pytest.approx(np.linalg.eigvalsh(cov)[::-1])
    for r in found:
        assert np.allclose(cov @ r.vector, r.eigenvalue * np.array(r.vector))


def test_current_ratings_rules(spark):
    # Made-up events: a repeat, a later re-rating, a tie on time and invalid rows.
    raw = spark.createDataFrame(
        [(1, 10, "3", 100), (1, 10, "3", 100), (1, 10, " 5 ", 200), (1, 10, "2", 200), (2, 10, "4.0", 50), (None, 10, "4", 5), (3, 11, "4", None)],
        "user_id long, movie_id long, rating string, timestamp int",
    )
    cur = {(r.user_id, r.movie_id): (r.rating, r.timestamp, r.versions) for r in ratings.current_ratings(raw).collect()}
    assert cur == {(1, 10): (5, 200, 3)}
    assert ratings.events(raw).count() == 3


def test_ids_beyond_32_bits_keep_their_own_factors(spark):
    far = 2**33
    rows = [(far + u, -far - i, float(1 + (u * i) % 5)) for u in range(12) for i in range(9)]
    current = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    fitted = recommend.fit_recommender(current)
    train = fitted.train.collect()
    found = recommend.factor_tables(fitted.model).collect()
    assert {r.id for r in found if r.side == "user"} == {r.user_id for r in train}
    assert {r.id for r in found if r.side == "item"} == {r.movie_id for r in train}
    assert len(found) == len({(r.side, r.id) for r in found})
    scored = recommend.predict_pairs(fitted.model, fitted.train).collect()
    assert np.sqrt(np.mean([(r.prediction - r.rating) ** 2 for r in scored])) < 0.5


def test_als_predictions_and_top_k_match_factors(spark):
    rng = np.random.default_rng(4)
    users, items = rng.random((30, 2)), rng.random((12, 2))
    rows = [(u, i, float(np.clip(np.round(users[u] @ items[i] * 5), 1, 5))) for u in range(30) for i in range(12) if rng.random() < 0.6]
    current = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    fitted = recommend.fit_recommender(current)
    uf = {r.id: np.array(r.features) for r in fitted.model.userFactors.collect()}
    vf = {r.id: np.array(r.features) for r in fitted.model.itemFactors.collect()}
    for r in recommend.predict_pairs(fitted.model, fitted.test).collect():
        if r.user_id in uf and r.movie_id in vf:
            assert r.prediction == pytest.approx(float(uf[r.user_id] @ vf[r.movie_id]), rel=1e-4)
        else:
            assert r.prediction is None
    top = recommend.top_k(fitted.model, 3).collect()
    for u in list(uf)[:5]:
        mine = sorted((r.rank, r.movie_id) for r in top if r.user_id == u)
        brute = sorted(vf, key=lambda i: (-(uf[u] @ vf[i]), i))[:3]
        assert [m for _, m in mine] == brute
    report = recommend.rmse_report(fitted).first()
    assert report.scored_rows + report.unscorable_rows == report.test_rows and np.isfinite(report.rmse)


def test_streams_survive_restart_and_equal_batch(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    raw = spark.read.parquet(f"{data_dir}/film_ratings.parquet")
    src = tempfile.mkdtemp(prefix="ratings-src-")
    out = tempfile.mkdtemp(prefix="ratings-out-")
    parts = raw.withColumn("part", F.pmod(F.xxhash64("user_id", "timestamp"), F.lit(4))).cache()
    # The first run sees two files; the restart sees all four and must resume after the first two.
    for p in range(2):
        parts.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(os.path.join(src, f"f{p}"))

    def files():
        return [os.path.join(src, d) for d in sorted(os.listdir(src)) if d != "flat"]

    def run_all():
        for d in files():
            for f in os.listdir(d):
                if f.endswith(".parquet") and not os.path.exists(os.path.join(src, "flat", f"{os.path.basename(d)}-{f}")):
                    os.makedirs(os.path.join(src, "flat"), exist_ok=True)
                    os.link(os.path.join(d, f), os.path.join(src, "flat", f"{os.path.basename(d)}-{f}"))
        stream = stream_jobs.rating_stream(spark, os.path.join(src, "flat"), max_files_per_trigger=1)
        stream_jobs.start_upsert(spark, stream, os.path.join(out, "upsert"))
        stream = stream_jobs.rating_stream(spark, os.path.join(src, "flat"), max_files_per_trigger=1)
        stream_jobs.start_ingest(spark, stream, os.path.join(out, "ingest"))

    run_all()
    for p in range(2, 4):
        parts.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(os.path.join(src, f"f{p}"))
    run_all()
    run_all()  # a further restart with nothing new leaves the tables unchanged
    expected_current = ratings.current_ratings(raw).select(
        "user_id", "movie_id", "rating", F.timestamp_seconds("timestamp").alias("rated_at"), "versions"
    )
    got = stream_jobs.read_upserted(spark, os.path.join(out, "upsert"))
    assert got.exceptAll(expected_current).count() == 0 and expected_current.exceptAll(got).count() == 0
    expected_events = ratings.with_event_time(ratings.events(raw)).select(*stream_jobs.EVENT_COLUMNS)
    got_events = stream_jobs.read_ingested(spark, os.path.join(out, "ingest"))
    assert got_events.exceptAll(expected_events).count() == 0 and expected_events.exceptAll(got_events).count() == 0


def test_daily_counts_survive_a_stop_between_writes(spark, data_root, tmp_path, monkeypatch):
    def counts(root):
        stream = stream_jobs.rating_stream(spark, os.path.join(data_root, "sf0.001"), "film_ratings.parquet")
        stream_jobs.start_daily_counts(spark, stream, str(root))
        return sorted(map(tuple, stream_jobs.read_daily_counts(spark, str(root)).collect()))

    def stop(*_):
        raise RuntimeError("stopped before the counts were written")

    with monkeypatch.context() as patched:
        patched.setattr(stream_jobs, "_overwrite_partitions", stop)
        with pytest.raises(Exception, match="stopped before"):
            counts(tmp_path / "stopped")
    resumed = counts(tmp_path / "stopped")
    assert resumed and resumed == counts(tmp_path / "clean")


def test_large_batches_make_more_tasks(spark, data_root, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(ratings, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(stream_jobs, "_overwrite_partitions", lambda counts, *_: written.append((counts.rdd.getNumPartitions(), counts.count())))
    stream = stream_jobs.rating_stream(spark, os.path.join(data_root, "sf0.001"), "film_ratings.parquet")
    stream_jobs.start_daily_counts(spark, stream, str(tmp_path))
    events = ratings.events(spark.read.parquet(f"{data_root}/sf0.001/film_ratings.parquet"))
    days = events.select("movie_id", ratings.utc_date(F.col("timestamp"))).distinct().count()
    assert written == [(-(-events.count() // 50), days)]
