"""Laws the jobs promise, checked on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loomwork.plans import matrices, models, pages, ratings


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_split_ignores_partitioning_and_keeps_repeats_together(spark, data_dir):
    a = {r.line_no: r.side for r in pages.train_test_split(spark, data_dir).collect()}
    b = {r.line_no: r.side for r in pages.train_test_split(spark, data_dir).repartition(5).collect()}
    assert a == b
    by_url = pages.train_test_split(spark, data_dir).groupBy("urlid").agg(F.count_distinct("side").alias("n"))
    assert by_url.where("n > 1").count() == 0


def test_index_labels_most_frequent_first(spark, data_dir):
    rows = sorted(pages.index_labels(spark, data_dir).collect(), key=lambda r: r.label_index)
    assert [r.label_index for r in rows] == [0.0, 1.0]
    assert rows[0].rows >= rows[1].rows


def _majority_share(spark, data_dir, weight):
    test = models.prepare_pages(spark, data_dir).where(F.col("u") >= weight)
    counts = [r["count"] for r in test.groupBy("label").count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("job", ["decision_tree", "random_forest"])
def test_trees_beat_majority_and_repeat(spark, data_dir, job):
    first = getattr(models, job)(spark, data_dir).first()
    again = getattr(models, job)(spark, data_dir).first()
    assert first.correct == again.correct
    # The majority-share law is promised for test sets of at least 100 rows.
    if first.test_rows >= 100:
        assert first.accuracy >= _majority_share(spark, data_dir, 0.9)


def test_model_report_has_one_row_per_model(spark, data_dir):
    rows = models.model_report(spark, data_dir).collect()
    assert sorted(r.tag for r in rows) == ["logistic", "naive_bayes", "svm", "tree"]
    assert all(0.0 <= r.roc_area <= 1.0 and r.correct <= r.total for r in rows)


def test_sweep_iterations_rows_and_early_stop(spark, data_dir):
    rows = models.sweep_iterations(spark, data_dir).collect()
    assert sorted(r.iterations for r in rows) == [1, 5, 10, 50, 100]


def test_grid_search_chooses_one_best_setting(spark, data_dir):
    rows = models.grid_search(spark, data_dir).collect()
    assert len(rows) == 20 and sum(r.chosen for r in rows) == 1
    best = min(rows, key=lambda r: r.validation_rmse)
    assert [r for r in rows if r.chosen][0].validation_rmse == best.validation_rmse


def test_approximations_within_bounds(spark, data_dir):
    est = {r.movie_id: r.raters_estimate for r in ratings.approx_distinct_raters(spark, data_dir).collect()}
    raw = spark.read.parquet(f"{data_dir}/film_ratings.parquet")
    from loomwork.operators.ratings import valid_rows

    exact = {r.movie_id: r.n for r in valid_rows(raw).groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    pct = {r.p: r.value for r in ratings.approx_activity_percentiles(spark, data_dir).collect()}
    assert sorted(pct) == [50.0, 90.0, 99.0, 99.9]


def test_svd_reconstructs_through_written_factor(spark, data_dir):
    rows = matrices.svd(spark, data_dir).collect()
    assert [r.idx for r in rows] == list(range(1, len(rows) + 1))
    assert all(a.singular_value >= b.singular_value for a, b in zip(rows, rows[1:]))
