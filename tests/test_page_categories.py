"""Held-out accuracy by page category, and covariances of columns with large means."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from loomwork.operators import matrices
from loomwork.plans import models, pages


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("model", ["SVM", "DT"])
def test_categories_add_up_to_the_run(spark, data_root, folder, model):
    data_dir = f"{data_root}/{folder}"
    rows = models.page_category_accuracy(spark, data_dir, model).collect()
    run = models.page_classification_run(spark, data_dir, model).first()
    assert sum(r.test_rows for r in rows) == run.test_rows and sum(r.correct for r in rows) == run.correct
    assert len({r.alchemy_category for r in rows}) == len(rows) and all(r.accuracy == r.correct / r.test_rows for r in rows)


def test_each_page_counts_in_its_own_category(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    category = {r.line_no: r.alchemy_category for r in pages.parse_page_lines(spark, data_dir).select("line_no", "alchemy_category").collect()}
    expected = defaultdict(lambda: [0, 0])
    for r in models.linear_svm_clean(spark, data_dir).collect():
        expected[category[r.line_no]][0] += 1
        expected[category[r.line_no]][1] += r.prediction == r.label
    found = {r.alchemy_category: [r.test_rows, r.correct] for r in models.page_category_accuracy(spark, data_dir).collect()}
    assert found == dict(expected)


def test_covariance_of_columns_with_large_means(spark):
    x = np.random.default_rng(4).normal(1e8, 1, (500, 3)) * [1, -1, 1] + [0, 0, 1e8]
    rows = spark.createDataFrame([(r.tolist(),) for r in x], "features array<double>").repartition(5)
    found, n, means = matrices.gram_matrix(rows, 3, centre=True)
    assert n == 500 and np.allclose(means, x.mean(0), rtol=1e-12)
    assert np.allclose(found, np.cov(x.T), rtol=1e-6, atol=1e-6)
