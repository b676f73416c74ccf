"""Models and metrics against closed forms and brute-force NumPy computations on small inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomwork.operators import bayes, classifiers, linear, metrics
from loomwork.operators.linear import HINGE, LOGISTIC, Candidate


def _confusion_rows(tp, fp, fn, tn):
    return [(1.0, 1.0)] * tp + [(1.0, 0.0)] * fp + [(0.0, 1.0)] * fn + [(0.0, 0.0)] * tn


@pytest.mark.parametrize(
    "counts, acc, roc, pr",
    [((3, 1, 2, 4), 0.7, 0.7, 0.7), ((3, 1, 3, 1), 0.5, 0.5, 0.75)],
)
def test_zero_one_metrics_fixtures(spark, counts, acc, roc, pr):
    df = spark.createDataFrame(_confusion_rows(*counts), "prediction double, label double")
    row = metrics.zero_one_report(df).first()
    assert (row.accuracy, row.roc_area, row.pr_area) == pytest.approx((acc, roc, pr))
    areas = metrics.curve_areas(df.select(F.col("prediction").alias("score"), "label")).first()
    assert (areas.roc_area, areas.pr_area) == pytest.approx((roc, pr))


def test_regression_metrics_fixture(spark):
    df = spark.createDataFrame(_confusion_rows(3, 1, 3, 1), "prediction double, label double")
    row = metrics.regression_metrics(df).first()
    assert (row.mse, row.r2, row.explained_variance) == pytest.approx((0.5, -5 / 3, 0.3125))
    assert row.rmse == pytest.approx(math.sqrt(0.5))


def _brute_areas(scores, labels):
    order = sorted(set(scores), reverse=True)
    pos = sum(labels)
    neg = len(labels) - pos
    roc_pts, pr_pts = [(0.0, 0.0)], []
    for s in order:
        tp = sum(1 for x, y in zip(scores, labels) if x >= s and y == 1)
        fp = sum(1 for x, y in zip(scores, labels) if x >= s and y == 0)
        roc_pts.append((fp / neg, tp / pos))
        pr_pts.append((tp / pos, tp / (tp + fp)))
    pr_pts.insert(0, (0.0, pr_pts[0][1]))
    return _trapezoids(roc_pts), _trapezoids(pr_pts)


def _trapezoids(pts):
    return sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:]))


def test_curve_areas_match_brute_force(spark):
    rng = np.random.default_rng(7)
    scores = [float(round(x, 1)) for x in rng.random(300)]
    labels = [int(rng.random() < 0.3 + 0.5 * s) for s in scores]
    df = spark.createDataFrame(list(zip(scores, [float(y) for y in labels])), "score double, label double")
    row = metrics.curve_areas(df.repartition(5)).first()
    roc, pr = _brute_areas(scores, labels)
    assert row.roc_area == pytest.approx(roc) and row.pr_area == pytest.approx(pr)


def _numpy_gd(x, y, step, reg, iterations, loss):
    w = np.zeros(x.shape[1])
    for t in range(1, iterations + 1):
        m = x @ w
        if loss == LOGISTIC:
            r = 1 / (1 + np.exp(-m)) - y
        else:
            z = 2 * y - 1
            r = np.where(z * m < 1, -z, 0.0)
        g = x.T @ r / len(y)
        eta = step / math.sqrt(t)
        new = w * (1 - eta * reg) - eta * g
        done = t >= 2 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1.0)
        w = new
        if done:
            break
    return w


@pytest.mark.parametrize("loss, step, reg, iterations", [(LOGISTIC, 1.0, 0.0, 50), (HINGE, 1.0, 0.01, 10), (LOGISTIC, 0.5, 0.1, 30)])
def test_gradient_descent_matches_numpy(spark, loss, step, reg, iterations):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 5))
    y = (x @ np.array([1.0, -2.0, 0.5, 0.0, 1.0]) + rng.normal(size=200) > 0).astype(float)
    df = spark.createDataFrame([(list(map(float, r)), float(v)) for r, v in zip(x, y)], "features array<double>, label double")
    (c,) = linear.fit_gradient_descent(df.repartition(4), 5, [Candidate(step=step, reg=reg, iterations=iterations)], loss=loss)
    assert np.allclose(c.weights, _numpy_gd(x, y, step, reg, iterations, loss), atol=1e-10)


def test_candidates_in_one_scan_equal_separate_fits(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(80, 3))
    y = (x[:, 0] > 0).astype(float)
    df = spark.createDataFrame([(list(map(float, r)), float(v)) for r, v in zip(x, y)], "features array<double>, label double")
    cands = [Candidate(step=s, iterations=20) for s in (0.01, 1.0, 10.0)]
    linear.fit_gradient_descent(df, 3, cands)
    for c in cands:
        assert np.allclose(c.weights, _numpy_gd(x, y, c.step, 0.0, 20, LOGISTIC), atol=1e-10)


def test_first_loss_is_ln2(spark):
    df = spark.createDataFrame([([0.3, 0.7], 1.0), ([0.1, 0.2], 1.0)], "features array<double>, label double")
    (c,) = linear.fit_gradient_descent(df, 2, [Candidate(step=0.1, reg=1.0, iterations=2)], track_loss=True)
    assert c.history[0][1] == pytest.approx(math.log(2))


def test_naive_bayes_closed_form(spark):
    rows = [([1.0, 0.0, 2.0], 0.0), ([0.0, 3.0, 1.0], 1.0), ([2.0, 1.0, 0.0], 0.0), ([0.0, 4.0, 0.0], 1.0), ([1.0, 1.0, 1.0], 1.0)]
    df = spark.createDataFrame(rows, "features array<double>, label double")
    priors, thetas = bayes.fit_naive_bayes(df, 3)
    x = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    for k, cls in enumerate((0.0, 1.0)):
        s = x[y == cls].sum(axis=0)
        assert priors[k] == pytest.approx(math.log(((y == cls).sum() + 1) / (len(y) + 2)))
        assert thetas[k] == pytest.approx(list(np.log((s + 1) / (s.sum() + 3))))
    pred = [r.prediction for r in bayes.predict_naive_bayes(df, priors, thetas).collect()]
    scores = np.array(priors) + x @ np.array(thetas).T
    assert pred == [float(np.argmax(s)) for s in scores]


def test_tree_predictions_stay_in_label_space(spark):
    # Class 1 is the majority, so a tree fitted on label indices would swap the classes if not mapped back.
    rows = [([float(i), 0.0], 1.0) for i in range(6)] + [([float(10 + i), 1.0], 0.0) for i in range(4)]
    df = spark.createDataFrame([(i, f, y) for i, (f, y) in enumerate(rows)], "line_no long, features array<double>, label double")
    fitted = classifiers.fit_tree(df, "tree")
    pred = classifiers.predict_tree(fitted, df)
    assert metrics.accuracy(pred).first().accuracy == 1.0
