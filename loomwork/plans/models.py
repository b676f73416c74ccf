"""Named jobs that train, score and compare classifiers on the labelled pages.

Two programs are covered. The *classification* flow cleans the named features once, holds out rows by
the hash split, and fits one of six models (naive Bayes, elastic-net logistic regression, a decision
tree, a random forest, boosted trees or a gradient-descent SVM). The *comparison* flow reads points by
position and reports training-set scores of gradient-descent models, naive Bayes and an entropy tree,
including sweeps over iterations, step sizes and penalties.

Prepared tables that several fits read are computed once and kept in the checkpoint folder; no job leaves a cached table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.functions.hashing import hash_fraction
from loomwork.operators import bayes, classifiers, features, linear, metrics
from loomwork.operators.descent import as_sparse, fit_logistic
from loomwork.operators.linear import HINGE, Candidate
from loomwork.plans.common import clean_pages, job_output, positional_points
from loomwork.plans.pages import POSITIONAL_WIDTH, scaled_category_points
from loomwork.session import computed_once
from loomwork.sources import pages, sinks

NAMED_WIDTH = len(pages.FEATURE_FIELDS)
SPLIT_SEED = 12345
# Held-out share: rows with u >= 0.8 for logistic regression, u >= 0.9 for the other models.
LR_TRAIN_WEIGHT = 0.8
TRAIN_WEIGHT = 0.9
# Second split of the logistic-regression training rows into fitting and validation rows.
VALIDATION_SEED = 54321
VALIDATION_TRAIN_WEIGHT = 0.8
# Gradient-descent settings of the comparison and SVM programs.
GD_ITERATIONS = 50
SVM_ITERATIONS = 10
SVM_REG = 0.01
MODEL_NAMES = ("NB", "LR", "DT", "RF", "GBT", "SVM")
SWEEP_ITERATIONS = (1, 5, 10, 50, 100)
SWEEP_STEPS = (0.001, 0.01, 0.1, 1.0, 10.0)
SWEEP_REGS = (0.001, 0.01, 0.1, 1.0, 10.0)
HOLDOUT_REGS = (0.0, 0.001, 0.0025, 0.005, 0.01)
HOLDOUT_SEED = 123
HOLDOUT_TRAIN_WEIGHT = 0.6


# ---------------------------------------------------------------- shared preparation


def with_split(cleaned: DataFrame) -> DataFrame:
    """Add the split fraction ``u`` to cleaned pages, computed once for several fits."""
    return computed_once(cleaned.withColumn("u", hash_fraction(SPLIT_SEED, F.col("urlid"))))


def prepare_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned named features with the split fraction ``u``."""
    return with_split(clean_pages(spark, data_dir))


def _sides(prepared: DataFrame, train_weight: float):
    return prepared.where(F.col("u") < train_weight), prepared.where(F.col("u") >= train_weight)


def _heldout_row(train: DataFrame, test_pred: DataFrame, fit_seconds: float | None = None) -> DataFrame:
    acc = metrics.accuracy(test_pred)
    out = acc.select(
        train.select(F.count(F.lit(1))).scalar().alias("train_rows"),
        F.col("total").alias("test_rows"),
        "correct",
        "accuracy",
    )
    if fit_seconds is not None:
        out = out.withColumn("fit_seconds", F.lit(float(fit_seconds)))
    return out


# ---------------------------------------------------------------- classification flow


def _naive_bayes_predictions(prepared: DataFrame):
    clamped = prepared.withColumn("features", F.transform("features", lambda x: F.when(x < 0, 0.0).otherwise(x)))
    train, test = _sides(clamped, TRAIN_WEIGHT)
    priors, thetas = bayes.fit_naive_bayes(train, NAMED_WIDTH)
    return train, bayes.predict_naive_bayes(test, priors, thetas)


def _tree_predictions(prepared: DataFrame, kind: str):
    train, test = _sides(prepared, TRAIN_WEIGHT)
    fitted = classifiers.fit_tree(train, kind)
    return train, classifiers.predict_tree(fitted, test), fitted.fit_seconds


def fit_svm(train: DataFrame, width: int = NAMED_WIDTH):
    """Weights of the gradient-descent SVM."""
    (c,) = linear.fit_gradient_descent(
        train, width, [Candidate(step=1.0, reg=SVM_REG, iterations=SVM_ITERATIONS)], loss=HINGE
    )
    return c.weights


def _svm_predictions(prepared: DataFrame):
    train, test = _sides(prepared, TRAIN_WEIGHT)
    return train, linear.score_linear(test, fit_svm(train))


def save_svm(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit the SVM on the train rows of the cleaned pages and save its weights under ``path``."""
    train, _ = _sides(prepare_pages(spark, data_dir), TRAIN_WEIGHT)
    linear.weights_table(spark, fit_svm(train)).write.mode("overwrite").parquet(path)


def grid_search_table(prepared: DataFrame) -> tuple[DataFrame, dict]:
    """Fit the 20 logistic-regression settings on fitting rows; rank by validation RMSE."""
    train, _ = _sides(prepared, LR_TRAIN_WEIGHT)
    v = hash_fraction(VALIDATION_SEED, F.col("urlid"))
    fitting = classifiers.as_vectors(train.where(v < VALIDATION_TRAIN_WEIGHT)).persist(StorageLevel.MEMORY_AND_DISK)
    validation = classifiers.as_vectors(train.where(v >= VALIDATION_TRAIN_WEIGHT))
    settings = classifiers.logistic_settings()
    try:
        with ThreadPoolExecutor(max_workers=4) as pool:
            models = list(pool.map(lambda s: classifiers.logistic_learner(s).fit(fitting), settings))
        scored = None
        for idx, model in enumerate(models):
            part = model.transform(validation).select(F.lit(idx).alias("setting"), "prediction", "label")
            scored = part if scored is None else scored.unionByName(part)
        rmse = {
            r["setting"]: r["rmse"]
            for r in scored.groupBy("setting")
            .agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse"))
            .collect()
        }
    finally:
        fitting.unpersist()
    ranked = [(rmse.get(i) if rmse.get(i) is not None else float("inf"), i) for i in range(len(settings))]
    best = min(ranked)[1]
    rows = [
        (s["reg_param"], s["fit_intercept"], s["elastic_net"], rmse.get(i), i == best) for i, s in enumerate(settings)
    ]
    table = prepared.sparkSession.createDataFrame(
        rows, "reg_param DOUBLE, fit_intercept BOOLEAN, elastic_net DOUBLE, validation_rmse DOUBLE, chosen BOOLEAN"
    )
    return table, settings[best]


def _logistic_predictions(prepared: DataFrame):
    _, best = grid_search_table(prepared)
    train, test = _sides(prepared, LR_TRAIN_WEIGHT)
    model = classifiers.logistic_learner(best).fit(classifiers.as_vectors(train))
    pred = model.transform(classifiers.as_vectors(test)).select("line_no", "prediction", "label")
    return train, pred


def _run_model(prepared: DataFrame, model: str):
    """(train rows, test predictions, fit seconds or None) of one named model."""
    if model == "NB":
        train, pred = _naive_bayes_predictions(prepared)
        return train, pred, None
    if model == "LR":
        train, pred = _logistic_predictions(prepared)
        return train, pred, None
    if model == "SVM":
        train, pred = _svm_predictions(prepared)
        return train, pred, None
    kind = {"DT": "tree", "RF": "forest", "GBT": "boosted"}[model]
    return _tree_predictions(prepared, kind)


def page_classification_run(spark: SparkSession, data_dir: str, model: str = "SVM") -> DataFrame:
    """Clean the pages once, fit the named model on train rows and report held-out accuracy."""
    if model not in MODEL_NAMES:
        raise ValueError(f"unknown model {model!r}; expected one of {', '.join(MODEL_NAMES)}")
    prepared = prepare_pages(spark, data_dir)
    train, pred, _ = _run_model(prepared, model)
    row = _heldout_row(train, pred).select(F.lit(model).alias("model"), "*")
    return spark.createDataFrame(row.collect(), row.schema)


def page_category_accuracy(spark: SparkSession, data_dir: str, model: str = "SVM") -> DataFrame:
    """Held-out accuracy of the named model by page category; a missing category ('?') counts as one."""
    if model not in MODEL_NAMES:
        raise ValueError(f"unknown model {model!r}; expected one of {', '.join(MODEL_NAMES)}")
    # Models hand back the line number only. A number of its own for every row also tells repeated lines apart.
    cleaned = clean_pages(spark, data_dir, "alchemy_category").withColumn("line_no", F.monotonically_increasing_id())
    prepared = with_split(cleaned)
    _, pred, _ = _run_model(prepared, model)
    by_category = pred.select("line_no", "prediction", "label").join(prepared.select("line_no", "alchemy_category"), "line_no")
    right = F.count_if(F.col("prediction") == F.col("label"))
    return by_category.groupBy("alchemy_category").agg(
        F.count(F.lit(1)).alias("test_rows"), right.alias("correct"), (right / F.count(F.lit(1))).alias("accuracy")
    )


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    train, pred = _naive_bayes_predictions(prepare_pages(spark, data_dir))
    return _heldout_row(train, pred)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    train, pred = _logistic_predictions(prepare_pages(spark, data_dir))
    row = _heldout_row(train, pred)
    reg = metrics.regression_metrics(pred)
    return row.select(
        "*", *[reg.select(c).scalar().alias(c) for c in ("mse", "rmse", "r2", "explained_variance")]
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = grid_search_table(prepare_pages(spark, data_dir))
    return table


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    train, pred, secs = _tree_predictions(prepare_pages(spark, data_dir), "tree")
    return _heldout_row(train, pred, secs)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    train, pred, secs = _tree_predictions(prepare_pages(spark, data_dir), "forest")
    return _heldout_row(train, pred, secs)


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of boosted trees, also written as CSV and text lines with a score report."""
    _, pred, _ = _tree_predictions(prepare_pages(spark, data_dir), "boosted")
    out = computed_once(pred.select("line_no", "prediction", "label"))
    sinks.write_csv(out.select("prediction", "label"), job_output(spark, data_dir, "boosted_trees", "predictions_csv"))
    sinks.write_text_lines(out, job_output(spark, data_dir, "boosted_trees", "predictions_text"), "prediction")
    report = metrics.accuracy(out).select(
        "*", *[metrics.regression_metrics(out).select(c).scalar().alias(c) for c in ("mse", "rmse", "r2", "explained_variance")]
    )
    report.write.mode("overwrite").json(job_output(spark, data_dir, "boosted_trees", "report"))
    return out


def linear_svm_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    _, pred = _svm_predictions(prepare_pages(spark, data_dir))
    return pred.select("line_no", "margin", "prediction", "label")


# ---------------------------------------------------------------- comparison flow (positional points)


def _points(spark: SparkSession, data_dir: str, with_keys: bool = False) -> DataFrame:
    return computed_once(positional_points(spark, data_dir, with_keys))


def fit_logistic_gd(points: DataFrame, width: int = POSITIONAL_WIDTH, step: float = 1.0, reg: float = 0.0,
                    iterations: int = GD_ITERATIONS):
    (c,) = linear.fit_gradient_descent(points, width, [Candidate(step=step, reg=reg, iterations=iterations)])
    return c.weights


def logistic_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear.weights_table(spark, fit_logistic_gd(_points(spark, data_dir)).tolist())


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _points(spark, data_dir)
    return linear.score_linear(pts, fit_svm(pts, POSITIONAL_WIDTH)).select("line_no", "margin", "prediction", "label")


def training_loss_history(
    spark: SparkSession, data_dir: str, iterations: int = 2, fraction: float = 1.0, start=None
) -> DataFrame:
    """Loss and weights after each iteration of an L2-penalized fit, on all rows or a ``fraction`` of them each time."""
    points = computed_once(as_sparse(positional_points(spark, data_dir)))
    start = [0.0] * POSITIONAL_WIDTH if start is None else start
    history = fit_logistic(points, start, step=0.1, reg=1.0, iterations=iterations, fraction=fraction)
    return spark.createDataFrame(history, "iteration INT, loss DOUBLE, weights ARRAY<DOUBLE>")


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _points(spark, data_dir)
    w = fit_logistic_gd(pts)
    scored = linear.score_linear(pts, w)
    return scored.select(
        "line_no", "margin", (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))).alias("probability"),
        "prediction", "label",
    )


def score_one(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _points(spark, data_dir)
    w = fit_logistic_gd(pts)
    first = pts.orderBy("line_no").limit(1)
    return linear.score_linear(first, w).select("line_no", "prediction", "label")


def _entropy_tree_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    learner = DecisionTreeClassifier(
        featuresCol="fvec", labelCol="label", impurity="entropy", maxDepth=5, maxBins=32, seed=classifiers.MODEL_SEED
    )
    model = learner.fit(classifiers.as_vectors(train))
    scored = model.transform(classifiers.as_vectors(test))
    return scored.select(
        "line_no", F.when(F.col("prediction") > 0.5, 1.0).otherwise(0.0).alias("prediction"), "label"
    )


def entropy_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _points(spark, data_dir, with_keys=True).withColumn("u", hash_fraction(SPLIT_SEED, F.col("urlid")))
    train, test = _sides(pts, TRAIN_WEIGHT)
    pred = _entropy_tree_predictions(train, test)
    return metrics.zero_one_report(pred).select(
        F.lit("Basic Trained Model").alias("tag"), F.lit("DecisionTreeModel").alias("model"), "*"
    )


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-set report of four models fitted on all positional points."""
    pts = _points(spark, data_dir)
    logistic, svm = linear.fit_gradient_descent(
        pts, POSITIONAL_WIDTH, [Candidate(step=1.0, reg=0.0, iterations=GD_ITERATIONS)]
    )[0], linear.fit_gradient_descent(
        pts, POSITIONAL_WIDTH, [Candidate(step=1.0, reg=SVM_REG, iterations=SVM_ITERATIONS)], loss=HINGE
    )[0]
    clamped = pts.withColumn("features", F.transform("features", lambda x: F.when(x < 0, 0.0).otherwise(x)))
    priors, thetas = bayes.fit_naive_bayes(clamped, POSITIONAL_WIDTH)
    preds = {
        ("logistic", "LogisticRegressionModel"): linear.score_linear(pts, logistic.weights),
        ("svm", "SVMModel"): linear.score_linear(pts, svm.weights),
        ("naive_bayes", "NaiveBayesModel"): bayes.predict_naive_bayes(clamped, priors, thetas),
        ("tree", "DecisionTreeModel"): _entropy_tree_predictions(pts, pts),
    }
    return _union_reports(spark, [(
        {"tag": tag, "model": name}, p.select("prediction", "label")) for (tag, name), p in preds.items()
    ])


def _union_reports(spark: SparkSession, parts) -> DataFrame:
    """Score each (labels, predictions) part and collect the small report rows into one table."""
    rows, schema = [], None
    for labels, pred in parts:
        rep = metrics.zero_one_report(pred)
        rep = rep.select(*[F.lit(v).alias(k) for k, v in labels.items()], "*")
        schema = rep.schema
        rows.extend(rep.collect())
    return spark.createDataFrame(rows, schema)


def _gd_reports(spark: SparkSession, pts: DataFrame, width: int, candidates, label_rows, weights_of) -> DataFrame:
    linear.fit_gradient_descent(pts, width, candidates)
    parts = [
        (label, linear.score_linear(pts, weights_of(c)).select("prediction", "label"))
        for c, label in zip(candidates, label_rows)
    ]
    return _union_reports(spark, parts)


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    sets = {
        "basic": _points(spark, data_dir),
        "scaled": features.standardize(_points(spark, data_dir)),
        "category_scaled": scaled_category_points(spark, data_dir),
    }
    parts = []
    for tag, pts in sets.items():
        pts = computed_once(pts.select("features", "label"))
        width = features.feature_width(pts)
        w = fit_logistic_gd(pts, width)
        parts.append(({"tag": tag}, linear.score_linear(pts, w).select("prediction", "label")))
    return _union_reports(spark, parts)


def _scaled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    pts = computed_once(scaled_category_points(spark, data_dir))
    return pts, features.feature_width(pts)


def sweep_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, width = _scaled(spark, data_dir)
    top = max(SWEEP_ITERATIONS)
    (c,) = linear.fit_gradient_descent(
        pts, width, [Candidate(step=1.0, reg=0.0, iterations=top, record_at=SWEEP_ITERATIONS)]
    )
    parts = [
        ({"iterations": it}, linear.score_linear(pts, c.snapshots[it]).select("prediction", "label"))
        for it in SWEEP_ITERATIONS
    ]
    return _union_reports(spark, parts).withColumn("iterations", F.col("iterations").cast("int"))


def sweep_step_size(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, width = _scaled(spark, data_dir)
    cands = [Candidate(step=s, reg=0.0, iterations=GD_ITERATIONS) for s in SWEEP_STEPS]
    return _gd_reports(spark, pts, width, cands, [{"step": s} for s in SWEEP_STEPS], lambda c: c.weights)


def sweep_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, width = _scaled(spark, data_dir)
    cands = [Candidate(step=1.0, reg=r, iterations=GD_ITERATIONS) for r in SWEEP_REGS]
    return _gd_reports(spark, pts, width, cands, [{"reg_param": r} for r in SWEEP_REGS], lambda c: c.weights)


def holdout_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    pts, width = _scaled(spark, data_dir)
    pts = pts.withColumn("u", hash_fraction(HOLDOUT_SEED, F.col("urlid")))
    train, test = _sides(pts, HOLDOUT_TRAIN_WEIGHT)
    cands = [Candidate(step=1.0, reg=r, iterations=GD_ITERATIONS) for r in HOLDOUT_REGS]
    linear.fit_gradient_descent(train, width, cands)
    rows = []
    for r, c in zip(HOLDOUT_REGS, cands):
        tr = metrics.curve_areas(linear.score_linear(train, c.weights).select(F.col("prediction").alias("score"), "label"))
        te = metrics.curve_areas(linear.score_linear(test, c.weights).select(F.col("prediction").alias("score"), "label"))
        a, b = tr.first(), te.first()
        rows.append((r, a["pr_area"], a["roc_area"], b["pr_area"], b["roc_area"]))
    return spark.createDataFrame(
        rows, "reg_param DOUBLE, train_pr_area DOUBLE, train_roc_area DOUBLE, test_pr_area DOUBLE, test_roc_area DOUBLE"
    )
