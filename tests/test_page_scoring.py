"""The page-scoring stream against the batch model, over several batches and a restart."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomwork.operators.linear import saved_weights
from loomwork.plans import models, streams
from loomwork.sources import pages
from loomwork.streaming import pages as page_jobs


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_batches_and_restart_change_no_score(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    lines = spark.read.parquet(f"{data_dir}/page_lines.parquet")
    model, arrivals = str(tmp_path / "model"), str(tmp_path / "arrivals")
    models.save_svm(spark, data_dir, model)

    def arrive(part):
        lines.where(F.col("line_no") % 3 == part).repartition(2).write.mode("append").parquet(arrivals)

    def run():
        page_jobs.start_scoring(spark, page_jobs.page_stream(spark, arrivals, max_files_per_trigger=1), model, str(tmp_path / "out"))
        return rows(page_jobs.read_scores(spark, str(tmp_path / "out")))

    arrive(0)
    first = run()
    arrive(1)
    arrive(2)
    second = run()
    assert set(first) < set(second) and run() == second
    typed, rejected = pages.parse_pages(lines)
    assert [r[:2] for r in second] == rows(typed.select("line_no", "urlid"))
    assert rows(spark.read.parquet(str(tmp_path / "out" / "quarantine"))) == rows(rejected)

    weights = np.array(saved_weights(spark, model))
    margins = {r.line_no: float(np.array(r.features) @ weights) for r in pages.page_features(lines).collect()}
    assert {r[0]: r[2] for r in second} == pytest.approx(margins)
    assert all(r[3] == (1.0 if r[2] > 0 else 0.0) for r in second)


def test_job_agrees_with_the_batch_model(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    scored = {r.line_no: (r.margin, r.prediction) for r in streams.stream_page_scoring(spark, data_dir).collect()}
    batch = {r.line_no: (r.margin, r.prediction) for r in models.linear_svm_clean(spark, data_dir).collect()}
    assert batch and all(scored[k] == v for k, v in batch.items())
    assert scored == {r.line_no: (r.margin, r.prediction) for r in streams.stream_page_scoring(spark, data_dir).collect()}
