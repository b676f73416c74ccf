"""Rejected lines of delivered rating files: reasons, arrival in parts and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from loomwork.streaming import deliveries

# Lines are made up for the test.
LINES = {
    "1\t2\t3\t4": None, "1\t2\t 5 \t-4\tmore": None, "+1\t2\t3\t4": None,
    "1\t2\t3": "bad_line", "": "bad_line", "x\t\t9\t": "null_key", " 1\t2\t3\t4": "null_key", "9223372036854775808\t2\t3\t4": "null_key",
    '"1"\t2\t3\t4': "null_key", "1\t2\t9\t2147483648": "null_time", "1\t2\t9\t": "null_time",
    "1\t2\t6\t4": "bad_rating", "1\t2\t\t4": "bad_rating", "1\t2\t5.0\t4": "bad_rating", "1\t2\t\u0665\t4": "bad_rating",
}


def test_lines_fail_for_the_first_reason(spark):
    lines = spark.createDataFrame([(line,) for line in LINES], "line string")
    assert {r.line: r.reason for r in lines.select("line", deliveries.line_rejection_reason(F.col("line")).alias("reason")).collect()} == LINES


def test_counts_hold_over_batches_and_restarts(spark, tmp_path):
    arrivals, root = str(tmp_path / "arrivals"), str(tmp_path / "out")
    rows = [(k, k % 3, "ratings" if k % 5 else "films", line) for k, line in enumerate([*LINES] * 4)]
    expected = {}
    for part in range(3):
        new = [r for r in rows if r[0] % 7 % 3 == part]
        spark.createDataFrame(new, deliveries.DELIVERY_LINES_SCHEMA).repartition(2).write.mode("append").parquet(arrivals)
        for _, delivery, file, line in new:
            if file == "ratings" and LINES[line]:
                expected[delivery, LINES[line]] = expected.get((delivery, LINES[line]), 0) + 1
        for _ in range(2):
            deliveries.start_quarantine(deliveries.delivery_stream(spark, arrivals, max_files_per_trigger=1), root)
            assert {(r.delivery, r.reason): r.rows for r in deliveries.read_quarantine_report(spark, root).collect()} == expected
    kept = spark.read.parquet(f"{root}/quarantine")
    assert kept.count() == sum(expected.values()) and set(kept.columns) >= {"line_no", "delivery", "line", "reason"}


def test_batch_that_runs_again_counts_once(spark, tmp_path):
    arrivals, root = str(tmp_path / "arrivals"), str(tmp_path / "out")
    spark.createDataFrame([(1, 1, "ratings", "bad")], deliveries.DELIVERY_LINES_SCHEMA).write.parquet(arrivals)
    deliveries.start_quarantine(deliveries.delivery_stream(spark, arrivals), root)
    (tmp_path / "out" / "checkpoint" / "commits" / "0").unlink()  # as after a stop before the batch was marked as done
    (tmp_path / "out" / "checkpoint" / "commits" / ".0.crc").unlink(missing_ok=True)
    deliveries.start_quarantine(deliveries.delivery_stream(spark, arrivals), root)
    assert [tuple(r) for r in deliveries.read_quarantine_report(spark, root).collect()] == [(1, "bad_line", 1)]
