"""Session helpers: where jobs write their tables and checkpoints.

Output tables, quarantine folders and streaming progress live under one shared work folder. On a
cluster that folder must be shared storage, so it is taken from the session: ``loomwork.work.dir``
if set, otherwise the folder named by ``spark.checkpoint.dir``. Only a local-mode session without
either setting gets a fresh folder of its own under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "loomwork.work.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, making one only for a local session without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    configured = _conf(spark, CHECKPOINT_CONF)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder on shared storage before running on a cluster"
        )
    local = tempfile.mkdtemp(prefix="loomwork-ckpt-")
    sc.setCheckpointDir(local)
    spark.conf.set(CHECKPOINT_CONF, local)
    return local


def computed_once(df: DataFrame) -> DataFrame:
    """Write rows that several passes read to the checkpoint folder, so that nothing stays cached when a job is done."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder under which jobs write their tables."""
    configured = _conf(spark, WORK_DIR_CONF)
    if configured:
        return configured
    base = os.path.join(checkpoint_dir(spark).rstrip("/"), "loomwork-tables")
    spark.conf.set(WORK_DIR_CONF, base)
    return base


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of a job's output under the work folder, for example ``output_path(s, 'films', 'clean')``."""
    return "/".join([work_dir(spark).rstrip("/"), *parts])
