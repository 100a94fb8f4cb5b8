"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings a job session should carry at any scale. Partition counts are left to the
# cluster; adaptive execution coalesces small shuffles and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tabforge",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor reaches (HDFS, object store), never a
    machine-local temporary folder. Jobs put checkpoints, stream progress and their stored
    tables below it.
    """
    base = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not base:
        base = spark.conf.get(CHECKPOINT_KEY, None)
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a shared folder before running jobs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only when none is set."""
    base = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(
        CHECKPOINT_KEY, None)
    if not base:
        spark.conf.set(CHECKPOINT_KEY, fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        base = fallback
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def job_dir(spark: SparkSession, job: str, *inputs: str, state: object = None) -> str:
    """Stable output folder for ``job`` run over ``inputs`` by this library version.

    The folder depends on the inputs and the version, so a rerun over the same inputs
    resumes or replaces its own earlier output, while runs over other inputs, or by a
    version whose output may differ, never share stream progress or saved models. ``state``
    is whatever else the output depends on, such as settings or the delivered files.
    """
    from tabforge import __version__
    digest = hashlib.sha1("\x00".join(os.path.abspath(i) if "://" not in i else i
                                      for i in inputs).encode()
                          + (b"" if state is None else repr(state).encode())).hexdigest()[:12]
    return f"{checkpoint_base(spark)}/tabforge/{__version__}/{job}/{digest}"
