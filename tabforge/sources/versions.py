"""Time-ordered version folders: outputs are added, never overwritten in place."""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def new_version(folder: str) -> str:
    """A fresh version folder below ``folder``; names sort by creation time."""
    return f"{folder.rstrip('/')}/version={time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def latest_version(spark: SparkSession, folder: str, marker: str = "part-*") -> str | None:
    """The newest complete version folder below ``folder``, or None when there is none.

    A version counts when it holds files matching ``marker`` (relative to the version
    folder): Spark's output committer moves data files into place only when the write
    commits, so a version cut short by a stop is not picked.
    """
    pattern = f"{folder.rstrip('/')}/version=*/{marker}"
    try:
        found = (spark.read.format("binaryFile").load(pattern)
                 .select(F.regexp_extract("path", r"/version=([^/]+)/", 1).alias("v"))
                 .agg(F.max("v").alias("v")).first())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if found is None or not found.v:
        return None
    return f"{folder.rstrip('/')}/version={found.v}"
