"""Folders that are replaced as a whole: each load writes a new version, and one step switches to it.

A version counts only once the log names it. The log gets one small file for
each load, which appears in a single rename, so readers see the old version or
the new one and never a part. A failed load leaves the log and so the target
as they were. Loads of one target must not run at the same time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "number bigint, folder string"


def _log(spark: SparkSession, target: str) -> DataFrame:
    spark.createDataFrame([], _LOG_SCHEMA).write.mode("append").json(f"{target}/published")
    return spark.read.schema(_LOG_SCHEMA).json(f"{target}/published")


def new_version(target: str) -> str:
    """A folder for a version that isn't published yet."""
    return f"{target.rstrip('/')}/versions/{uuid.uuid4().hex}"


def publish_version(spark: SparkSession, target: str, folder: str) -> None:
    """Make ``folder`` the version that readers of ``target`` get."""
    number = _log(spark, target).agg(F.max("number")).first()[0] or 0
    spark.createDataFrame([(number + 1, folder)], _LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{target}/published")


def published_version(spark: SparkSession, target: str) -> str | None:
    """Folder of the version in force, or None before the first load."""
    return _log(spark, target).agg(F.max_by("folder", "number")).first()[0]
