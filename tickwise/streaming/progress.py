"""Progress log of a stream: one row for each batch, however long the stream runs.

Spark remembers only the latest batches of a running query. The log is written
while the query runs, before they are forgotten, and a restarted stream
continues it.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.streaming.candles import batch_progress

PROGRESS_SCHEMA = "batch_id bigint, input_rows bigint, watermark string, dropped_late bigint"


class ProgressGap(Exception):
    """Batches were forgotten before they could be logged."""


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """Per batch: rows read, the watermark in force and the rows it dropped as late."""
    return spark.read.schema(PROGRESS_SCHEMA).json(path).select(
        "batch_id", "input_rows", F.to_timestamp("watermark").alias("watermark"), "dropped_late")


def follow_progress(query: StreamingQuery, path: str, interval: float = 5.0, batches_per_file: int = 50) -> None:
    """Wait for a query to end and log each of its batches once under ``path``.

    Spark must remember more batches than end within ``interval`` seconds; if
    it forgot any, ``ProgressGap`` is raised. A failed query's error is raised
    after its last batches are logged.
    """
    spark = SparkSession.active()
    spark.createDataFrame([], PROGRESS_SCHEMA).write.mode("append").json(path)
    last = read_progress(spark, path).agg(F.max("batch_id")).first()[0]
    waiting: list[dict] = []
    ended, error = False, None
    while not ended:
        try:
            ended = query.awaitTermination(interval)
        except StreamingQueryException as failure:
            ended, error = True, failure
        for entry in batch_progress(query):
            if last is None or entry["batch_id"] > last:
                if last is not None and entry["batch_id"] != last + 1:
                    raise ProgressGap(f"batches {last + 1} to {entry['batch_id'] - 1} were not logged")
                waiting.append(entry)
                last = entry["batch_id"]
        if waiting and (ended or len(waiting) >= batches_per_file):
            rows = [tuple(entry.values()) for entry in waiting]
            spark.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1).write.mode("append").json(path)
            waiting = []
    if error:
        raise error
