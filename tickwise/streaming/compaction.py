"""Rewrite the hours a candle stream has closed into the hour-partitioned table.

The stream's own sink is append-only and is never touched. An hour is closed
once the stream's watermark is at or past its end; closed hours not yet in the
table are written into it, clustered by product and start, and hours already
there are left as they are, so reruns only add hours.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.candles import with_window_hour
from tickwise.sources.candle_tables import PARTITION_COLUMN, clustered, require_present


def _existing_hours(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_path).select(PARTITION_COLUMN).distinct()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def compact_closed_hours(spark: SparkSession, sink_path: str, table_path: str,
                         watermark: datetime) -> None:
    """Append the candles of closed, not yet compacted hours to ``table_path``."""
    # A plain comparison of the column reaches the scan, which skips files of open hours.
    open_from = F.date_trunc("hour", F.lit(watermark))
    closed = with_window_hour(spark.read.parquet(sink_path).where(F.col("window_start") < open_from))
    existing = _existing_hours(spark, table_path)
    if existing is not None:
        closed = closed.join(existing, PARTITION_COLUMN, "left_anti")
    (clustered(require_present(closed)).write.mode("append")
     .partitionBy(PARTITION_COLUMN).parquet(table_path))
