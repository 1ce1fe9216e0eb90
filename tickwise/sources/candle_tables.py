"""Hour-partitioned candle tables.

Candles are stored under ``window_hour=yyyy-MM-dd-HH`` folders, each hour's
file sorted by product and start, so a product filter skips row groups by their
Parquet statistics and a time filter that also names the hours reads only
those folders.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.candles import with_window_hour
from tickwise.schemas import CANDLE_COLUMNS, CANDLE_REQUIRED

PARTITION_COLUMN = "window_hour"


def require_present(candles: DataFrame, columns=CANDLE_REQUIRED) -> DataFrame:
    """Fail the job on a null in any required column instead of writing it."""
    return candles.select(*[
        F.coalesce(F.col(c), F.raise_error(F.lit(f"candle column {c} is null"))).alias(c)
        if c in columns else F.col(c)
        for c in candles.columns
    ])


def clustered(candles: DataFrame) -> DataFrame:
    """One task per hour, rows sorted by product and start within it."""
    return candles.repartition(PARTITION_COLUMN).sortWithinPartitions(
        PARTITION_COLUMN, "product_id", "window_start")


def write_candle_table(candles: DataFrame, path: str, hours_only: bool = False) -> None:
    """Write candles as an hour-partitioned Parquet table.

    By default the whole table is replaced, so a rerun leaves no duplicates.
    With ``hours_only`` only the hour partitions present in ``candles`` are
    replaced and all other hours are kept.
    """
    if PARTITION_COLUMN not in candles.columns:
        candles = with_window_hour(candles)
    out = clustered(require_present(candles)).write.mode("overwrite")
    if hours_only:
        out = out.option("partitionOverwriteMode", "dynamic")
    out.partitionBy(PARTITION_COLUMN).parquet(path)


def read_candle_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def hours_between(start: datetime, end: datetime) -> list[str]:
    """Hour labels that a half-open range [start, end) touches."""
    start = start.astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0)
    end = end.astimezone(timezone.utc)
    labels = []
    hour = start
    while hour < end:
        labels.append(hour.strftime("%Y-%m-%d-%H"))
        hour += timedelta(hours=1)
    return labels


def lookup_candles(table: DataFrame, product_id: str, start: datetime,
                   end: datetime) -> DataFrame:
    """Candles of one product with ``start <= window_start < end``.

    The hour labels of the range become a partition filter, so only those hour
    folders are listed and read; the product and time predicates are pushed to
    the Parquet scan.
    """
    hours = hours_between(start, end)
    return table.where(
        F.col(PARTITION_COLUMN).isin(hours)
        & (F.col("product_id") == F.lit(product_id))
        & (F.col("window_start") >= F.lit(start))
        & (F.col("window_start") < F.lit(end))
    ).select(*CANDLE_COLUMNS)


