"""Warehouse jobs: merge recomputed candles into the hour-partitioned table,
and reconcile it with candles recomputed from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.config import checkpoint_root, work_dir
from tickwise.functions.values import hour_label
from tickwise.operators.archive import dedup_candles
from tickwise.operators.candles import ohlcv, with_window_hour
from tickwise.operators.joins import bounded_broadcast
from tickwise.operators.warehouse import merge_candles, reconcile
from tickwise.plans.topic import typed_ticks
from tickwise.schemas import CANDLE_COLUMNS
from tickwise.sources.candle_tables import PARTITION_COLUMN, read_candle_table, write_candle_table
from tickwise.sources.tables import read_candle_archive


def upsert_candles(spark: SparkSession, table_path: str, new: DataFrame) -> None:
    """Replace candles of the same product and minute, add new ones, keep the
    rest. Only hour partitions holding new candles are read and rewritten; the
    merged hours are checkpointed first so the job never reads a folder it is
    overwriting. Running it again with the same candles changes nothing."""
    checkpoint_root(spark)
    # The new candles are materialised once; the hour list and the merge both
    # read the saved copy instead of recomputing them from the topic.
    new = with_window_hour(new).withColumn("source", F.lit("ticks")).checkpoint(eager=True)
    # Hour labels are few (one per hour of the backfill), so they are listed on
    # the Spark driver and become a literal partition filter on the table scan.
    hours = [r[0] for r in new.select(PARTITION_COLUMN).distinct().collect()]
    existing = read_candle_table(spark, table_path).where(F.col(PARTITION_COLUMN).isin(hours))
    merged = merge_candles(existing.select(*new.columns), new).checkpoint(eager=True)
    write_candle_table(merged, table_path, hours_only=True)


def merged_candle_table(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Publish the de-duplicated archive as the warehouse table (when no table
    is given), merge candles recomputed from the topic into it, and return the
    table."""
    path = table_path
    if path is None:
        path = work_dir(spark, "warehouse")
        archive = dedup_candles(read_candle_archive(spark, root)).withColumn(
            "source", F.lit("archive"))
        write_candle_table(archive, path)
    upsert_candles(spark, path, ohlcv(typed_ticks(spark, root)))
    return read_candle_table(spark, path).select(*CANDLE_COLUMNS, PARTITION_COLUMN, "source")


def reconciled_candles(spark: SparkSession, root: str) -> DataFrame:
    """Archive candles against candles recomputed from the topic, over the hours both cover.

    Only ticks of hours that the archive has are made into candles.
    """
    archive = read_candle_archive(spark, root)
    hours = archive.select(hour_label(F.col("window_start")).alias("_hour")).distinct()
    ticks = typed_ticks(spark, root).withColumn("_hour", hour_label(F.col("event_time")))
    ticks = ticks.join(bounded_broadcast(hours), "_hour", "left_semi").drop("_hour")
    return reconcile(archive, ohlcv(ticks))
