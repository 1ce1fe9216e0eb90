"""Jobs over the warehouse's candle archive: clean-up, dashboards and rollups."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.config import work_dir
from tickwise.operators import archive, dashboard
from tickwise.operators.candles import with_window_hour
from tickwise.operators.trailing import trailing_day_range
from tickwise.sources.candle_tables import lookup_candles, read_candle_table, write_candle_table
from tickwise.sources.tables import read_candle_archive


def distinct_archive_candles(spark: SparkSession, root: str) -> DataFrame:
    """The archive with each candle the old sink inserted twice kept once."""
    return archive.dedup_candles(read_candle_archive(spark, root))


def archive_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of the archive: rows, distinct candles, candles stored twice or more, and those
    whose copies disagree.
    """
    return archive.duplicate_report(read_candle_archive(spark, root))


def archive_hourly(spark: SparkSession, root: str) -> DataFrame:
    """The archive's distinct minute candles rolled up into hourly candles per product."""
    return archive.hourly_rollup(distinct_archive_candles(spark, root))


def top_spread(spark: SparkSession, root: str) -> DataFrame:
    """The five products with the highest mean bid-ask spread over the archive."""
    return dashboard.top_products(distinct_archive_candles(spark, root), "avg_spread")


def top_price(spark: SparkSession, root: str) -> DataFrame:
    """The five products with the highest mean price over the archive."""
    return dashboard.top_products(distinct_archive_candles(spark, root), "avg_price")


def top_volatility(spark: SparkSession, root: str) -> DataFrame:
    """The five products with the highest mean volatility indicator over the archive."""
    return dashboard.top_products(distinct_archive_candles(spark, root), "ind_vlty")


def price_spread_volatility_series(spark: SparkSession, root: str) -> DataFrame:
    """Mean price, spread and volatility of each distinct archive candle, for time-series
    charts.
    """
    return dashboard.metric_series(distinct_archive_candles(spark, root))


def open_high_low_close_series(spark: SparkSession, root: str) -> DataFrame:
    """Open, high, low and close of each distinct archive candle, for OHLC charts."""
    return dashboard.ohlc_series(distinct_archive_candles(spark, root))


# Default lookup of the dashboard: one product over six hours.
LOOKUP_PRODUCT = "GATHM-USD"
LOOKUP_START = datetime(2026, 3, 1, 0, 0, tzinfo=timezone.utc)
LOOKUP_END = datetime(2026, 3, 1, 6, 0, tzinfo=timezone.utc)


def publish_archive_table(spark: SparkSession, root: str, path: str | None = None) -> str:
    """Write the de-duplicated archive as an hour-partitioned candle table."""
    target = path or work_dir(spark, "archive_candles")
    write_candle_table(distinct_archive_candles(spark, root), target)
    return target


def product_lookup(spark: SparkSession, root: str, product_id: str = LOOKUP_PRODUCT,
                   start: datetime = LOOKUP_START, end: datetime = LOOKUP_END,
                   table_path: str | None = None) -> DataFrame:
    """Candles of one product in [start, end), read from the hour-partitioned
    table, touching only the hour partitions of the range. When no table is
    given, the archive's candles of the range are published first."""
    if table_path is None:
        in_range = (F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end))
        candles = with_window_hour(archive.dedup_candles(read_candle_archive(spark, root).where(in_range)))
        path = work_dir(spark, "archive_range")
        write_candle_table(candles, path)
        # The schema is given because a range without candles leaves no files to take it from.
        table = spark.read.schema(candles.schema).parquet(path)
    else:
        table = read_candle_table(spark, table_path)
    return lookup_candles(table, product_id, start, end)


def rolling_day_range(spark: SparkSession, root: str) -> DataFrame:
    """Price range traded over the 24 hours up to each warehouse candle, beside the one the feed claims."""
    return trailing_day_range(read_candle_archive(spark, root))
