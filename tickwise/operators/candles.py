"""OHLCV candles per product over epoch-aligned event-time windows.

One candle per product and window holding at least one tick; empty windows
get no row. Open and close are the prices of the first and last tick by event
time, ties going to the earliest (open) and latest (close) arrival, so the
result does not depend on row order or file layout. Means are plain per-tick
means. The volatility indicator places the mean price inside the 24-hour range
seen in the window and is null when that range is flat.

The aggregate is a single ``groupBy`` on (product, window): Spark combines map
side, so only one partial row per product, window and task crosses the
shuffle, and a hot product is spread over its windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.values import hour_label, safe_ratio
from tickwise.schemas import CANDLE_COLUMNS

ONE_MINUTE = "1 minute"


def ohlcv(
    ticks: DataFrame,
    window: str = ONE_MINUTE,
    arrival: Sequence[str] = ("broker_time", "topic_partition", "partition_offset"),
    time_col: str = "event_time",
) -> DataFrame:
    """Candles of ``ticks`` (with event_time, spread and the tick columns).

    ``arrival`` names the columns that order ticks of equal timestamp by
    arrival. ``window`` is any Spark interval, e.g. "1 minute", "5 minutes".
    """
    order = F.struct("timestamp", *arrival)
    grouped = ticks.groupBy("product_id", F.window(time_col, window).alias("w"))
    candles = grouped.agg(
        F.min_by("price", order).alias("price_open"),
        F.max_by("price", order).alias("price_close"),
        F.max("price").alias("price_high"),
        F.min("price").alias("price_low"),
        F.avg("price").alias("avg_price"),
        F.avg("volume_24h").alias("avg_volume"),
        F.avg("spread").alias("avg_spread"),
        F.max("high_24h").alias("high_24h"),
        F.min("low_24h").alias("low_24h"),
    )
    return candles.select(
        "product_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "price_open", "price_close", "price_high", "price_low",
        "avg_price", "avg_volume", "avg_spread",
        volatility_indicator("avg_price", "high_24h", "low_24h").alias("ind_vlty"),
        "high_24h", "low_24h",
    )


def volatility_indicator(price: str, high: str, low: str):
    """(price - low) / (high - low), null on a flat range, not clamped."""
    return safe_ratio(F.col(price) - F.col(low), F.col(high) - F.col(low))


def with_window_hour(candles: DataFrame) -> DataFrame:
    """Add the hour partition label of each candle's start."""
    return candles.withColumn("window_hour", hour_label(F.col("window_start")))


def candle_columns(candles: DataFrame) -> DataFrame:
    return candles.select(*CANDLE_COLUMNS)
