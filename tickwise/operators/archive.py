"""Clean up and reshape the warehouse's one-minute candles.

The old candle sink could insert a candle twice; copies agree except that open
and close may be swapped, and then either copy is right. ``dedup_candles``
keeps one copy per product and minute, choosing it deterministically so reruns
give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.values import hour_label
from tickwise.operators.candles import volatility_indicator
from tickwise.schemas import CANDLE_COLUMNS, CANDLE_VALUES

KEY = ["product_id", "window_start"]


def dedup_candles(candles: DataFrame) -> DataFrame:
    """One row per (product_id, window_start), all columns from one copy.

    The copy with the lowest open wins, and its close comes with it, so open
    and close always belong together. Every aggregate is a fixed-width
    ``min``/``max``/``min_by``, so Spark hash-aggregates map side first.
    """
    agreeing = [c for c in ["window_end"] + CANDLE_VALUES if c not in ("price_open", "price_close")]
    deduped = candles.groupBy(*KEY).agg(
        F.min("price_open").alias("price_open"),
        F.min_by("price_close", "price_open").alias("price_close"),
        *[F.max(c).alias(c) for c in agreeing],
    )
    return deduped.select(*CANDLE_COLUMNS)


def duplicate_report(candles: DataFrame) -> DataFrame:
    """Per hour of window_start: rows, distinct candles, keys held by two or
    more rows, and keys whose rows are not all identical (nulls equal)."""
    # A fingerprint of every value plus its null flag (so nulls compare equal
    # and cannot shift between columns) turns "all copies identical" into a
    # comparison of the least and greatest fingerprint per key.
    fingerprint = F.xxhash64(*[F.col(c) for c in CANDLE_COLUMNS],
                             *[F.col(c).isNull() for c in CANDLE_COLUMNS])
    per_key = candles.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.min(fingerprint) != F.max(fingerprint)).alias("conflict"),
    )
    return per_key.groupBy(hour_label(F.col("window_start")).alias("window_hour")).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("candles"),
        F.count_if(F.col("rows") > 1).alias("repeated"),
        F.count_if(F.col("conflict")).alias("conflicting"),
    )


def hourly_rollup(candles: DataFrame) -> DataFrame:
    """Roll distinct one-minute candles up into hourly candles per product.

    Open is the open of the hour's earliest candle and close the close of its
    latest; means are unweighted means of the minute values; the indicator is
    recomputed from the hourly mean and range.
    """
    hour_start = F.date_trunc("hour", F.col("window_start"))
    rolled = candles.groupBy("product_id", hour_start.alias("window_start")).agg(
        F.min_by("price_open", "window_start").alias("price_open"),
        F.max_by("price_close", "window_start").alias("price_close"),
        F.max("price_high").alias("price_high"),
        F.min("price_low").alias("price_low"),
        F.avg("avg_price").alias("avg_price"),
        F.avg("avg_volume").alias("avg_volume"),
        F.avg("avg_spread").alias("avg_spread"),
        F.max("high_24h").alias("high_24h"),
        F.min("low_24h").alias("low_24h"),
        F.count(F.lit(1)).alias("minutes"),
    )
    return rolled.select(
        "product_id", "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "price_open", "price_close", "price_high", "price_low",
        "avg_price", "avg_volume", "avg_spread",
        volatility_indicator("avg_price", "high_24h", "low_24h").alias("ind_vlty"),
        "high_24h", "low_24h", "minutes",
    )
