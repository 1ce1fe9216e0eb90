"""Price range of the trailing 24 hours for every candle, in linear time.

A trailing day always covers the end of one calendar day and the start of the
next. So two running extremes are enough: one forward through each day, one
backward. Every task handles one product's day, however long its history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.values import safe_ratio

DAY_MICROS = 86_400_000_000


def trailing_day_range(candles: DataFrame) -> DataFrame:
    """Greatest and least traded price of the 24 hours up to each candle, the
    candle's place between them, and the range that the feed claims.

    Copies of a candle may differ in open and close, which don't matter here.
    Minutes without a candle are not filled.
    """
    once = candles.groupBy("product_id", "window_start").agg(
        *[F.max(c).alias(c) for c in ("price_high", "avg_price", "high_24h")],
        *[F.min(c).alias(c) for c in ("price_low", "low_24h")])
    once = once.select("*", F.unix_micros("window_start").alias("_at"), F.unix_date(F.to_date("window_start")).alias("_day"))
    forward = Window.partitionBy("product_id", "_day").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    backward = forward.orderBy(F.desc("_at")).rowsBetween(Window.unboundedPreceding, 0)

    def extremes(window):
        return F.struct(F.count(F.lit(1)).over(window).alias("minutes"), F.max("price_high").over(window).alias("high"),
                        F.min("price_low").over(window).alias("low"))

    rows = once.select("*", extremes(forward).alias("_today"), extremes(backward).alias("_rest"))
    # A candle's backward extremes count for candles of the next day that are less than 24 hours later.
    own, rest = F.col("_own"), F.when(~F.col("_own"), F.col("_rest"))
    rows = rows.withColumn("_own", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn("_row", F.struct(
        own.alias("own"), F.when(own, F.col("_at")).otherwise(F.col("_at") + DAY_MICROS).alias("at"),
        F.when(own, F.col("_day")).otherwise(F.col("_day") + 1).alias("day"), rest.alias("rest")))
    # Backwards in time, the last one seen starts the part of yesterday that still counts. At equal
    # times the candle itself comes first, because exactly 24 hours ago is too long.
    seen = Window.partitionBy("product_id", "_row.day").orderBy(F.desc("_row.at"), F.desc("_row.own")).rowsBetween(
        Window.unboundedPreceding, 0)
    rows = rows.withColumn("_yesterday", F.last("_row.rest", ignorenulls=True).over(seen)).where("_row.own")
    high = F.greatest("_today.high", "_yesterday.high")
    low = F.least("_today.low", "_yesterday.low")
    return rows.select(
        "product_id", "window_start",
        (F.col("_today.minutes") + F.coalesce("_yesterday.minutes", F.lit(0))).alias("minutes"),
        high.alias("day_high"), low.alias("day_low"), safe_ratio(F.col("avg_price") - low, high - low).alias("day_vlty"),
        F.col("high_24h").alias("feed_high"), F.col("low_24h").alias("feed_low"))
