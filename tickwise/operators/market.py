"""Market reports over long series: deepest falls, standing quotes and a price index.

A product's ticks are cut into hours. Each hour is worked through on its own and
leaves one row, and only these rows are put in sequence per product. So a
product with a large share of all ticks still fills many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.values import hour_label
from tickwise.operators.ticks import ARRIVAL_ORDER

HOUR_MS = 3_600_000


def _fall(peak: Column, trough: Column) -> Column:
    """A possible fall, ordered by its depth first."""
    return F.struct((1 - trough["price"] / peak["price"]).alias("drawdown"), peak["price"].alias("peak_price"), peak["at"].alias("peak_time"),
                    trough["price"].alias("trough_price"), trough["at"].alias("trough_time"))


def max_drawdown(ticks: DataFrame) -> DataFrame:
    """Per product, the deepest fall from a price to any later one and when both
    were seen; 0 and nulls where no price is below an earlier one. Prices of 0
    or less are left out. Of falls of equal depth any one may be given.
    """
    hour = F.floor(F.col("timestamp") / HOUR_MS)
    here = F.struct("price", F.col("event_time").alias("at"))
    rows = ticks.where("price > 0").select("product_id", hour.alias("_hour"), "timestamp", *ARRIVAL_ORDER, here.alias("_here"))
    so_far = Window.partitionBy("product_id", "_hour").orderBy("timestamp", *ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_peak", F.max("_here").over(so_far))
    hours = rows.groupBy("product_id", "_hour").agg(
        F.max(_fall(F.col("_peak"), F.col("_here"))).alias("inside"), F.max("_here").alias("top"), F.min("_here").alias("bottom"))
    # A fall over an hour's end goes from the greatest earlier price to the least one of the hour.
    earlier = Window.partitionBy("product_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("_before", F.max("top").over(earlier))
    across = F.when(F.col("_before").isNotNull(), _fall(F.col("_before"), F.col("bottom")))
    deepest = hours.groupBy("product_id").agg(F.max(F.greatest("inside", across)).alias("fall"))
    falls = F.col("fall.drawdown") > 0
    return deepest.select(
        "product_id", F.when(falls, F.col("fall.drawdown")).otherwise(0.0).alias("drawdown"),
        *[F.when(falls, F.col(f"fall.{c}")).alias(c) for c in ("peak_price", "peak_time", "trough_price", "trough_time")])


def quoted_spread_by_hour(ticks: DataFrame) -> DataFrame:
    """Per product and hour with a tick: how long quotes stood, and their spread
    weighted by that time, in price and in basis points of the middle price.

    A quote stands until the product's next greater timestamp, also over the end
    of its hour; the last one stands for no time. Of ticks with one timestamp the
    last to arrive counts. Quotes of 0 or less are left out.
    """
    spread = F.col("best_ask") - F.col("best_bid")
    quote = F.struct("timestamp", spread.alias("spread"), (10_000 * spread / ((F.col("best_ask") + F.col("best_bid")) / 2)).alias("bps"))
    quotes = ticks.where("best_bid > 0 and best_ask > 0").groupBy("product_id", "timestamp").agg(
        F.max_by(quote, F.struct(*ARRIVAL_ORDER)).alias("quote"))
    quotes = quotes.withColumn("_hour", F.floor(F.col("timestamp") / HOUR_MS).cast("bigint"))
    within = Window.partitionBy("product_id", "_hour").orderBy("timestamp")
    quotes = quotes.withColumn("_ms", F.coalesce(F.lead("timestamp").over(within) - F.col("timestamp"), F.lit(0)))
    hours = quotes.groupBy("product_id", "_hour").agg(
        F.min("timestamp").alias("first_at"), F.max("quote").alias("last"), F.sum("_ms").alias("ms"),
        *[F.sum(F.col("_ms") * F.col(f"quote.{c}")).alias(c) for c in ("spread", "bps")])
    along = Window.partitionBy("product_id").orderBy("_hour")
    hours = hours.select("*", F.lag("last").over(along).alias("_before"), F.lead("_hour").over(along).isNotNull().alias("_goes_on"))
    start = F.col("_hour") * HOUR_MS
    opening = F.when(F.col("_before").isNotNull(), F.col("first_at") - start).otherwise(0)
    closing = F.when(F.col("_goes_on"), start + HOUR_MS - F.col("last.timestamp")).otherwise(0)
    total = F.col("ms") + opening + closing

    def weighted(name: str) -> Column:
        return (F.col(name) + opening * F.coalesce(f"_before.{name}", F.lit(0.0)) + closing * F.col(f"last.{name}")) / total

    return hours.where(total > 0).select(
        "product_id", hour_label(F.timestamp_millis(start)).alias("window_hour"), total.cast("bigint").alias("quoted_ms"),
        weighted("spread").alias("avg_spread"), weighted("bps").alias("avg_spread_bps"))


def market_index(candles: DataFrame) -> DataFrame:
    """Per minute with a candle: products that have a price by then, how many rose
    and fell since the last such minute, and an equal-weighted index from 100.

    Only products with a candle in the minute can have moved, so nothing is
    filled in: the others count as unchanged. Candles with a close of 0 or less
    are left out. The minutes are put in sequence by one task, a row for each.
    """
    history = Window.partitionBy("product_id").orderBy("window_start")
    closes = candles.where("price_close > 0").select("product_id", "window_start", "price_close", F.lag("price_close").over(history).alias("_before"))
    change = F.col("price_close") / F.col("_before")
    minutes = closes.groupBy("window_start").agg(
        F.count_if(F.col("_before").isNull()).alias("_new"), F.count("_before").alias("_moved"), F.coalesce(F.sum(change), F.lit(0.0)).alias("_changes"),
        F.count_if(F.col("price_close") > F.col("_before")).alias("up"), F.count_if(F.col("price_close") < F.col("_before")).alias("down"))
    so_far = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    minutes = minutes.withColumn("products", F.sum("_new").over(so_far))
    known = F.col("products") - F.col("_new")
    mean = F.when(known > 0, (F.col("_changes") + known - F.col("_moved")) / known).otherwise(1.0)
    return minutes.withColumn("_log", F.log(mean)).select(
        "window_start", "products", "up", "down", (100 * F.exp(F.sum("_log").over(so_far))).alias("index_value"))
