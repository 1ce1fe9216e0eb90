"""Dashboard queries over candles: leaderboards, series and lookups.

"Average" is the plain mean of a candle column per product, rounded to six
decimals before ranking so that ties are decided by ``product_id`` rather than
by floating-point noise. Top-k runs as ``orderBy().limit()``, which Spark plans
as a per-partition top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Candle column behind each leaderboard metric.
METRICS = {"spread": "avg_spread", "price": "avg_price", "volatility": "ind_vlty"}


def product_means(candles: DataFrame, column: str, by: list[str] | None = None) -> DataFrame:
    """Per product (and ``by``), the mean of ``column`` rounded to 6 decimals."""
    keys = (by or []) + ["product_id"]
    return candles.groupBy(*keys).agg(F.round(F.avg(column), 6).alias(column))


def top_products(candles: DataFrame, column: str, k: int = 5) -> DataFrame:
    """The k products with the highest mean ``column``; nulls last, ties by id."""
    means = product_means(candles, column)
    top = means.orderBy(F.col(column).desc_nulls_last(), F.col("product_id").asc()).limit(k)
    rank = F.row_number().over(
        Window.orderBy(F.col(column).desc_nulls_last(), F.col("product_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "product_id", column)


def hourly_leaderboards(candles: DataFrame, k: int = 5) -> DataFrame:
    """Top k products per window_hour for each metric of ``METRICS``.

    One aggregation gives every product's three hourly means; they are then
    unpivoted to (hour, metric) rows and ranked by a window partitioned by
    (hour, metric), so each board is built in its own task.
    """
    means = candles.groupBy("window_hour", "product_id").agg(
        *[F.round(F.avg(column), 6).alias(metric) for metric, column in METRICS.items()])
    stacked = means.select(
        "window_hour", "product_id",
        F.explode(F.array(*[
            F.struct(F.lit(metric).alias("metric"), F.col(metric).alias("value"))
            for metric in METRICS
        ])).alias("m"),
    ).select("window_hour", "m.metric", "product_id", "m.value")
    order = Window.partitionBy("window_hour", "metric").orderBy(
        F.col("value").desc_nulls_last(), F.col("product_id").asc())
    ranked = stacked.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "window_hour", "metric", "rank", "product_id", "value")


def metric_series(candles: DataFrame) -> DataFrame:
    """Mean price, spread and volatility of each product over time."""
    return candles.select("product_id", "window_start", "avg_price", "avg_spread", "ind_vlty")


def ohlc_series(candles: DataFrame) -> DataFrame:
    """Open, high, low and close of each product over time."""
    return candles.select("product_id", "window_start", "price_open", "price_high",
                          "price_low", "price_close")
