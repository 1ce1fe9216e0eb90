"""Reports over the tick topic: quality, timeliness and leaderboards.

Each report decodes the topic itself unless it is given ``ticks``: a tick
table decoded once, such as the one ``topic.publish_tick_tables`` writes, so
a pipeline running many reports parses the topic only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.config import checkpoint_root
from tickwise.operators import dashboard, market, quality
from tickwise.operators.candles import ohlcv, with_window_hour
from tickwise.operators.correlation import minute_returns, return_correlations
from tickwise.operators.wire import candle_records, tick_metrics
from tickwise.plans.topic import typed_ticks
from tickwise.sources.tables import read_tick_records


def _ticks(spark: SparkSession, root: str, ticks: DataFrame | None) -> DataFrame:
    return ticks if ticks is not None else typed_ticks(spark, root)


def quote_anomalies(spark: SparkSession, root: str, ticks: DataFrame | None = None) -> DataFrame:
    """Per product: ticks with crossed quotes, prices outside the 24-hour range and flat ranges."""
    return quality.quote_anomalies(_ticks(spark, root, ticks))


def ingest_latency(spark: SparkSession, root: str, ticks: DataFrame | None = None) -> DataFrame:
    """Per broker hour: delay from event time to broker storage, mean, maximum and counts over
    5 s and 60 s.
    """
    return quality.latency_by_hour(_ticks(spark, root, ticks))


def latency_quantiles(spark: SparkSession, root: str, ticks: DataFrame | None = None) -> DataFrame:
    """Per broker hour: approximate median, 99th and 99.9th percentile of the storage delay."""
    return quality.latency_quantiles(_ticks(spark, root, ticks))


def spread_quantiles(spark: SparkSession, root: str, ticks: DataFrame | None = None) -> DataFrame:
    """Per product: approximate median, 90th and 99th percentile of the bid-ask spread."""
    return quality.spread_quantiles(_ticks(spark, root, ticks))


def late_ticks(spark: SparkSession, root: str, ticks: DataFrame | None = None) -> DataFrame:
    """Per product: ticks a 5-second watermark would treat as late, and how far behind the
    latest was.
    """
    if ticks is None:
        # The report reads its ticks twice, so the few columns it needs are saved after one decoding.
        checkpoint_root(spark)
        ticks = typed_ticks(spark, root).select("product_id", "timestamp", *quality.ARRIVAL).checkpoint()
    return quality.late_tick_report(ticks)


def repeated_values(spark: SparkSession, root: str) -> DataFrame:
    """Tick values the producer stored more than once at different offsets, with their copies
    and times.
    """
    return quality.redeliveries(read_tick_records(spark, root))


def product_summary(spark: SparkSession, root: str, ticks: DataFrame | None = None) -> DataFrame:
    """Whole-span summary per product: ticks, first and last time and price, extremes, mean
    spread, minutes.
    """
    return quality.product_summary(_ticks(spark, root, ticks))


def coverage_by_hour(spark: SparkSession, root: str, ticks: DataFrame | None = None) -> DataFrame:
    """Per product and hour: minutes with a candle, ticks, and minutes built from a single tick."""
    return quality.hourly_coverage(_ticks(spark, root, ticks))


def hourly_leaderboards(spark: SparkSession, root: str, ticks: DataFrame | None = None) -> DataFrame:
    """Per hour: the top five products by mean spread, price and volatility of their minute
    candles.
    """
    candles = with_window_hour(ohlcv(_ticks(spark, root, ticks)))
    return dashboard.hourly_leaderboards(candles)


def candle_json(spark: SparkSession, root: str, ticks: DataFrame | None = None) -> DataFrame:
    """Minute candles as JSON insert records for an external warehouse."""
    return candle_records(ohlcv(_ticks(spark, root, ticks)))


def per_tick_metrics(spark: SparkSession, root: str, ticks: DataFrame | None = None) -> DataFrame:
    """The legacy per-tick table rebuilt from every decoded tick."""
    return tick_metrics(_ticks(spark, root, ticks))


def correlated_returns(spark: SparkSession, root: str, ticks: DataFrame | None = None) -> DataFrame:
    """How closely the prices of each pair of products move together from minute to minute."""
    return return_correlations(minute_returns(ohlcv(_ticks(spark, root, ticks))))


def deepest_falls(spark: SparkSession, root: str, ticks: DataFrame | None = None) -> DataFrame:
    """Per product: the deepest fall from a price to any later one."""
    return market.max_drawdown(_ticks(spark, root, ticks))


def quoted_spreads(spark: SparkSession, root: str, ticks: DataFrame | None = None) -> DataFrame:
    """Per product and hour: the bid-ask spread weighted by how long each quote stood."""
    return market.quoted_spread_by_hour(_ticks(spark, root, ticks))


def market_by_minute(spark: SparkSession, root: str, ticks: DataFrame | None = None) -> DataFrame:
    """Per minute: an equal-weighted price index over all products, and how many rose or fell."""
    return market.market_index(ohlcv(_ticks(spark, root, ticks)))
