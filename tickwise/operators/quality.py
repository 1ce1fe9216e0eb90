"""Reports on tick quality and timeliness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.values import hour_label

ARRIVAL = ("broker_time", "topic_partition", "partition_offset")
WATERMARK_DELAY_MS = 5_000
MINUTE_MS = 60_000


def quote_anomalies(ticks: DataFrame) -> DataFrame:
    """Per product: ticks, crossed quotes, prices outside the 24-hour range and
    flat ranges. All of these are valid ticks; the report only counts them."""
    return ticks.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(F.col("best_bid") > F.col("best_ask")).alias("crossed"),
        F.count_if((F.col("price") < F.col("low_24h")) | (F.col("price") > F.col("high_24h")))
        .alias("out_of_range"),
        F.count_if(F.col("high_24h") == F.col("low_24h")).alias("flat"),
    )


def with_delay(ticks: DataFrame) -> DataFrame:
    """Delay from event time to broker storage in ms (negative if the clock of
    the producer ran ahead), and the broker hour."""
    return ticks.select(
        "*",
        (F.unix_millis("broker_time") - F.col("timestamp")).alias("delay_ms"),
        hour_label(F.col("broker_time")).alias("hour"),
    )


def latency_by_hour(ticks: DataFrame) -> DataFrame:
    d = with_delay(ticks)
    return d.groupBy("hour").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.avg("delay_ms").alias("avg_delay_ms"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.count_if(F.col("delay_ms") > 5_000).alias("over_5s"),
        F.count_if(F.col("delay_ms") > 60_000).alias("over_60s"),
    )


def latency_quantiles(ticks: DataFrame, accuracy: int = 20_000) -> DataFrame:
    """Approximate p50, p99 and p99.9 of the delay per broker hour.

    ``percentile_approx`` keeps a bounded sketch per group, merged map side,
    with rank error at most n / accuracy.
    """
    d = with_delay(ticks)
    q = F.percentile_approx("delay_ms", [0.5, 0.99, 0.999], accuracy)
    return d.groupBy("hour").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "hour", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"),
        F.col("q")[2].alias("p999"))


def spread_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of the spread per product."""
    q = F.percentile_approx("spread", [0.5, 0.9, 0.99], accuracy)
    return ticks.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "product_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def with_prior_max_timestamp(ticks: DataFrame, arrival: Sequence[str] = ARRIVAL,
                             block: str = "minute") -> DataFrame:
    """Add ``prior_max``: the greatest timestamp among ticks that arrived
    strictly before each tick (null for the very first).

    A running maximum over the whole arrival order, computed without one
    global task: ticks are cut into blocks of broker time; each block's own
    maximum is folded into a prefix over the (few) blocks, and inside a block a
    running window adds the ticks that came before.
    """
    first = arrival[0]
    blocked = ticks.withColumn("_block", F.date_trunc(block, F.col(first)))
    per_block = blocked.groupBy("_block").agg(F.max("timestamp").alias("_block_max"))
    before_block = per_block.select(
        "_block",
        F.max("_block_max").over(
            Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_before_block"))
    inside = Window.partitionBy("_block").orderBy(*arrival).rowsBetween(
        Window.unboundedPreceding, -1)
    running = blocked.withColumn("_inside", F.max("timestamp").over(inside))
    # The running side is already hash-partitioned by block, so only the
    # small block table moves; adaptive execution broadcasts it instead when
    # its measured size is small. Counting it first would recompute the ticks.
    joined = running.join(before_block, "_block", "left")
    return joined.withColumn(
        "prior_max", F.greatest(F.col("_before_block"), F.col("_inside"))
    ).drop("_block", "_inside", "_before_block")


def late_flags(ticks: DataFrame, delay_ms: int = WATERMARK_DELAY_MS,
               window_ms: int = MINUTE_MS, arrival: Sequence[str] = ARRIVAL) -> DataFrame:
    """Mark ticks a watermark of ``delay_ms`` would treat as late: some earlier
    arrival has a timestamp at least the end of this tick's window plus the
    delay."""
    window_end = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(window_ms)) + window_ms
    marked = with_prior_max_timestamp(ticks, arrival)
    return marked.withColumn("late", F.coalesce(F.col("prior_max") >= window_end + delay_ms,
                                                F.lit(False)))


def late_tick_report(ticks: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Per product: ticks, late ticks, and how far behind the latest one was."""
    flagged = late_flags(ticks, delay_ms)
    behind = F.when(F.col("late"), F.col("prior_max") - F.col("timestamp"))
    return flagged.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if("late").alias("late"),
        F.max(behind).cast("bigint").alias("max_behind_ms"),
    )


def redeliveries(records: DataFrame) -> DataFrame:
    """Value texts held by two or more distinct records, with their count and
    first and last broker time.

    Whole texts are grouped only for candidates: a first pass counts distinct
    records per 64-bit hash of the text, which moves a few bytes per record
    instead of the text.
    """
    valued = records.where(F.col("value").isNotNull() & (F.col("value") != "")).select(
        "record_id", "broker_time", "value", F.xxhash64("value").alias("_h"))
    repeated_hashes = valued.groupBy("_h").agg(
        F.count_distinct("record_id").alias("_n")).where(F.col("_n") >= 2).select("_h")
    # Repeated hashes are few; adaptive execution broadcasts them when their
    # measured size allows, without a separate counting pass over the topic.
    candidates = valued.join(repeated_hashes, "_h", "left_semi")
    distinct_records = candidates.dropDuplicates(["record_id"])
    return distinct_records.groupBy("value").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("broker_time").alias("first_time"),
        F.max("broker_time").alias("last_time"),
    ).where(F.col("records") >= 2)


def minute_partials(ticks: DataFrame, arrival: Sequence[str] = ARRIVAL) -> DataFrame:
    """Per product and epoch minute: counts, sums and extremes that roll up
    exactly into longer spans."""
    order = F.struct("timestamp", *arrival)
    return ticks.groupBy(
        "product_id", F.date_trunc("minute", F.col("event_time")).alias("minute")
    ).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.min_by("price", order).alias("price_first"),
        F.max_by("price", order).alias("price_last"),
        F.max("price").alias("price_high"),
        F.min("price").alias("price_low"),
        F.sum("spread").alias("spread_sum"),
    )


def product_summary(ticks: DataFrame, arrival: Sequence[str] = ARRIVAL) -> DataFrame:
    """Whole-span summary per product.

    Built in two steps, per minute and then per product, so a product with a
    large share of the ticks is spread over its minutes in the first step.
    First and last price are those of the first and last minute.
    """
    minutes = minute_partials(ticks, arrival)
    return minutes.groupBy("product_id").agg(
        F.sum("ticks").cast("bigint").alias("ticks"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.min_by("price_first", "minute").alias("price_first"),
        F.max_by("price_last", "minute").alias("price_last"),
        F.max("price_high").alias("price_high"),
        F.min("price_low").alias("price_low"),
        (F.sum("spread_sum") / F.sum("ticks")).alias("avg_spread"),
        F.count(F.lit(1)).alias("minutes"),
    )


def hourly_coverage(ticks: DataFrame) -> DataFrame:
    """Per product and hour: minutes with a candle, ticks, single-tick minutes."""
    per_minute = ticks.groupBy(
        "product_id", F.date_trunc("minute", F.col("event_time")).alias("minute")
    ).agg(F.count(F.lit(1)).alias("ticks"))
    return per_minute.groupBy("product_id", hour_label(F.col("minute")).alias("window_hour")).agg(
        F.count(F.lit(1)).alias("minutes"),
        F.sum("ticks").cast("bigint").alias("ticks"),
        F.count_if(F.col("ticks") == 1).alias("single"),
    )
