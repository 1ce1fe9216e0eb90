"""Streaming one-minute candles with an event-time watermark.

Ticks are decoded exactly as in the batch job. Event time is the tick's own
timestamp; the watermark trails the largest event time seen by a fixed delay
(5 seconds by default). A window is appended once, when the watermark passes
its end, and never updated. Ticks for an already closed window are dropped by
Spark and counted in ``numRowsDroppedByWatermark``.

Re-landed copies of a record are removed with state keyed by
(record_id, window): because the key carries the window, Spark expires that
state with the same ``window.end <= watermark`` rule as the aggregate, so the
de-duplication never drops a tick whose window is still open and its state
stays bounded.

Undecodable records go to a quarantine sink of their own and the job keeps
running.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.config import prepare_session, short_lived_state
from tickwise.operators.candles import volatility_indicator
from tickwise.operators.ticks import (
    ARRIVAL_ORDER,
    TOPIC_COLUMNS,
    parse_tick_values,
    undecodable_records,
    with_event_time,
    with_spread,
)
from tickwise.schemas import CANDLE_COLUMNS, TICK_RECORD_SCHEMA
from tickwise.sources.candle_tables import require_present

WATERMARK_DELAY = "5 seconds"
WINDOW = "1 minute"


def read_record_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Tick-topic records landed as Parquet files, read as a stream in the
    order the files were landed."""
    prepare_session(spark)
    reader = spark.readStream.schema(TICK_RECORD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_topic_stream(spark: SparkSession, servers: str, topic: str = "ticks",
                      starting_offsets: str = "latest") -> DataFrame:
    """Tick-topic records from a Kafka-compatible broker, in the landed shape.

    Needs the Spark Kafka connector on the classpath.
    """
    prepare_session(spark)
    return landed_records(spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                          .option("subscribe", topic).option("startingOffsets", starting_offsets).load())


def landed_records(raw: DataFrame) -> DataFrame:
    """Rows of a Kafka source (``key``, ``value``, ``partition``, ``offset``,
    ``timestamp``), streamed or not, in the landed shape of tick records."""
    return raw.select(
        # Partition and offset name a record; packed into one id.
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("record_id"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("partition_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("value"),
    )


def decode_stream(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ticks, quarantined records) of a record stream, without de-duplication."""
    ticks = parse_tick_values(records).where(F.col("reason").isNull()).select(*TOPIC_COLUMNS, "_tick.*")
    return with_spread(with_event_time(ticks)), undecodable_records(records)


def windowed_candles(ticks: DataFrame, delay: str = WATERMARK_DELAY, window: str = WINDOW,
                     drop_copies: bool = True) -> DataFrame:
    """Append-mode candles of a tick stream (or table) under a watermark.

    ``drop_copies`` removes re-landed copies of a record, as a landing folder
    may hold; a topic read directly has none, and the state can be skipped.
    """
    order = F.struct("timestamp", *ARRIVAL_ORDER)
    keyed = (ticks.withWatermark("event_time", delay)
             .withColumn("w", F.window("event_time", window)))
    if drop_copies:
        keyed = keyed.dropDuplicates(["record_id", "w"])
    candles = keyed.groupBy("product_id", "w").agg(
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
        "product_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "price_open", "price_close", "price_high", "price_low", "avg_price", "avg_volume",
        "avg_spread", volatility_indicator("avg_price", "high_24h", "low_24h").alias("ind_vlty"),
        "high_24h", "low_24h",
    ).select(*CANDLE_COLUMNS)


@dataclass
class CandleStreamPaths:
    """Where a candle stream keeps its outputs and its progress."""

    sink: str
    quarantine: str
    checkpoint: str


def start_candle_stream(records: DataFrame, paths: CandleStreamPaths,
                        available_now: bool = True, delay: str = WATERMARK_DELAY,
                        window: str = WINDOW,
                        drop_copies: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the candle sink and the quarantine sink, each with its own
    checkpoint. Returns (candle query, quarantine query)."""
    ticks, quarantine = decode_stream(records)
    # Only the few bad records are remembered, to set each aside once.
    quarantine = quarantine.dropDuplicates(["record_id"])
    candles = require_present(windowed_candles(ticks, delay, window, drop_copies))

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="10 seconds")

    with short_lived_state(records.sparkSession):
        candle_query = trigger(
            candles.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{paths.checkpoint}/candles")
        ).start(paths.sink)
    quarantine_query = trigger(
        quarantine.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{paths.checkpoint}/quarantine")
    ).start(paths.quarantine)
    return candle_query, quarantine_query


def batch_progress(query: StreamingQuery) -> list[dict]:
    """Per recent micro-batch: id, input rows, the watermark in force during the
    batch and rows it dropped as late (summed over stateful operators).

    Spark keeps the last ``spark.sql.streaming.numRecentProgressUpdates``
    batches (100 unless set); ``follow_progress`` logs those of a longer run."""
    out = []
    for progress in query.recentProgress:
        if "addBatch" not in (progress.get("durationMs") or {}):
            continue  # the report of an idle query, not of a batch
        ops = progress.get("stateOperators", [])
        out.append({
            "batch_id": progress.get("batchId"),
            "input_rows": progress.get("numInputRows"),
            "watermark": (progress.get("eventTime") or {}).get("watermark"),
            "dropped_late": sum(int(op.get("numRowsDroppedByWatermark", 0)) for op in ops),
        })
    return out


def progress_table(spark: SparkSession, query: StreamingQuery) -> DataFrame:
    """The per-batch progress of a query as a DataFrame (one row per batch:
    batch_id, input_rows, watermark, dropped_late)."""
    return spark.createDataFrame(
        batch_progress(query),
        "batch_id bigint, input_rows bigint, watermark string, dropped_late bigint",
    ).select("batch_id", "input_rows", F.to_timestamp("watermark").alias("watermark"),
             "dropped_late")


def dropped_late_rows(query: StreamingQuery) -> int:
    """Rows the watermark dropped, summed over the query's recent progress."""
    return sum(p["dropped_late"] for p in batch_progress(query))


def final_watermark(query: StreamingQuery):
    """The event-time watermark in force during the query's last batch, as ISO text."""
    progress = query.lastProgress or {}
    return (progress.get("eventTime") or {}).get("watermark")
