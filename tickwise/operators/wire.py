"""Record encodings: tick-topic JSON, warehouse candle records and the legacy
per-tick metrics row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.values import safe_ratio
from tickwise.schemas import CANDLE_COLUMNS, TICK_KEYS

# Warehouse layout of window bounds: ISO-8601 with an explicit UTC offset.
WINDOW_BOUND_FORMAT = "yyyy-MM-dd'T'HH:mm:ssxxx"


def encode_ticks(ticks: DataFrame, *beside: str) -> DataFrame:
    """Ticks as topic records: key = product_id, value = flat ten-key JSON.
    Columns named in ``beside`` go along unchanged.

    ``to_json`` writes doubles in their shortest round-trip spelling, so
    parsing the value gives the tick back exactly.
    """
    value = F.to_json(F.struct(*[F.col(k) for k in TICK_KEYS]))
    return ticks.select("msg_id", "position", F.col("product_id").alias("record_key"),
                        value.alias("value"), *beside)


def topic_records(ticks: DataFrame) -> DataFrame:
    """Binary key/value pairs for a Kafka-compatible sink."""
    return ticks.select(
        F.encode(F.col("product_id"), "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(*[F.col(k) for k in TICK_KEYS])), "UTF-8").alias("value"),
    )


def candle_records(candles: DataFrame) -> DataFrame:
    """Candles as JSON insert records: ISO window bounds with ``+00:00`` and an
    explicit null volatility when there is none."""
    fields = [
        F.date_format(F.col(c), WINDOW_BOUND_FORMAT).alias(c)
        if c in ("window_start", "window_end") else F.col(c)
        for c in CANDLE_COLUMNS
    ]
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return candles.select("product_id", "window_start", record.alias("record"))


def tick_metrics(ticks: DataFrame) -> DataFrame:
    """Legacy per-tick row: time cut to the whole UTC second, spread rounded to
    8 decimals, daily range over the low, and the price's place in the range
    (null on a flat range, not clamped)."""
    return ticks.select(
        "record_id", "product_id",
        F.date_trunc("second", F.col("event_time")).alias("timestamp"),
        "price", "low_24h", "high_24h", "price_per_chg_24h", "volume_24h",
        "best_ask", "best_bid",
        F.bround(F.col("best_ask") - F.col("best_bid"), 8).alias("spread"),
        safe_ratio(F.col("high_24h") - F.col("low_24h"), F.col("low_24h")).alias("day_vlty"),
        safe_ratio(F.col("price") - F.col("low_24h"),
                   F.col("high_24h") - F.col("low_24h")).alias("ind_vlty"),
    )
