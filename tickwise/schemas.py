"""Column names and types of the records the package reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Keys of one tick-topic record, in the order the producer writes them.
TICK_KEYS = [
    "timestamp", "type", "product_id", "price", "volume_24h", "low_24h",
    "high_24h", "price_per_chg_24h", "best_ask", "best_bid",
]
# The seven tick values that are prices, volumes or ratios.
TICK_NUMBERS = TICK_KEYS[3:]

# Ticker keys of a feed message and the tick column each becomes.
FEED_NUMBER_KEYS = {
    "price": "price",
    "volume_24_h": "volume_24h",
    "low_24_h": "low_24h",
    "high_24_h": "high_24h",
    "price_percent_chg_24_h": "price_per_chg_24h",
    "best_ask": "best_ask",
    "best_bid": "best_bid",
}

TICK_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.LongType()), T.StructField("type", T.StringType()),
     T.StructField("product_id", T.StringType())]
    + [T.StructField(name, T.DoubleType()) for name in TICK_NUMBERS]
)

# One-minute candle columns, in the order of the candle record.
CANDLE_COLUMNS = [
    "product_id", "window_start", "window_end", "price_open", "price_close",
    "price_high", "price_low", "avg_price", "avg_volume", "avg_spread",
    "ind_vlty", "high_24h", "low_24h",
]
# Candle columns that hold values rather than the key.
CANDLE_VALUES = CANDLE_COLUMNS[3:]
# Every candle column but the volatility indicator must be present.
CANDLE_REQUIRED = [c for c in CANDLE_COLUMNS if c != "ind_vlty"]

CANDLE_SCHEMA = T.StructType(
    [T.StructField("product_id", T.StringType()),
     T.StructField("window_start", T.TimestampType()),
     T.StructField("window_end", T.TimestampType())]
    + [T.StructField(name, T.DoubleType()) for name in CANDLE_VALUES]
)

# Columns of the tick topic as it lands.
TICK_RECORD_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("partition_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Columns of the landed feed messages.
FEED_MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("conn_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("raw", T.StringType()),
])

# The part of a catalogue response the package uses; other keys are ignored.
CATALOG_BODY_SCHEMA = T.StructType([
    T.StructField("products", T.ArrayType(T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("quote_currency_id", T.StringType()),
        T.StructField("base_currency_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("is_disabled", T.BooleanType()),
    ]))),
])

# Saved catalogue responses as they land.
CATALOG_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
