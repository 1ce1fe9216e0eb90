"""Streaming ingest: feed messages in, ticks and dead letters out.

Messages are validated and flattened exactly as in the batch job. The two
outputs are separate streaming queries with their own checkpoints, so each
commits independently and a restart resumes each from its own offsets.

Re-landed copies share every column, the landing time included, so they are
removed with state keyed by msg_id. The subscription filter is a stream-static
join with the catalogue, or follows a stream of catalogue snapshots.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.config import prepare_session
from tickwise.operators import catalog, feed
from tickwise.operators.wire import topic_records
from tickwise.schemas import CATALOG_SNAPSHOT_SCHEMA, FEED_MESSAGE_SCHEMA
from tickwise.streaming.live_catalog import subscribed_ticks


def read_message_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Feed messages landed as Parquet files, read as a stream."""
    prepare_session(spark)
    reader = spark.readStream.schema(FEED_MESSAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_message_topic(spark: SparkSession, servers: str, topic: str,
                       starting_offsets: str = "latest") -> DataFrame:
    """Feed messages from a Kafka-compatible topic. Needs the Spark Kafka
    connector on the classpath."""
    prepare_session(spark)
    return landed_messages(spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())


def landed_messages(raw: DataFrame) -> DataFrame:
    """Rows of a Kafka source in the landed shape of feed messages: partition
    and offset make the message id, the broker time its landing time."""
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        F.col("partition").cast("bigint").alias("conn_id"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("raw"),
    )


def ingest_stream(messages: DataFrame, snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ticks, dead letters) of a message stream.

    Re-landed copies are removed by message id. No watermark drops a message,
    whatever its landing time, so the state holds every id seen; Spark's
    RocksDB state store keeps it on disk.
    """
    distinct = messages.dropDuplicates(["msg_id"])
    classified = feed.classify_messages(distinct)
    placed = catalog.with_catalog_in_force(classified, snapshots, "received_at")
    kept, _ = catalog.subscription_split(feed.accepted_tickers(placed), snapshots)
    return kept.select(*feed.TICK_OUTPUT), feed.dead_letters(classified)


@dataclass
class IngestPaths:
    ticks: str
    dead_letters: str
    checkpoint: str


def _start_sinks(ticks: DataFrame, letters: DataFrame, paths: IngestPaths, available_now: bool,
                 interval: str) -> tuple[StreamingQuery, StreamingQuery]:
    """Start a sink for the ticks and one for the dead letters, each with its own checkpoint."""
    def start(rows: DataFrame, path: str, name: str) -> StreamingQuery:
        writer = (rows.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{paths.checkpoint}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start(path)

    return start(ticks, paths.ticks, "ticks"), start(letters, paths.dead_letters, "dead_letters")


def start_ingest(messages: DataFrame, snapshots: DataFrame, paths: IngestPaths,
                 available_now: bool = True, interval: str = "10 seconds") -> tuple[StreamingQuery, StreamingQuery]:
    """Start the tick sink and the dead-letter sink. Returns both queries.

    The catalogue is the one at the start; ``start_live_ingest`` follows it.
    """
    return _start_sinks(*ingest_stream(messages, snapshots), paths, available_now, interval)


def read_snapshot_stream(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue responses landed as Parquet files, read as a stream."""
    prepare_session(spark)
    return spark.readStream.schema(CATALOG_SNAPSHOT_SCHEMA).parquet(path)


def start_live_ingest(messages: DataFrame, snapshots: DataFrame, paths: IngestPaths,
                      available_now: bool = False, interval: str = "10 seconds") -> tuple[StreamingQuery, StreamingQuery]:
    """Start a long-running ingest that takes up catalogue snapshots as they land.

    ``snapshots`` is a stream too. Each message is filtered by the catalogue in
    force when it landed, as in the batch job. Dead letters don't depend on the
    catalogue. Returns the tick query and the dead-letter query.
    """
    classified = feed.classify_messages(messages.dropDuplicates(["msg_id"]))
    ticks = feed.accepted_tickers(classified).select(*feed.TICK_OUTPUT, "received_at")
    return _start_sinks(subscribed_ticks(ticks, snapshots), feed.dead_letters(classified), paths, available_now, interval)


def start_topic_sink(ticks: DataFrame, servers: str, checkpoint: str,
                     topic: str = "ticks") -> StreamingQuery:
    """Publish delivered ticks to a Kafka-compatible topic, keyed by product.

    Needs the Spark Kafka connector on the classpath.
    """
    return (topic_records(ticks).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
