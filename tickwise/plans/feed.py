"""Jobs over landed feed messages: verdicts, ingest, dead letters and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tickwise.config import work_dir
from tickwise.functions.values import hour_label
from tickwise.operators import catalog, feed, sequences
from tickwise.operators.candles import ohlcv
from tickwise.operators.ticks import with_event_time, with_spread
from tickwise.operators.wire import encode_ticks
from tickwise.schemas import TICK_SCHEMA
from tickwise.sources.tables import distinct_by, read_catalog_snapshots, read_feed_messages


def classified_messages(spark: SparkSession, root: str) -> DataFrame:
    """Distinct landed messages (re-landed copies once) with their verdicts."""
    return feed.classify_messages(distinct_by(read_feed_messages(spark, root), "msg_id"))


def message_classes(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every distinct landed message: outcome, error code and ticker count."""
    return classified_messages(spark, root).select("msg_id", "outcome", "error_code", "tickers")


def ingest_split(classified: DataFrame, snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tickers of accepted messages split by the catalogue in force at landing:
    (subscribed ticks, dropped ticks). The catalogue is found once per message."""
    placed = catalog.with_catalog_in_force(classified, snapshots, "received_at")
    return catalog.subscription_split(feed.accepted_tickers(placed), snapshots)


def ingested_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Typed ticks of subscribed products from accepted messages."""
    kept, _ = ingest_split(classified_messages(spark, root), read_catalog_snapshots(spark, root))
    return kept.select(*feed.TICK_OUTPUT)


def run_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Batch ingest job: validate the feed, write subscribed ticks as ten-key
    JSON topic records and rejected messages as dead letters, each to its own
    output. Returns the typed ticks that were delivered."""
    target = out_dir or work_dir(spark, "ingest")
    # Both outputs come from one validation pass, kept (in memory or on local
    # disk, rebuilt from the scan if an executor is lost) while they are
    # written; each output is its own write and commits on its own.
    classified = classified_messages(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept, _ = ingest_split(classified, read_catalog_snapshots(spark, root))
        encode_ticks(kept.select(*feed.TICK_OUTPUT)).write.mode("overwrite").parquet(
            f"{target}/ticks")
        feed.dead_letters(classified).write.mode("overwrite").parquet(f"{target}/dead_letters")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{target}/ticks").select(
        "msg_id", "position", F.from_json("value", TICK_SCHEMA).alias("t")
    ).select("msg_id", "position", "t.*")


def dead_letter_records(spark: SparkSession, root: str) -> DataFrame:
    """One dead letter per rejected message: its text as landed, code, readable error and
    processing time.
    """
    return feed.dead_letters(classified_messages(spark, root))


def written_dead_letters(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The dead letters as their own output, apart from the ticks: written, then read back."""
    target = out_dir or work_dir(spark, "dead_letters")
    dead_letter_records(spark, root).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def flattened_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker of every parsed ticker message, values cast but not validated, for
    inspecting the feed.
    """
    return feed.flatten_tickers(classified_messages(spark, root))


def dead_letter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages per landing hour and code, with their share of all
    distinct messages of that hour."""
    classified = classified_messages(spark, root).select(
        hour_label(F.col("received_at")).alias("hour"), "outcome", "error_code")
    # One aggregation by hour and verdict; the hour's total is a window sum
    # over its few verdict rows.
    counts = classified.groupBy("hour", "outcome", "error_code").agg(
        F.count(F.lit(1)).alias("messages"))
    landed = F.sum("messages").over(Window.partitionBy("hour"))
    return counts.withColumn("landed", landed).where(F.col("outcome") == "rejected").select(
        "hour", "error_code", "messages", (F.col("messages") / F.col("landed")).alias("share"))


def bad_tickers_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages (other than unreadable ones) by the product of their
    first failing ticker and the code."""
    rejected = classified_messages(spark, root).where(
        (F.col("outcome") == "rejected") & (F.col("error_code") != "malformed_json"))
    return rejected.groupBy(F.col("failed_product").alias("product_id"), "error_code").agg(
        F.count_distinct("msg_id").alias("messages"))


def unsubscribed_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Valid tickers dropped by the subscription filter, per product."""
    _, dropped = ingest_split(classified_messages(spark, root), read_catalog_snapshots(spark, root))
    return dropped.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per landing hour: messages by verdict, tickers accepted, ticks delivered.

    One pass: each message becomes one row per ticker (or one row if it has
    none), each ticker row of an accepted message learns whether the
    catalogue in force subscribes to it, and a single aggregation per hour
    counts messages on their first row and delivered ticks on every row.
    """
    snapshots = read_catalog_snapshots(spark, root)
    classified = catalog.with_catalog_in_force(classified_messages(spark, root).drop("raw"), snapshots, "received_at")
    rows = classified.select(
        "msg_id", "received_at", "outcome", "tickers", "catalog_id",
        F.posexplode_outer(F.when(F.col("outcome") == "accepted", F.col("checked")))
        .alias("position", "_t"),
    ).select("msg_id", "received_at", "outcome", "tickers", "catalog_id", "position",
             F.col("_t.product_id").alias("product_id"))
    flagged = catalog.with_subscription(rows, snapshots)
    first = F.coalesce(F.col("position"), F.lit(0)) == 0
    return flagged.groupBy(hour_label(F.col("received_at")).alias("hour")).agg(
        F.count_if(first).alias("messages"),
        F.count_if(first & (F.col("outcome") == "accepted")).alias("accepted"),
        F.count_if(first & (F.col("outcome") == "ignored")).alias("ignored"),
        F.count_if(first & (F.col("outcome") == "rejected")).alias("rejected"),
        F.sum(F.when(first & (F.col("outcome") == "accepted"), F.col("tickers")).otherwise(0))
        .cast("bigint").alias("tickers"),
        F.count_if(F.col("position").isNotNull() & F.col("subscribed")).alias("ticks"),
    )


def encoded_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Delivered ticks as the keyed ten-key JSON records of the tick topic."""
    return encode_ticks(ingested_ticks(spark, root))


def feed_candles(spark: SparkSession, root: str) -> DataFrame:
    """One-minute candles straight from the feed: delivered ticks, arrival
    order being message id and then position."""
    ticks = with_spread(with_event_time(ingested_ticks(spark, root)))
    return ohlcv(ticks, arrival=("msg_id", "position"))


def sequence_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of sequence numbers that never arrived readable, per feed connection."""
    return sequences.sequence_gaps(sequences.numbered_messages(read_feed_messages(spark, root)))


def recover_dead_letters(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Replay the dead letters ticker by ticker: valid ticks that were rejected
    only for a bad sibling are written as topic records with the code that
    their message was rejected with. Returns them as typed ticks.

    Each ticker is checked alone, with its message's time and its event's type.
    The catalogue in force at landing decides, as for other ticks.
    """
    target = out_dir or work_dir(spark, "recovered")
    snapshots = read_catalog_snapshots(spark, root)
    letters = classified_messages(spark, root).where("outcome = 'rejected' and error_code != 'malformed_json'")
    letters = catalog.with_catalog_in_force(letters, snapshots, "received_at")
    valid = feed.explode_tickers(letters).where("code is null")
    kept, _ = catalog.subscription_split(valid, snapshots)
    encode_ticks(kept, "error_code").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(
        "msg_id", "position", F.from_json("value", TICK_SCHEMA).alias("t"), "error_code"
    ).select("msg_id", "position", "t.*", "error_code")
