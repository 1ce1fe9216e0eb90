"""Read the landed tables of a data folder.

Each reader selects only the columns it names, so Parquet scans read no more
than the job needs, and pins the types the operators expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.config import prepare_session


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(table_path(root, name))


def read_tick_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of the tick topic as landed, re-landed copies included."""
    return read_table(spark, root, "tick_records").select(
        F.col("record_id").cast("bigint"),
        F.col("topic_partition").cast("int"),
        F.col("partition_offset").cast("bigint"),
        F.col("broker_time").cast("timestamp"),
        F.col("record_key").cast("string"),
        F.col("value").cast("string"),
    )


def read_feed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Landed feed messages, re-landed copies included."""
    return read_table(spark, root, "feed_messages").select(
        F.col("msg_id").cast("bigint"),
        F.col("conn_id").cast("bigint"),
        F.col("received_at").cast("timestamp"),
        F.col("raw").cast("string"),
    )


def read_catalog_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Saved catalogue responses, one JSON body per row (often many lines)."""
    return read_table(spark, root, "catalog_snapshots").select(
        F.col("snapshot_id").cast("bigint"),
        F.col("fetched_at").cast("timestamp"),
        F.col("body").cast("string"),
    )


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue responses saved as files, one JSON response per file and
    often spread over many lines, in the shape of ``read_catalog_snapshots``:
    the file's modification time is the fetch time and a hash of its path
    the snapshot id."""
    prepare_session(spark)
    files = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
    )
    return files.select(F.xxhash64("file_path").alias("snapshot_id"), "fetched_at", "body")


def read_candle_archive(spark: SparkSession, root: str) -> DataFrame:
    """One-minute candles already in the warehouse, duplicates included."""
    from tickwise.schemas import CANDLE_COLUMNS

    return read_table(spark, root, "candle_archive").select(*CANDLE_COLUMNS)


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for tables whose rows with an equal key are copies.

    Copies are equal in every column, so a plain ``distinct`` keeps one of
    each; Spark hash-aggregates it map side instead of sorting long texts to
    pick a first value per key. The shuffle hashes whole rows, which include
    the unique landing id, so no partition is hot whatever the data's skew.
    """
    if key not in df.columns:
        raise ValueError(f"no column {key!r} to tell copies apart")
    return df.distinct()
