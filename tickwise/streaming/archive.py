"""Archive of the tick topic: every record unchanged, in hour-partitioned files.

The archive holds what landed, undecodable, empty and null values included, so
any job over the topic can be run again from it. Re-landed copies are removed
however late they come, and no record is ever too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.values import hour_label
from tickwise.schemas import TICK_RECORD_SCHEMA
from tickwise.streaming.seen_ids import first_copies

PARTITION_COLUMN = "broker_hour"


def archived_records(records: DataFrame) -> DataFrame:
    """Each record of a stream once, with the UTC hour in which the broker stored it."""
    columns = TICK_RECORD_SCHEMA.fieldNames()
    return first_copies(records.select(*columns), "record_id").withColumn(PARTITION_COLUMN, hour_label(F.col("broker_time")))


def start_topic_archive(records: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the records of a stream to the archive under ``path``.

    The checkpoint and the files' own log make each batch count once, so a
    restart neither loses nor repeats a record.
    """
    writer = (archived_records(records).writeStream.format("parquet").outputMode("append")
              .partitionBy(PARTITION_COLUMN).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(path)


def read_topic_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived records with their hour. Filters on ``broker_hour`` read only those hours' files."""
    # The hour is given as text: read as a number or date it would lose its form.
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in TICK_RECORD_SCHEMA)}, {PARTITION_COLUMN} string"
    return spark.read.schema(schema).parquet(path)
