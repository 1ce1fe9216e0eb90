"""Gaps in the sequence numbers of feed connections.

The exchange numbers the messages of a connection, so numbers that never came
mean lost messages. Numbers are cut into ranges, so one busy connection is
searched by many tasks; only the ends of the ranges are then compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.config import checkpoint_root
from tickwise.functions import json as J

#: Sequence numbers of a range that one task searches.
RANGE = 100_000


def numbered_messages(messages: DataFrame) -> DataFrame:
    """Connection, landing time and sequence number of each message that can be
    read and has an integer ``sequence_num`` at its top level."""
    step = messages.select("conn_id", "received_at", "raw", J.parse_strict(F.col("raw")).alias("_doc"))
    step = step.where(F.col("_doc").isNotNull() & J.is_object_text(F.col("raw")))
    step = step.select("conn_id", "received_at", J.field(F.col("_doc"), "sequence_num").alias("_number"))
    number = F.when(J.is_integer_kind(J.kind(F.col("_number"))), J.as_long(F.col("_number")))
    return step.select("conn_id", "received_at", number.alias("number")).where("number is not null")


def sequence_gaps(numbers: DataFrame, range_size: int = RANGE) -> DataFrame:
    """Each run of numbers between a connection's least and greatest that none
    of its messages carries, with the first landing times of the numbers beside
    it. Repeats and order don't matter. Expects ``numbered_messages``.
    """
    checkpoint_root(numbers.sparkSession)
    seen = numbers.groupBy("conn_id", "number").agg(F.min("received_at").alias("received_at"))
    seen = seen.withColumn("_range", F.floor(F.col("number") / range_size))
    within = Window.partitionBy("conn_id", "_range").orderBy("number")
    here = F.struct("number", "received_at")
    # Only rows beside a gap or at an end of their range are kept, and read twice below.
    stops = seen.select("conn_id", here.alias("last"), F.lead(here).over(within).alias("next"), F.lag("number").over(within).alias("_before"))
    stops = stops.where("next is null or _before is null or next.number - 1 > last.number").checkpoint()
    inside = stops.where("next.number - 1 > last.number").select("conn_id", "last", "next")
    # A range without neighbours in it starts and ends with one row; there are few ranges for each connection.
    ends = stops.select("conn_id", "last", F.col("_before").isNull().alias("starts"), F.col("next").isNull().alias("ends"))
    ends = ends.where("starts or ends")
    along = Window.partitionBy("conn_id").orderBy("last.number")
    between = ends.select("conn_id", "last", "ends", F.lead("last").over(along).alias("next"))
    between = between.where("ends and next.number - 1 > last.number").select("conn_id", "last", "next")
    return inside.unionByName(between).select(
        "conn_id",
        (F.col("last.number") + 1).alias("first_missing"),
        (F.col("next.number") - 1).alias("last_missing"),
        F.try_subtract(F.col("next.number") - 1, F.col("last.number")).alias("missing"),
        F.col("last.received_at").alias("last_before"),
        F.col("next.received_at").alias("first_after"),
    )
