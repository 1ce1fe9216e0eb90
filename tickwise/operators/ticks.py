"""Decode tick-topic records into typed ticks, and set aside those that fail.

A record decodes when its value is a JSON object with exactly the ten tick
keys, an integer ``timestamp``, string ``type`` and ``product_id``, and finite
JSON numbers for the seven others. Records that fail keep their text and get a
reason, first match in this order:

``empty``           value null or empty text
``malformed_json``  not a JSON object (bare NaN or Infinity tokens excepted)
``key_set``         keys not exactly the ten
``bad_value``       a value of the wrong JSON type, null, or not finite

Decoding is a per-row projection with no shuffle; it runs unchanged on a
stream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions import json as J
from tickwise.functions.values import is_finite
from tickwise.schemas import TICK_KEYS, TICK_NUMBERS, TICK_SCHEMA

TOPIC_COLUMNS = ["record_id", "topic_partition", "partition_offset", "broker_time"]
# Order in which records reached the topic; breaks ties between equal timestamps.
ARRIVAL_ORDER = ["broker_time", "topic_partition", "partition_offset"]

TICK_TABLE_COLUMNS = TOPIC_COLUMNS + TICK_KEYS + ["event_time", "spread"]
QUARANTINE_COLUMNS = TOPIC_COLUMNS + ["value", "reason"]


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


# Epoch milliseconds that Spark can hold as a timestamp, which counts microseconds.
MAX_MILLIS = (2**63 - 1) // 1000


_BLANKS = r"[ \t\r\n]*+"
_PLAIN_TEXT = r'"[ !#-\[\]-~]{0,999}+"'
# With so few digits a number stays in the range of a double. Negative zero is
# left out: JSON readers differ on its sign.
_PLAIN_NUMBER = r"(?!-[0.]++[^\d.])-?(?:0|[1-9]\d{0,99}+)(?:\.\d{1,99}+)?+(?:[eE][+-]?\d{1,2}+)?+"
_PLAIN_VALUES = {"timestamp": r"-?(?:0|[1-9]\d{0,14}+)", "type": _PLAIN_TEXT, "product_id": _PLAIN_TEXT}
# A tick as producers write it: the ten keys in order, each with a value of its
# type and within its range. Every text of this form decodes.
PLAIN_TICK = (
    rf"\A{_BLANKS}\{{{_BLANKS}"
    + rf"{_BLANKS},{_BLANKS}".join(
        f'"{key}"{_BLANKS}:{_BLANKS}{_PLAIN_VALUES.get(key, _PLAIN_NUMBER)}' for key in TICK_KEYS)
    + rf"{_BLANKS}\}}{_BLANKS}\z"
)


def parse_tick_values(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the ten typed tick columns as ``_tick`` and ``reason`` (null when
    the value decodes).

    The value is parsed once per row; each step reads the previous step's
    columns, so Spark never re-parses the text for another field. Texts in the
    producers' own layout can't break a rule, so they are read straight into
    typed columns, at a third of the time; all others are taken apart value by
    value.
    """
    text = F.col(value_col)
    step = records.select("*", F.from_json(F.when(text.rlike(PLAIN_TICK), text), TICK_SCHEMA).alias("_read"))
    in_range = _all(
        [F.col("_read.timestamp").between(-MAX_MILLIS, MAX_MILLIS)]
        + [F.col(f"_read.{k}").isNotNull() for k in ("type", "product_id")]
        + [is_finite(F.col(f"_read.{n}")) for n in TICK_NUMBERS]
    )
    step = step.select("*", F.coalesce(in_range, F.lit(False)).alias("_plain"))
    plain = F.col("_plain")
    step = step.select("*", F.when(~plain, J.non_finite_tokens_as_null(text)).alias("_text"))
    step = step.select("*", J.parse_strict(F.col("_text")).alias("_doc"),
                       F.json_object_keys("_text").alias("_keys"))
    step = step.select("*", *[J.field(F.col("_doc"), k).alias(f"_v_{k}") for k in TICK_KEYS])
    step = step.select(
        "*",
        *[J.kind(F.col(f"_v_{k}")).alias(f"_k_{k}") for k in TICK_KEYS],
        *[J.as_double(F.col(f"_v_{k}")).alias(f"_d_{k}") for k in TICK_NUMBERS],
    )
    kinds = {k: F.col(f"_k_{k}") for k in TICK_KEYS}
    expected = F.array(*[F.lit(k) for k in sorted(TICK_KEYS)])
    keys = F.col("_keys")
    keys_ok = (F.size(keys) == len(TICK_KEYS)) & (F.array_sort(keys) == expected)
    millis = J.as_long(F.col("_v_timestamp"))
    types_ok = _all(
        [J.is_integer_kind(kinds["timestamp"]), millis.between(-MAX_MILLIS, MAX_MILLIS), kinds["type"] == "STRING",
         kinds["product_id"] == "STRING"]
        + [J.is_number_kind(kinds[n]) & is_finite(F.col(f"_d_{n}")) for n in TICK_NUMBERS]
    )
    reason = (
        F.when(plain, F.lit(None))
        .when(text.isNull() | (text == ""), F.lit("empty"))
        .when(F.col("_doc").isNull() | ~J.is_object_text(text), F.lit("malformed_json"))
        .when(keys.isNull() | ~keys_ok, F.lit("key_set"))
        .when(~F.coalesce(types_ok, F.lit(False)), F.lit("bad_value"))
    )
    typed = [
        J.as_long(F.col("_v_timestamp")).alias("timestamp"),
        J.as_text(F.col("_v_type")).alias("type"),
        J.as_text(F.col("_v_product_id")).alias("product_id"),
    ] + [F.col(f"_d_{n}").alias(n) for n in TICK_NUMBERS]
    # The decoded row leaves through a generator: filters on its output then
    # stay above it instead of being pushed down and re-parsing the text.
    tick = F.when(plain, F.col("_read")).otherwise(F.struct(*typed))
    decoded = F.array(F.struct(tick.alias("_tick"), reason.alias("reason")))
    return step.select(*records.columns, F.inline(decoded))


def undecodable_records(records: DataFrame) -> DataFrame:
    """The records that do not decode, with the reason. Texts in the producers'
    own layout are known to decode by their form and are not read any further."""
    others = records.where(~F.coalesce(F.col("value").rlike(PLAIN_TICK), F.lit(False)))
    return parse_tick_values(others).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def with_event_time(ticks: DataFrame) -> DataFrame:
    """Event time is the tick's own epoch-millisecond timestamp, as UTC."""
    return ticks.withColumn("event_time", F.timestamp_millis("timestamp"))


def with_spread(ticks: DataFrame) -> DataFrame:
    """Bid-ask spread, unrounded; negative for crossed quotes."""
    return ticks.withColumn("spread", F.col("best_ask") - F.col("best_bid"))


def spread_thin_scan(df: DataFrame, key: str = "record_id") -> DataFrame:
    """Spread ``df`` over the cluster's cores when its scan has fewer splits
    than that (a file with one row group is one task), so the CPU-heavy parse
    that follows runs in parallel. Inputs already split finely, as any large
    table is, pass through without a shuffle.

    The spread hashes ``key`` rather than dealing rows round-robin: no local
    sort is needed to make retries deterministic, and copies of a record land
    together, so removing them afterwards needs no second shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a SparkContext (Spark Connect) leave the layout as is.
        return df
    if splits < cores:
        return df.repartition(cores, key)
    return df


def parse_records(records: DataFrame) -> DataFrame:
    """Landed records with their typed tick (``_tick``) and ``reason``,
    parsed where they are read, before any shuffle.

    The record text is kept only where the record does not decode, since only
    the quarantine needs it; anything that persists or moves the parsed rows
    then carries typed values and the few bad texts, not every text.
    """
    parsed = parse_tick_values(spread_thin_scan(records.select(*TOPIC_COLUMNS, "value")))
    return parsed.select(
        *TOPIC_COLUMNS, "_tick", "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ticks, quarantined records) of parsed records, re-landed copies once.

    Copies are equal in every column, so ticks are made distinct on their
    typed columns, which are far smaller than the record text, and
    quarantined records on theirs. Equal values at other offsets are separate
    records and stay separate ticks.
    """
    ticks = parsed.where(F.col("reason").isNull()).select(*TOPIC_COLUMNS, "_tick.*").distinct()
    ticks = with_spread(with_event_time(ticks)).select(*TICK_TABLE_COLUMNS)
    quarantine = (parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
                  .distinct())
    return ticks, quarantine


def decode_ticks(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed records into typed ticks and quarantined records."""
    return split_parsed(parse_records(records))


def tick_table(records: DataFrame) -> DataFrame:
    """Typed ticks with event time and spread, one row per decoded record."""
    return decode_ticks(records)[0]


def tick_quarantine(records: DataFrame) -> DataFrame:
    """Records that do not decode, with the first reason that applies."""
    return decode_ticks(records)[1]

