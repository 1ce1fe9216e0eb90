"""Strict JSON and bad tick values, in batch, and streams read out of order. All input is made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickwise.config import prepare_session
from tickwise.functions.json import is_object_text, parse_strict
from tickwise.operators.ticks import PLAIN_TICK, parse_tick_values, undecodable_records
from tickwise.schemas import TICK_KEYS
from tickwise.streaming.replay import tick_metric_rows

TICK = {"timestamp": 1772409600000, "type": "update", "product_id": "AB-USD", "price": 2.0, "volume_24h": 5.0,
        "low_24h": 1.0, "high_24h": 3.0, "price_per_chg_24h": 0.5, "best_ask": 2.1, "best_bid": 1.9}


def test_only_one_whole_object_is_strict(spark):
    prepare_session(spark)
    good = ['{"a":1}', '\n\t{"a":1}\r\n ', ' {"a":[1,{"b":2}]}']
    bad = ['{"a":1} xyz', '{"a":1}{"a":1}', '{"a":1}}', '{"a":1},2', '{"a":1}]', "", "[1]", "{'a':1}", None]
    df = spark.createDataFrame([(x,) for x in good + bad], "t string")
    rows = df.select((parse_strict(F.col("t")).isNotNull() & is_object_text(F.col("t"))).alias("ok")).collect()
    assert [bool(r.ok) for r in rows] == [True] * len(good) + [False] * len(bad)


@pytest.mark.parametrize("value", [{"a": 1}, [1], True, 10**20, None])
def test_bad_values_are_set_aside(spark, value):
    prepare_session(spark)
    texts = [json.dumps(TICK | {name: value}) for name in TICK if not (value == 10**20 and name not in ("timestamp", "type"))]
    texts += [json.dumps(TICK | {"price": "n/a"}), json.dumps(TICK | {"timestamp": "soon"}), json.dumps(TICK | {"timestamp": 2**63 - 1})]
    df = spark.createDataFrame([(x,) for x in texts], "value string")
    assert {r.reason for r in parse_tick_values(df).select("reason").collect()} == {"bad_value"}


def test_replay_keeps_records_that_arrive_out_of_order(spark, tmp_path):
    prepare_session(spark)
    schema = "record_id bigint, topic_partition int, partition_offset bigint, broker_time timestamp, record_key string, value string"
    start = dt.datetime(2026, 3, 2, 6)
    for batch in range(4):  # each file is hours older than the one before; one record lands again in each
        rows = [(i, 0, i, start - dt.timedelta(hours=batch), None, json.dumps(TICK)) for i in [0, *range(batch * 10, batch * 10 + 10)]]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    query = (tick_metric_rows(stream).writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state"))
             .trigger(availableNow=True).start(str(tmp_path / "out")))
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 40


def test_plain_ticks_decode_like_any_other_layout(spark):
    prepare_session(spark)
    # Ticks made up for the test; in reverse order the same members are taken apart one by one.
    numbers = ["0", "-0", "-0.0", "-0.05", "-0e3", "1e5", "1.178E-05", "1e999", "01", "1.", ".5", "NaN", "null", '"1"', "[1]",
               "9007199254740993", "0.30000000000000004", "0.12345678901234567890123456789012345678901"]
    cases = [("price", x) for x in numbers] + [("timestamp", x) for x in ("-5", "-0", "1.0", "1e3", "9223372036854776", "null")]
    cases += [("product_id", x) for x in ('""', '"\u00e9"', '"a\\"b"', "'x'", "5", "null", '"a\tb"')]
    rows = []
    for n, (key, written) in enumerate(cases):
        values = dict.fromkeys(TICK_KEYS, "1.5") | {"timestamp": "1772409615672", "type": '"update"', "product_id": '"AB-USD"'} | {key: written}
        members = [f'"{k}": {v}' for k, v in values.items()]
        rows += [(n, True, f"{{{', '.join(members)}}}"), (n, False, f"{{{', '.join(members[::-1])}}}")]
    df = spark.createDataFrame(rows, "n int, in_order boolean, value string")
    plain = {r.n for r in df.where("in_order").where(df.value.rlike(PLAIN_TICK)).collect()}
    assert {n for n, (_, written) in enumerate(cases) if written in ("0", "-0.05", "1e5", "1.178E-05", "-5", '""')} <= plain
    assert not df.where("not in_order").where(df.value.rlike(PLAIN_TICK)).count()
    found = {(r.n, r.in_order): repr((r.reason, r._tick if r.reason is None else None)) for r in parse_tick_values(df).collect()}
    assert all(found[n, True] == found[n, False] for n in range(len(cases)))


def test_no_text_in_the_plain_layout_is_set_aside(spark):
    prepare_session(spark)
    # Values made up for the test, at and beyond the ends of what a tick may hold.
    cases = [("price", x) for x in ("2", "9" * 100 + "e99", "1e999", "9" * 400, "0." + "1" * 1200, "NaN")]
    cases += [("timestamp", x) for x in ("9" * 15, "9223372036854775", "9223372036854776")]
    rows = [(99, 0, 99, None, None)]
    for n, (key, written) in enumerate(cases):
        values = {k: json.dumps(TICK[k]) for k in TICK_KEYS} | {key: written}
        rows.append((n, 0, n, None, f"{{{', '.join(f'\"{k}\": {v}' for k, v in values.items())}}}"))
    df = spark.createDataFrame(
        rows, "record_id long, topic_partition int, partition_offset long, broker_time timestamp, value string")
    bad = {r.record_id: r.reason for r in parse_tick_values(df).collect() if r.reason}
    assert {2, 3, 5, 8, 99} <= bad.keys() and not {0, 1, 6, 7} & bad.keys()
    assert {r.record_id: r.reason for r in undecodable_records(df).collect()} == bad
    assert not bad.keys() & {r.record_id for r in df.where(df.value.rlike(PLAIN_TICK)).collect()}
