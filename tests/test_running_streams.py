"""Streams that remember, follow the catalogue, deliver and log. All input is made up for the tests."""

import datetime as dt
import json
import os
import random
import re
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tickwise.config import prepare_session
from tickwise.schemas import CATALOG_SNAPSHOT_SCHEMA, FEED_MESSAGE_SCHEMA, TICK_RECORD_SCHEMA
from tickwise.streaming.archive import read_topic_archive, start_topic_archive
from tickwise.streaming.candles import CandleStreamPaths, read_record_stream, start_candle_stream
from tickwise.streaming.delivery import FolderStore, InsertRefused, start_candle_delivery
from tickwise.streaming.ingest import IngestPaths, read_message_stream, read_snapshot_stream, start_live_ingest
from tickwise.streaming.live_catalog import OPEN, ActiveTimes
from tickwise.streaming.progress import follow_progress, read_progress
from tickwise.streaming.replay import start_tick_metrics
from tickwise.streaming.seen_ids import add_ids

START = dt.datetime(2026, 3, 2, 6)


@pytest.fixture(autouse=True)
def few_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def append(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(path))


def tick(minute, price=2.0, product="AB-USD"):
    at = START + dt.timedelta(minutes=minute)
    return json.dumps({"timestamp": int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), "type": "update", "product_id": product,
                       "price": price, "volume_24h": 5.0, "low_24h": 1.0, "high_24h": 3.0, "price_per_chg_24h": 0.5,
                       "best_ask": 2.1, "best_bid": 1.9})


def message(product):
    values = {k: "2" for k in ("price", "volume_24_h", "low_24_h", "high_24_h", "price_percent_chg_24_h", "best_ask", "best_bid")}
    return json.dumps({"channel": "ticker", "timestamp": "2026-03-02T06:00:00Z",
                       "events": [{"type": "update", "tickers": [{"type": "ticker", "product_id": product} | values]}]})


def body(*products):
    return json.dumps({"products": [{"product_id": p, "quote_currency_id": "USD", "status": "online"} for p in products]})


def test_spans_hold_exactly_the_ids_seen():
    pick = random.Random(3)
    for _ in range(200):
        spans, seen = np.empty((0, 2), np.int64), set()
        for _ in range(6):
            ids = [pick.randrange(40) for _ in range(pick.randrange(15))]
            new, spans = add_ids(spans, np.array(ids, np.int64))
            expected = [x not in seen and x not in ids[:at] for at, x in enumerate(ids)]
            seen |= set(ids)
            assert new.tolist() == expected
            assert [x for a, b in spans.tolist() for x in range(a, b)] == sorted(seen)
            assert all(b < c for (_, b), (c, _) in zip(spans.tolist(), spans.tolist()[1:]))


def test_active_times_do_not_depend_on_the_order_of_snapshots():
    pick = random.Random(4)
    for _ in range(200):
        snapshots = [(pick.randrange(8), n, pick.sample("abcd", pick.randrange(5))) for n in range(pick.randrange(1, 6))]
        known = ActiveTimes()
        for snapshot in pick.sample(snapshots, len(snapshots)):
            known = ActiveTimes(known.state())
            known.add(*snapshot)
        for at in range(9):
            in_force = max((s for s in snapshots if s[0] <= at), default=(0, 0, []), key=lambda s: s[:2])[2]
            assert {p for p, a, b in known.rows() if a <= at < b} == set(in_force)
        assert all(a < b <= OPEN for _, a, b in known.rows())


def test_snapshots_take_effect_while_the_ingest_runs(spark, tmp_path):
    prepare_session(spark)
    at = [START + dt.timedelta(hours=n) for n in range(6)]
    for name, schema in (("messages", FEED_MESSAGE_SCHEMA), ("snapshots", CATALOG_SNAPSHOT_SCHEMA)):
        append(spark, [], schema, tmp_path / name)
    paths = IngestPaths(str(tmp_path / "ticks"), str(tmp_path / "letters"), str(tmp_path / "state"))
    queries = start_live_ingest(read_message_stream(spark, str(tmp_path / "messages")),
                                read_snapshot_stream(spark, str(tmp_path / "snapshots")), paths, interval="0 seconds")

    def land(messages, *snapshots):
        if snapshots:
            append(spark, list(snapshots), CATALOG_SNAPSHOT_SCHEMA, tmp_path / "snapshots")
        append(spark, messages, FEED_MESSAGE_SCHEMA, tmp_path / "messages")
        for query in queries:
            query.processAllAvailable()
        return {row.msg_id for row in spark.read.parquet(paths.ticks).collect()}

    assert land([(0, 1, at[0], message("AB-USD"))]) == set()  # no catalogue yet
    assert land([(1, 1, at[1], message("AB-USD")), (2, 1, at[1], message("CD-USD"))], (1, at[1], body("AB-USD"))) == {1}
    # One snapshot activates a product and drops the other; one without a list changes nothing.
    late = (5, 1, at[2], message("AB-USD"))
    assert land([(3, 1, at[4], message("AB-USD")), (4, 1, at[4], message("CD-USD")), late, (6, 1, at[4], "{")],
                (2, at[3], body("CD-USD")), (3, at[4], "{}")) == {1, 4, 5}
    assert land([late, (7, 1, at[2], message("CD-USD"))]) == {1, 4, 5}  # a copy, and one from before its product's time
    for query in queries:
        query.stop()
    assert spark.read.parquet(paths.ticks).count() == 3
    assert [row.raw_message for row in spark.read.parquet(paths.dead_letters).collect()] == ["{"]


def test_archive_keeps_every_record_once(spark, tmp_path):
    prepare_session(spark)
    values = [None, "", "x", "é\x00", tick(0)]
    rows = [(n, n % 3, n, START + dt.timedelta(minutes=45 * (n % 5)), None if n % 2 else "", values[n % 5]) for n in range(60)]
    for part in (rows[30:], rows[:30] + rows[50:], [(2**62, 0, 99, START, "k", "x")] + rows[::7]):  # copies land in later runs
        append(spark, part, TICK_RECORD_SCHEMA, tmp_path / "in")
        start_topic_archive(read_record_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    kept = read_topic_archive(spark, str(tmp_path / "out"))
    assert sorted(map(tuple, kept.drop("broker_hour").collect())) == sorted(rows + [(2**62, 0, 99, START, "k", "x")])
    assert kept.where(F.date_format("broker_time", "yyyy-MM-dd-HH") != F.col("broker_hour")).count() == 0
    hour = kept.where("broker_hour = '2026-03-02-07'")
    assert "PartitionFilters: [isnotnull(broker_hour" in hour._jdf.queryExecution().toString()


@dataclass(frozen=True)
class PickyStore(FolderStore):
    """Refuses candles above a price, for as long as a file says so."""

    def check(self, record):
        if os.path.exists(f"{self.path}/closed") and json.loads(record)["price_high"] > 5:
            raise InsertRefused("too dear")


def test_candles_are_delivered_once_through_refusals_and_repeats(spark, tmp_path):
    prepare_session(spark)
    store = PickyStore(str(tmp_path / "store"))
    store.create()
    (tmp_path / "store" / "closed").touch()
    for minute in range(6):
        append(spark, [(minute, 0, minute, START, None, tick(minute, 9.0 if minute == 2 else 2.0)),
                       (100 + minute, 0, minute, START, None, "{")], TICK_RECORD_SCHEMA, tmp_path / "in")

    def run():
        records = read_record_stream(spark, str(tmp_path / "in"), files_per_batch=1)
        start_candle_delivery(records, store, str(tmp_path / "state")).awaitTermination()

    with pytest.raises(StreamingQueryException, match="too dear"):
        run()
    assert store.read(spark).count() == 2
    (tmp_path / "store" / "closed").rename(tmp_path / "store" / "open")
    run()
    # Without its last note of progress, the stream delivers the last batch again.
    notes = sorted((x for x in os.listdir(tmp_path / "state" / "commits") if x.isdigit()), key=int)
    for name in (notes[-1], f".{notes[-1]}.crc"):
        os.remove(tmp_path / "state" / "commits" / name)
    run()
    rows = store.read(spark).collect()
    # The last two minutes are still open: the newest tick is only at the start of the last one.
    assert sorted(row.price_open for row in rows) == [2.0, 2.0, 2.0, 9.0]
    assert len({row.window_start for row in rows}) == 4


def test_store_refuses_records_without_a_required_value(tmp_path):
    store = FolderStore(str(tmp_path))
    with pytest.raises(InsertRefused):
        store.insert(['{"product_id": "AB-USD"}'])


def test_every_batch_is_logged_though_spark_forgets_them(spark, tmp_path):
    prepare_session(spark)
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "8")
    try:
        for run in (1, 2):
            for n in range(12):
                append(spark, [(n,)], "n bigint", tmp_path / "in")
            stream = spark.readStream.schema("n bigint").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
            query = (stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state"))
                     .trigger(availableNow=True).start(str(tmp_path / "out")))
            follow_progress(query, str(tmp_path / "log"), interval=0.1, batches_per_file=7)
            log = read_progress(spark, str(tmp_path / "log"))
            assert sorted(row.batch_id for row in log.collect()) == list(range(12 * run))
            assert log.agg(F.sum("input_rows")).first()[0] == 12 * run
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")


def test_replay_saves_only_what_a_batch_changed(spark, tmp_path):
    prepare_session(spark)
    for run in range(3):
        append(spark, [(n, 0, n, START, None, tick(n)) for n in range(10 * run, 10 * run + 12)], TICK_RECORD_SCHEMA, tmp_path / "in")
        start_tick_metrics(read_record_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    assert sorted(row.record_id for row in spark.read.parquet(str(tmp_path / "out")).collect()) == list(range(32))
    saved = [path.name for path in (tmp_path / "state" / "state" / "0" / "0").iterdir()]
    assert {f"{batch}.changelog" for batch in (1, 2, 3)} <= {re.sub("_.*(?=[.])", "", name) for name in saved}


def test_only_state_that_expires_is_kept_in_the_heap(spark, tmp_path):
    prepare_session(spark)
    append(spark, [(n, 0, n, START, None, tick(n)) for n in range(3)], TICK_RECORD_SCHEMA, tmp_path / "in")
    store = FolderStore(str(tmp_path / "store"))
    store.create()
    records = read_record_stream(spark, str(tmp_path / "in"))
    paths = CandleStreamPaths(*[str(tmp_path / name) for name in ("out", "bad", "state")])
    for query in (*start_candle_stream(records, paths), start_candle_delivery(records, store, str(tmp_path / "state/delivery"))):
        query.awaitTermination()

    def in_heap(query):
        return "HDFSBackedStateStoreProvider" in (tmp_path / "state" / query / "offsets" / "0").read_text()

    assert in_heap("candles") and in_heap("delivery") and not in_heap("quarantine")
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
