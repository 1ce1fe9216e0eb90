"""Hand-built cases for every rule: candles, decoding, feed verdicts, catalogue.

All rows here are made up for the tests.
"""

import json
import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tickwise.operators import catalog, feed
from tickwise.operators.candles import ohlcv
from tickwise.operators.ticks import decode_ticks
from tickwise.operators.wire import candle_records, tick_metrics, topic_records
from tickwise.plans import topic
from tickwise.schemas import FEED_MESSAGE_SCHEMA, TICK_KEYS, TICK_RECORD_SCHEMA
from tickwise.sources.versions import published_version
from tickwise.streaming.candles import landed_records
from tickwise.streaming.ingest import landed_messages

BASE_MS = 1767225600000  # 2026-01-01T00:00:00Z
BASE = datetime(2026, 1, 1, tzinfo=timezone.utc)

# seq, product, offset ms, price, volume_24h, low_24h, high_24h, ask, bid
GOLDEN_TICKS = [
    (1, "AAA", 10000, 102, 1000, 90, 110, 102.5, 101.5),
    (2, "AAA", 0, 100, 1010, 90, 110, 100.25, 99.75),
    (3, "AAA", 0, 98, 1020, 88, 110, 98.25, 97.75),
    (4, "AAA", 59999, 108, 1030, 90, 112, 109, 107),
    (5, "AAA", 59999, 104, 1040, 90, 112, 104.5, 103.5),
    (6, "AAA", 60000, 105, 1050, 90, 110, 105.5, 104.5),
    (7, "FLT", 30000, 1, 500, 1, 1, 1, 1),
    (8, "ODD", 180000, 12, 10, 8, 10, 11.5, 12.5),
]


def _record(seq, product, offset, price, volume, low, high, ask, bid, **extra):
    value = {"timestamp": BASE_MS + offset, "type": "update", "product_id": product,
             "price": price, "volume_24h": volume, "low_24h": low, "high_24h": high,
             "price_per_chg_24h": -1.5, "best_ask": ask, "best_bid": bid}
    value.update(extra)
    return (seq, 0, seq, BASE + timedelta(seconds=seq), None, json.dumps(value))


def _records(spark, rows):
    return spark.createDataFrame(rows, TICK_RECORD_SCHEMA)


def test_golden_candles(spark):
    ticks, quarantine = decode_ticks(_records(spark, [_record(*t) for t in GOLDEN_TICKS]))
    assert quarantine.count() == 0
    got = {(r.product_id, r.window_start): r for r in ohlcv(ticks).collect()}
    expected = [
        ("AAA", 0, 100, 104, 108, 98, 102.4, 1020, 1, 0.6, 112, 88),
        ("AAA", 1, 105, 105, 105, 105, 105, 1050, 1, 0.75, 110, 90),
        ("FLT", 0, 1, 1, 1, 1, 1, 500, 0, None, 1, 1),
        ("ODD", 3, 12, 12, 12, 12, 12, 10, -1, 2, 10, 8),
    ]
    assert len(got) == len(expected)
    for product, minute, *values in expected:
        r = got[(product, (BASE + timedelta(minutes=minute)).replace(tzinfo=None))]
        row = [r.price_open, r.price_close, r.price_high, r.price_low, r.avg_price,
               r.avg_volume, r.avg_spread, r.ind_vlty, r.high_24h, r.low_24h]
        for g, w in zip(row, values):
            assert (g is None and w is None) or math.isclose(g, w, rel_tol=1e-12, abs_tol=1e-12)


def test_candles_ignore_row_order_and_partitioning(spark):
    records = _records(spark, [_record(*t) for t in GOLDEN_TICKS])
    ticks, _ = decode_ticks(records)
    shuffled, _ = decode_ticks(records.repartition(5).orderBy(F.rand(7)))
    assert sorted(ohlcv(ticks).collect()) == sorted(ohlcv(shuffled).collect())


def test_candle_record_keeps_null_volatility(spark):
    ticks, _ = decode_ticks(_records(spark, [_record(*GOLDEN_TICKS[6])]))
    record = json.loads(candle_records(ohlcv(ticks)).first().record)
    assert record["ind_vlty"] is None and "ind_vlty" in record
    assert record["window_start"] == "2026-01-01T00:00:00+00:00"
    assert record["window_end"] == "2026-01-01T00:01:00+00:00"


def test_legacy_metrics(spark):
    rows = [_record(*GOLDEN_TICKS[i]) for i in (0, 6, 7)]
    ticks, _ = decode_ticks(_records(spark, rows))
    got = {r.record_id: (r.spread, r.day_vlty, r.ind_vlty) for r in tick_metrics(ticks).collect()}
    assert got[1][0] == 1 and math.isclose(got[1][1], 2 / 9) and math.isclose(got[1][2], 0.6)
    assert got[7] == (0, 0, None)
    assert got[8][0] == -1 and math.isclose(got[8][1], 0.25) and math.isclose(got[8][2], 2)


DECODE_CASES = {
    "ok": ('{"timestamp": 1, "type": "update", "product_id": "A", "price": 1.5, "volume_24h": 2, '
           '"low_24h": 1, "high_24h": 2, "price_per_chg_24h": -1, "best_ask": 1, "best_bid": 1}', None),
    "null": (None, "empty"),
    "empty": ("", "empty"),
    "truncated": ('{"timestamp": 1, "type": "upd', "malformed_json"),
    "single_quotes": ("{'timestamp': 1}", "malformed_json"),
    "array": ("[1, 2]", "malformed_json"),
    "missing_bid": ('{"timestamp": 1, "type": "update", "product_id": "A", "price": 1.5, "volume_24h": 2, '
                    '"low_24h": 1, "high_24h": 2, "price_per_chg_24h": -1, "best_ask": 1}', "key_set"),
    "extra_spread": ('{"timestamp": 1, "type": "update", "product_id": "A", "price": 1.5, "volume_24h": 2, '
                     '"low_24h": 1, "high_24h": 2, "price_per_chg_24h": -1, "best_ask": 1, "best_bid": 1, '
                     '"spread": 0}', "key_set"),
    "nan_token": ('{"timestamp": 1, "type": "update", "product_id": "A", "price": NaN, "volume_24h": 2, '
                  '"low_24h": 1, "high_24h": 2, "price_per_chg_24h": -1, "best_ask": 1, "best_bid": 1}', "bad_value"),
    "infinity_token": ('{"timestamp": 1, "type": "update", "product_id": "A", "price": 1, "volume_24h": Infinity, '
                       '"low_24h": 1, "high_24h": 2, "price_per_chg_24h": -1, "best_ask": 1, "best_bid": 1}', "bad_value"),
    "quoted_number": ('{"timestamp": 1, "type": "update", "product_id": "A", "price": "1.5", "volume_24h": 2, '
                      '"low_24h": 1, "high_24h": 2, "price_per_chg_24h": -1, "best_ask": 1, "best_bid": 1}', "bad_value"),
    "null_timestamp": ('{"timestamp": null, "type": "update", "product_id": "A", "price": 1.5, "volume_24h": 2, '
                       '"low_24h": 1, "high_24h": 2, "price_per_chg_24h": -1, "best_ask": 1, "best_bid": 1}', "bad_value"),
    "numeric_product": ('{"timestamp": 1, "type": "update", "product_id": 7, "price": 1.5, "volume_24h": 2, '
                        '"low_24h": 1, "high_24h": 2, "price_per_chg_24h": -1, "best_ask": 1, "best_bid": 1}', "bad_value"),
}


def test_decode_reasons(spark):
    rows = [(i, 0, i, BASE, None, v) for i, (v, _) in enumerate(DECODE_CASES.values())]
    records = _records(spark, rows + rows[:2])  # the last two rows are re-landed copies
    ticks, quarantine = decode_ticks(records)
    reasons = {r.record_id: r.reason for r in quarantine.collect()}
    assert quarantine.count() == len(reasons)
    for i, (name, (_, reason)) in enumerate(DECODE_CASES.items()):
        assert reasons.get(i) == reason, name
    assert [r.record_id for r in ticks.collect()] == [0]


BASE_MESSAGE = {
    "channel": "ticker", "timestamp": "2026-01-01T00:00:00.123456789Z",
    "events": [{"type": "update", "tickers": [{
        "product_id": "AAA-USD", "price": "100", "volume_24_h": "1000", "low_24_h": "90",
        "high_24_h": "110", "price_percent_chg_24_h": "-1.5", "best_ask": "100.25",
        "best_bid": "99.75"}]}],
}


def _message(change):
    msg = json.loads(json.dumps(BASE_MESSAGE))
    change(msg)
    return json.dumps(msg)


def _ticker(msg):
    return msg["events"][0]["tickers"][0]


FEED_CASES = [
    ("base", json.dumps(BASE_MESSAGE), "accepted", None, 1),
    ("two_by_two", _message(lambda m: m.update(events=[m["events"][0] | {"tickers": m["events"][0]["tickers"] * 2}] * 2)), "accepted", None, 4),
    ("snapshot", _message(lambda m: m["events"][0].update(type="snapshot")), "accepted", None, 1),
    ("json_number", _message(lambda m: _ticker(m).update(price=100)), "accepted", None, 1),
    ("crossed", _message(lambda m: _ticker(m).update(best_bid="101")), "accepted", None, 1),
    ("event_without_tickers", _message(lambda m: m["events"].append({"type": "update"})), "accepted", None, 1),
    ("other_channel", _message(lambda m: m.update(channel="heartbeats")), "ignored", None, 0),
    ("no_channel", _message(lambda m: m.pop("channel")), "ignored", None, 0),
    ("empty_events_bad_time", _message(lambda m: m.update(events=[], timestamp="yesterday")), "accepted", None, 0),
    ("broken", "{bad", "rejected", "malformed_json", 0),
    ("empty_text", "", "rejected", "malformed_json", 0),
    ("bid_absent", _message(lambda m: _ticker(m).pop("best_bid")), "rejected", "missing_field", 1),
    ("price_null", _message(lambda m: _ticker(m).update(price=None)), "rejected", "missing_field", 1),
    ("product_null", _message(lambda m: _ticker(m).update(product_id=None)), "rejected", "missing_field", 1),
    ("time_word", _message(lambda m: m.update(timestamp="yesterday")), "rejected", "bad_timestamp", 1),
    ("time_compact", _message(lambda m: m.update(timestamp="20260101T000000Z")), "rejected", "bad_timestamp", 1),
    ("type_delete", _message(lambda m: m["events"][0].update(type="delete")), "rejected", "bad_type", 1),
    ("ask_empty", _message(lambda m: _ticker(m).update(best_ask="")), "rejected", "bad_number", 1),
    ("price_nan", _message(lambda m: _ticker(m).update(price="NaN")), "rejected", "bad_number", 1),
    ("price_hex", _message(lambda m: _ticker(m).update(price="0x1p3")), "rejected", "bad_number", 1),
    ("price_suffixed", _message(lambda m: _ticker(m).update(price="100d")), "rejected", "bad_number", 1),
    ("volume_zero", _message(lambda m: _ticker(m).update(volume_24_h="0")), "rejected", "non_positive", 1),
    ("second_negative", _message(lambda m: m["events"][0]["tickers"].append(dict(_ticker(m), price="-1"))), "rejected", "non_positive", 2),
    ("type_and_zero", _message(lambda m: (m["events"][0].update(type="delete"), _ticker(m).update(price="0"))), "rejected", "bad_type", 1),
    ("padded_exponent", _message(lambda m: _ticker(m).update(price=" 1.0e2 ")), "accepted", None, 1),
]


def test_feed_verdicts(spark):
    rows = [(i, 1, datetime(2026, 1, 1, 0, 0, 1), raw) for i, (_, raw, *_) in enumerate(FEED_CASES)]
    classified = feed.classify_messages(spark.createDataFrame(rows, FEED_MESSAGE_SCHEMA))
    got = {r.msg_id: (r.outcome, r.error_code, r.tickers) for r in classified.collect()}
    for i, (name, _, outcome, code, tickers) in enumerate(FEED_CASES):
        assert got[i] == (outcome, code, tickers), name


def test_feed_tick_values(spark):
    rows = [(1, 1, datetime(2026, 1, 1, 0, 0, 1), json.dumps(BASE_MESSAGE))]
    ticks = feed.accepted_tickers(feed.classify_messages(spark.createDataFrame(rows, FEED_MESSAGE_SCHEMA)))
    t = ticks.first()
    assert t.timestamp == 1767225600123 and t.position == 0 and t.type == "update"
    assert (t.price, t.volume_24h, t.low_24h, t.high_24h, t.price_per_chg_24h, t.best_ask, t.best_bid) == (
        100, 1000, 90, 110, -1.5, 100.25, 99.75)


CATALOG = [
    ("AAA-USD", "USD", "online", False),
    ("BBB-USD", "USD", "online", "absent"),
    ("CCC-USD", "USD", "online", None),
    ("DDD-USD", "USD", "online", True),
    ("EEE-USD", "USD", "delisted", False),
    ("AAA-USDC", "USDC", "online", False),
]


def test_catalogue_rule(spark):
    products = []
    for pid, quote, status, disabled in CATALOG:
        entry = {"product_id": pid, "quote_currency_id": quote, "status": status}
        if disabled != "absent":
            entry["is_disabled"] = disabled
        products.append(entry)
    body = json.dumps({"products": products + products[:1]}, indent=2)
    snapshots = spark.createDataFrame(
        [(1, datetime(2026, 1, 1), body), (2, datetime(2026, 1, 2), '{"num_products": 0}')],
        "snapshot_id bigint, fetched_at timestamp, body string")
    counts = {r.snapshot_id: (r.active, r.listed) for r in catalog.active_counts(snapshots).collect()}
    assert counts == {1: (3, 6), 2: (0, 0)}
    latest = catalog.current_active_products(snapshots).collect()
    assert latest == []
    entries = catalog.catalog_entries(snapshots)
    assert entries.count() == 7
    assert sorted(r.entry_pos for r in entries.where("snapshot_id = 1").collect()) == list(range(7))


def test_strict_load_publishes_all_or_nothing(spark, tmp_path):
    good = [_record(*tick) for tick in GOLDEN_TICKS[:3]]
    bad = [(99, 1, 7, BASE - timedelta(hours=1), None, '{"timestamp": 1, "type": "upd'), (98, 0, 99, BASE, None, "")]
    target = str(tmp_path / "ticks")

    def load(name, rows):
        _records(spark, rows).write.parquet(f"{tmp_path}/{name}/tick_records.parquet")
        return tuple(topic.strict_load_outcome(spark, str(tmp_path / name), target).first())

    def visible():
        return spark.read.parquet(f"{published_version(spark, target)}/ticks").count()

    assert load("bad_first", good + bad) == ("failed", 0, 2, 99, "malformed_json")
    assert published_version(spark, target) is None
    assert load("good", good + good[:1]) == ("loaded", 3, 0, None, None)
    assert visible() == 3
    assert load("bad", bad + good[:1] + bad) == ("failed", 0, 2, 99, "malformed_json")
    assert visible() == 3
    with pytest.raises(topic.UndecodableRecord, match="tick record 99"):
        topic.publish_tick_tables(spark, str(tmp_path / "bad"), target, on_bad_record="fail")
    assert load("empty", []) == ("loaded", 0, 0, None, None)
    assert visible() == 0


def test_candle_table_rejects_missing_values(spark, tmp_path):
    from tickwise.sources.candle_tables import write_candle_table

    ticks, _ = decode_ticks(_records(spark, [_record(*GOLDEN_TICKS[0])]))
    broken = ohlcv(ticks).withColumn("avg_price", F.lit(None).cast("double"))
    with pytest.raises(Exception, match="avg_price is null"):
        write_candle_table(broken, str(tmp_path / "candles"))


def test_catalogue_files(spark, tmp_path):
    from tickwise.sources.tables import read_catalog_files

    # Two made-up saved responses, pretty-printed over many lines.
    (tmp_path / "a.json").write_text(json.dumps({"products": [
        {"product_id": "AAA-USD", "quote_currency_id": "USD", "status": "online"},
        {"product_id": "BBB-USD", "quote_currency_id": "USD", "status": "offline"}]}, indent=2))
    (tmp_path / "b.json").write_text(json.dumps({"num_products": 0}, indent=2))
    snapshots = read_catalog_files(spark, str(tmp_path))
    assert snapshots.count() == 2
    counts = sorted((r.active, r.listed) for r in catalog.active_counts(snapshots).collect())
    assert counts == [(0, 0), (1, 2)]


def test_broker_rows_round_trip_through_the_topic_shape(spark):
    ticks, _ = decode_ticks(_records(spark, [_record(*tick) for tick in GOLDEN_TICKS]))
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    sent = [(row.key, row.value, "ticks", 3, at, BASE, 0) for at, row in enumerate(topic_records(ticks).collect())]
    received = spark.createDataFrame(sent + [(None, None, "ticks", 4, 0, BASE, 0)], schema)
    records = landed_records(received)
    assert records.schema.fieldNames() == TICK_RECORD_SCHEMA.fieldNames()
    again, bad = decode_ticks(records)
    assert again.select(*TICK_KEYS).exceptAll(ticks.select(*TICK_KEYS)).count() == 0 and again.count() == ticks.count()
    assert [(row.record_id, row.reason) for row in bad.collect()] == [(4 << 40, "empty")]
    assert {row.record_key for row in records.collect()} == {tick[1] for tick in GOLDEN_TICKS} | {None}
    messages = landed_messages(received)
    assert messages.schema.fieldNames() == FEED_MESSAGE_SCHEMA.fieldNames()
    assert {row.msg_id for row in messages.collect()} == {(3 << 40) + at for at in range(len(sent))} | {4 << 40}
