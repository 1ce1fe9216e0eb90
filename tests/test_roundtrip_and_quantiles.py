"""Jobs without an exact SQL statement: encodings by round trip, quantiles by
their rank guarantee against exact ranks."""

import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir
from tickwise.operators.ticks import decode_ticks
from tickwise.plans import feed, reports, topic
from tickwise.schemas import TICK_KEYS


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tick_encode_round_trip(spark, scale):
    root = data_dir(scale)
    encoded = feed.encoded_ticks(spark, root)
    ticks = feed.ingested_ticks(spark, root)
    assert encoded.count() == ticks.count()
    # Decode the records with the topic decoder: every one must decode, to
    # exactly the tick it came from, keyed by its product.
    as_records = encoded.select(
        (F.col("msg_id") * 100000 + F.col("position")).alias("record_id"),
        F.lit(0).alias("topic_partition"), F.col("position").cast("bigint").alias("partition_offset"),
        F.current_timestamp().alias("broker_time"), "record_key", "value")
    decoded, bad = decode_ticks(as_records)
    assert bad.count() == 0
    back = decoded.select((F.col("record_id") / 100000).cast("bigint").alias("msg_id"),
                          (F.col("record_id") % 100000).cast("int").alias("position"), *TICK_KEYS)
    assert back.exceptAll(ticks.select("msg_id", "position", *TICK_KEYS)).count() == 0
    keys = encoded.where(F.col("record_key") != F.get_json_object("value", "$.product_id"))
    assert keys.count() == 0


def test_candle_records_round_trip(spark):
    root = data_dir("sf0.01")
    records = reports.candle_json(spark, root).toPandas()
    candles = topic.minute_candles(spark, root).toPandas()
    by_key = {(r.product_id, pd.Timestamp(r.window_start)): r for r in candles.itertuples()}
    assert len(records) == len(candles)
    for r in records.itertuples():
        rec = json.loads(r.record)
        c = by_key[(r.product_id, pd.Timestamp(r.window_start))]
        assert rec["window_start"] == pd.Timestamp(c.window_start).strftime("%Y-%m-%dT%H:%M:%S+00:00")
        assert rec["window_end"] == pd.Timestamp(c.window_end).strftime("%Y-%m-%dT%H:%M:%S+00:00")
        assert "ind_vlty" in rec
        for k in ["price_open", "price_close", "price_high", "price_low", "avg_price",
                  "avg_volume", "avg_spread", "ind_vlty", "high_24h", "low_24h"]:
            v = getattr(c, k)
            assert (rec[k] is None and (v is None or math.isnan(v))) or rec[k] == v, k


def _rank_ok(values, q, got, tolerance):
    values = sorted(values)
    n = len(values)
    lo = max(1, math.floor((q - tolerance) * n))
    hi = min(n, math.ceil((q + tolerance) * n))
    return any(values[i - 1] == got for i in range(lo, hi + 1))


def test_spread_quantiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    ticks = topic.typed_ticks(spark, root).select("product_id", "spread").toPandas()
    groups = ticks.groupby("product_id")["spread"].apply(list).to_dict()
    for r in reports.spread_quantiles(spark, root).collect():
        values = groups[r.product_id]
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, q, got, 0.01), (r.product_id, q)


def test_latency_quantiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    ticks = topic.typed_ticks(spark, root).select(
        F.date_format("broker_time", "yyyy-MM-dd-HH").alias("hour"),
        (F.unix_millis("broker_time") - F.col("timestamp")).alias("delay")).toPandas()
    groups = ticks.groupby("hour")["delay"].apply(list).to_dict()
    for r in reports.latency_quantiles(spark, root).collect():
        values = groups[r.hour]
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.99, r.p99), (0.999, r.p999)):
            assert _rank_ok(values, q, got, 0.001), (r.hour, q)


def test_reports_from_a_written_tick_table(spark, tmp_path):
    """Reports over a tick table decoded once equal reports that decode the topic."""
    root = data_dir("sf0.01")
    folder = topic.publish_tick_tables(spark, root, str(tmp_path / "tables"))
    table = spark.read.parquet(f"{folder}/ticks")
    for job in (reports.quote_anomalies, reports.ingest_latency, reports.product_summary,
                reports.late_ticks, reports.coverage_by_hour):
        own = job(spark, root)
        shared = job(spark, root, ticks=table)
        assert own.exceptAll(shared).count() == 0 and shared.exceptAll(own).count() == 0, job
