"""Candles of random made-up ticks against a brute-force computation, plus the
candle laws and independence from row order and partitioning."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickwise.operators.candles import ohlcv

BASE_MS = 1767225600000
TICK = st.tuples(
    st.sampled_from(["AAA-USD", "BBB-USD", "aaa-USD"]),
    st.integers(0, 179_999),                      # ms after the base time; ties are common
    st.integers(1, 400).map(lambda x: x / 4),     # price, exact in binary
    st.integers(1, 50).map(lambda x: x / 2),      # ask - price
    st.integers(0, 60).map(lambda x: x / 2),      # price - bid (crossed quotes allowed)
    st.booleans(),                                 # flat 24-hour range
)


def brute_force(rows):
    groups = {}
    for r in rows:
        groups.setdefault((r["product_id"], r["timestamp"] // 60000), []).append(r)
    out = {}
    for key, ticks in groups.items():
        first = min(ticks, key=lambda t: (t["timestamp"], t["arrival"]))
        last = max(ticks, key=lambda t: (t["timestamp"], t["arrival"]))
        n = len(ticks)
        avg_price = sum(t["price"] for t in ticks) / n
        high = max(t["high_24h"] for t in ticks)
        low = min(t["low_24h"] for t in ticks)
        out[key] = {
            "price_open": first["price"], "price_close": last["price"],
            "price_high": max(t["price"] for t in ticks), "price_low": min(t["price"] for t in ticks),
            "avg_price": avg_price, "avg_volume": sum(t["volume_24h"] for t in ticks) / n,
            "avg_spread": sum(t["best_ask"] - t["best_bid"] for t in ticks) / n,
            "high_24h": high, "low_24h": low,
            "ind_vlty": None if high == low else (avg_price - low) / (high - low),
        }
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TICK, min_size=1, max_size=40))
def test_candles_match_brute_force(spark, ticks):
    rows = []
    for i, (product, offset, price, up, down, flat) in enumerate(ticks):
        rows.append({
            "product_id": product, "timestamp": BASE_MS + offset, "arrival": i,
            "broker_time": datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=i),
            "topic_partition": 0, "partition_offset": i, "price": price,
            "volume_24h": 1000 + i / 4, "low_24h": 1.0 if flat else price / 2,
            "high_24h": 1.0 if flat else price * 2, "best_ask": price + up, "best_bid": price - down,
        })
    df = spark.createDataFrame(rows).withColumn("event_time", F.timestamp_millis("timestamp")) \
        .withColumn("spread", F.col("best_ask") - F.col("best_bid"))
    want = brute_force(rows)
    for frame in (df, df.repartition(3).orderBy(F.rand())):
        got = {(r.product_id, int(r.window_start.replace(tzinfo=timezone.utc).timestamp()) // 60): r
               for r in ohlcv(frame).collect()}
        assert set(got) == set(want)
        for key, w in want.items():
            g = got[key].asDict()
            assert g["price_low"] <= g["price_open"] <= g["price_high"]
            assert g["price_low"] <= g["price_close"] <= g["price_high"]
            for col, value in w.items():
                if value is None:
                    assert g[col] is None, col
                else:
                    assert abs(g[col] - value) <= 1e-9 * max(1.0, abs(value)), col
