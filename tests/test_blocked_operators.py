"""Operators that cut long series into blocks, with many small blocks, against brute force. All input is made up."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from tickwise.config import prepare_session
from tickwise.operators.correlation import return_correlations
from tickwise.operators.market import max_drawdown
from tickwise.operators.sequences import sequence_gaps
from tickwise.operators.trailing import trailing_day_range

START = dt.datetime(2026, 3, 2, 6)


def test_gaps_across_ranges(spark):
    prepare_session(spark)
    pick = random.Random(1)
    rows = [(conn, START + dt.timedelta(seconds=pick.randrange(99)), pick.randrange(-30, 60)) for conn in range(6) for _ in range(4 + 12 * conn)]
    rows += [(9, START, -(2**63)), (9, START, 2**63 - 1), (8, START, 2**63 - 1)]
    expected = []
    for conn in range(6):
        first = {}
        for _, at, number in (row for row in rows if row[0] == conn):
            first[number] = min(at, first.get(number, at))
        for a, b in zip(sorted(first), sorted(first)[1:]):
            if b > a + 1:
                expected.append((conn, a + 1, b - 1, b - a - 1, first[a], first[b]))
    expected.append((9, -(2**63) + 1, 2**63 - 2, None, START, START))  # more numbers than a long can count
    numbers = spark.createDataFrame(rows, "conn_id bigint, received_at timestamp, number bigint")
    for range_size in (7, 1000):
        assert sorted(map(tuple, sequence_gaps(numbers, range_size).collect()), key=str) == sorted(expected, key=str)


def test_trailing_day_with_sparse_candles(spark):
    prepare_session(spark)
    pick = random.Random(2)
    starts = sorted({START + dt.timedelta(hours=pick.randrange(200)) for _ in range(90)})
    candles = [(p, at, float(pick.randrange(5, 9)), float(pick.randrange(1, 5)), 4.5, 9.0, 1.0) for p in ("a", "B", None) for at in starts]
    schema = "product_id string, window_start timestamp, price_high double, price_low double, avg_price double, high_24h double, low_24h double"
    found = {(row.product_id, row.window_start): row for row in trailing_day_range(spark.createDataFrame(candles + candles[:9], schema)).collect()}
    assert len(found) == len(candles)
    for product, at, *_ in candles:
        day = [c for c in candles if c[0] == product and at - dt.timedelta(days=1) < c[1] <= at]
        row = found[product, at]
        assert (row.minutes, row.day_high, row.day_low) == (len(day), max(c[2] for c in day), min(c[3] for c in day))


def test_correlations_across_blocks(spark):
    prepare_session(spark)
    pick = np.random.default_rng(3)
    changes = {(p, m): float(pick.normal()) / 100 for p in "abcdef" for m in range(40) if pick.random() < 0.6}
    changes |= {("g", m): 0.01 for m in range(0, 40, 3)} | {("h", 500): 0.1}  # never changes; never meets another twice
    rows = spark.createDataFrame([(p, m, x) for (p, m), x in changes.items()], "product_id string, minute bigint, change double")
    expected = {}
    for a in "abcdefgh":
        for b in "abcdefgh":
            common = [m for m in range(600) if (a, m) in changes and (b, m) in changes]
            if a < b and len(common) >= 2:
                x, y = ([changes[p, m] for m in common] for p in (a, b))
                expected[a, b] = (len(common), None if b == "g" else float(np.corrcoef(x, y)[0, 1]))
    for block, groups in ((7, 3), (1000, 1)):
        found = {(row.product_a, row.product_b): (row.minutes, row.corr) for row in return_correlations(rows, block, groups).collect()}
        assert found.keys() == expected.keys()
        for pair, (minutes, corr) in expected.items():
            assert found[pair][0] == minutes
            assert found[pair][1] == corr if corr is None else abs(found[pair][1] - corr) < 2e-6


def test_deepest_fall_over_hours(spark):
    prepare_session(spark)
    pick = random.Random(4)
    rows = []
    for product in "abcdefgh":
        price = 50.0
        for offset in range(pick.randrange(1, 60)):
            price = 5.0 if product == "a" else max(-1.0, price + pick.randrange(-9, 10))
            rows.append((product, pick.randrange(5) * 3_600_000 + pick.randrange(4), START, 0, offset, price))
    ticks = spark.createDataFrame(rows, "product_id string, timestamp bigint, broker_time timestamp, topic_partition int, partition_offset bigint, price double")
    found = {row.product_id: row for row in max_drawdown(ticks.withColumn("event_time", F.timestamp_millis("timestamp"))).collect()}
    for product in "abcdefgh":
        series = [row for row in sorted(rows, key=lambda row: row[1:5]) if row[0] == product and row[5] > 0]
        deepest = max((1 - b[5] / a[5] for at, a in enumerate(series) for b in series[at + 1 :]), default=0)
        if not series:
            assert product not in found
            continue
        row = found[product]
        assert row.drawdown == max(deepest, 0)
        if row.drawdown:
            assert row.drawdown == 1 - row.trough_price / row.peak_price and row.peak_time <= row.trough_time
        else:
            assert row.peak_price is None and row.trough_time is None
