"""Warehouse merge and reconciliation against brute-force pandas versions."""

import math

import pandas as pd

from tests.compare import data_dir
from tickwise.operators.archive import dedup_candles
from tickwise.operators.candles import ohlcv
from tickwise.operators.warehouse import reconcile
from tickwise.plans import topic, warehouse
from tickwise.sources.tables import read_candle_archive

KEY = ["product_id", "window_start"]
VALUES = ["price_open", "price_close", "price_high", "price_low", "avg_price", "avg_volume",
          "avg_spread", "ind_vlty", "high_24h", "low_24h"]


def _close(a, b):
    if pd.isna(a) and pd.isna(b):
        return True
    if pd.isna(a) or pd.isna(b):
        return False
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=0.0)


def test_upsert_replaces_adds_and_keeps(spark, tmp_path):
    root = data_dir("sf0.1")
    archive = dedup_candles(read_candle_archive(spark, root)).toPandas()
    new = ohlcv(topic.typed_ticks(spark, root)).toPandas()
    table = warehouse.merged_candle_table(spark, root).toPandas()
    assert not table.duplicated(KEY).any()
    new_keys = set(map(tuple, new[KEY].values))
    kept = archive[[k not in new_keys for k in map(tuple, archive[KEY].values)]]
    assert len(table) == len(new) + len(kept)
    assert (table["source"] == "ticks").sum() == len(new)
    merged_keys = set(map(tuple, table[KEY].values))
    assert merged_keys == new_keys | set(map(tuple, kept[KEY].values))


def test_upsert_twice_changes_nothing(spark, tmp_path):
    root = data_dir("sf0.01")
    path = str(tmp_path / "table")
    first = warehouse.merged_candle_table(spark, root)
    first.write.partitionBy("window_hour").parquet(path)
    before = spark.read.parquet(path).toPandas().sort_values(KEY).reset_index(drop=True)
    warehouse.upsert_candles(spark, path, ohlcv(topic.typed_ticks(spark, root)))
    after = spark.read.parquet(path).toPandas().sort_values(KEY).reset_index(drop=True)
    pd.testing.assert_frame_equal(before[sorted(before.columns)], after[sorted(after.columns)])


def hour(times):
    return times.dt.strftime("%Y-%m-%d-%H")


def test_reconcile_brute_force(spark):
    root = data_dir("sf0.1")
    arch = read_candle_archive(spark, root).toPandas().drop_duplicates()
    new = ohlcv(topic.typed_ticks(spark, root)).toPandas()
    shared = set(hour(arch["window_start"])) & set(hour(new["window_start"]))
    arch = arch[hour(arch["window_start"]).isin(shared)]
    new = new[hour(new["window_start"]).isin(shared)]
    want = {}
    new_by_key = {tuple(k): r for k, r in zip(new[KEY].values, new.to_dict("records"))}
    arch_by_key = {}
    for r in arch.to_dict("records"):
        arch_by_key.setdefault((r["product_id"], r["window_start"]), []).append(r)
    for key in set(new_by_key) | set(arch_by_key):
        n, copies = new_by_key.get(key), arch_by_key.get(key, [])
        if n is None:
            want[key] = "archive_only"
        elif not copies:
            want[key] = "ticks_only"
        elif any(c["window_end"] == n["window_end"] and all(_close(c[v], n[v]) for v in VALUES)
                 for c in copies):
            want[key] = "equal"
        else:
            want[key] = "differ"
    got = {(r.product_id, pd.Timestamp(r.window_start)): r.status for r in
           reconcile(read_candle_archive(spark, root), ohlcv(topic.typed_ticks(spark, root))).collect()}
    want = {(k[0], pd.Timestamp(k[1])): v for k, v in want.items()}
    assert got == want
