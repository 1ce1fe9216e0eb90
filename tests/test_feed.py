"""Feed jobs against the plain-Python statement of the feed rules."""

import math

import pandas as pd
import pytest

from tests import feed_reference as ref
from tests.compare import data_dir
from tickwise.plans import feed
from tickwise.sources.tables import read_catalog_snapshots, read_feed_messages


def _messages(spark, root):
    pdf = read_feed_messages(spark, root).toPandas().drop_duplicates("msg_id")
    return [(int(r.msg_id), pd.Timestamp(r.received_at), r.raw) for r in pdf.itertuples()]


def _snapshots(spark, root):
    pdf = read_catalog_snapshots(spark, root).toPandas()
    return ref.active_sets([(pd.Timestamp(r.fetched_at), r.body) for r in pdf.itertuples()])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_message_classes(spark, scale):
    root = data_dir(scale)
    want = {m: ref.classify(raw)[:3] for m, _, raw in _messages(spark, root)}
    got = {r.msg_id: (r.outcome, r.error_code, r.tickers)
           for r in feed.message_classes(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingested_ticks(spark, scale):
    root = data_dir(scale)
    sets = _snapshots(spark, root)
    want = set()
    for msg_id, received_at, raw in _messages(spark, root):
        outcome, _, _, ticks = ref.classify(raw)
        if outcome != "accepted":
            continue
        active = ref.in_force(sets, received_at)
        want |= {(msg_id, *t) for t in ticks if t[3] in active}
    got = {tuple(r) for r in feed.ingested_ticks(spark, root).collect()}
    assert got == want


def test_dead_letters_keep_text_and_code(spark):
    root = data_dir("odd")
    raws = {m: raw for m, _, raw in _messages(spark, root)}
    letters = feed.written_dead_letters(spark, root).collect()
    assert len({r.msg_id for r in letters}) == len(letters)
    for r in letters:
        assert r.raw_message == raws[r.msg_id]
        assert r.error_code == ref.classify(raws[r.msg_id])[1]
        assert r.error and r.timestamp


def test_flatten_casts_without_validating(spark):
    root = data_dir("odd")
    rows = feed.flattened_tickers(spark, root).collect()
    for r in rows:
        for v in (r.price, r.best_ask, r.best_bid):
            assert v is None or math.isfinite(v)
    classes = {r.msg_id: r.outcome for r in feed.message_classes(spark, root).collect()}
    assert {classes[r.msg_id] for r in rows} >= {"accepted", "rejected"}


def test_catalog_in_force_same_without_broadcast(spark):
    """The day-bucketed join used for large catalogues gives the broadcast result."""
    from pyspark.sql import functions as F

    from tickwise.operators import catalog as cat

    root = data_dir("odd")
    classified = feed.classified_messages(spark, root).select("msg_id", "received_at")
    snapshots = read_catalog_snapshots(spark, root)
    small = cat.with_catalog_in_force(classified, snapshots, "received_at")
    large = cat.with_catalog_in_force(classified, snapshots, "received_at", max_intervals=0)
    assert small.count() == large.count() == classified.count()
    assert small.exceptAll(large.select(*small.columns)).count() == 0
    assert small.where(F.col("catalog_id").isNotNull()).count() > 0
