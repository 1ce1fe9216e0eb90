"""Physical plans: pruning, pushdown, shuffles and the absence of Python."""

from datetime import datetime, timezone

import pytest

from tests.compare import data_dir
from tickwise.plans import archive, catalog, feed, reports, topic


def _plan(df) -> str:
    """The formatted explain text, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_lookup_reads_only_its_hours_and_pushes_the_product(spark, tmp_path):
    root = data_dir("sf0.01")
    path = archive.publish_archive_table(spark, root, str(tmp_path / "candles"))
    plan = _plan(archive.product_lookup(spark, root, table_path=path))
    hours = ",".join(f"2026-03-01-0{h}" for h in range(6))
    assert "PartitionFilters: [window_hour" in plan
    assert f"IN ({hours})]" in plan
    assert "EqualTo(product_id,GATHM-USD)" in plan


def test_lookup_without_a_table_equals_one_with_it(spark, tmp_path):
    root = data_dir("sf0.01")
    path = archive.publish_archive_table(spark, root, str(tmp_path / "candles"))
    want = archive.product_lookup(spark, root, table_path=path).collect()
    assert want and sorted(archive.product_lookup(spark, root).collect()) == sorted(want)
    early = [datetime(1999, 1, day, tzinfo=timezone.utc) for day in (1, 2)]
    assert archive.product_lookup(spark, root, start=early[0], end=early[1]).isEmpty()


def test_topic_scan_reads_only_needed_columns(spark):
    plan = _plan(topic.minute_candles(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<record_id:bigint,topic_partition:int,partition_offset:bigint," \
           "broker_time:timestamp,value:string>" in plan
    assert "record_key" not in plan


def test_minute_candles_shuffle_twice_at_most(spark):
    # One shuffle removes re-landed copies, one combines the partial candles.
    plan = _plan(topic.minute_candles(spark, data_dir("sf0.01")))
    assert plan.count("Exchange hashpartitioning") <= 2


@pytest.mark.parametrize("job", [
    topic.typed_ticks, topic.minute_candles, feed.message_classes, feed.ingested_ticks,
    catalog.active_products, reports.late_ticks, reports.product_summary, archive.top_spread,
])
def test_no_python_in_plans(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "PythonUDF"):
        assert node not in plan


@pytest.mark.parametrize("job", [feed.ingested_ticks, feed.hourly_counts, feed.unsubscribed_ticks])
def test_catalogue_is_found_by_a_hash_join(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
