"""Each job against its reference SQL, on a regular and an irregular data set."""

import pytest

from tests.compare import assert_same, data_dir
from tickwise.plans import archive, catalog, feed, reports, sql, topic, warehouse

CASES = {
    "quoted_spreads": (reports.quoted_spreads, sql.QUOTED_SPREAD_SQL),
    "market_index": (reports.market_by_minute, sql.MARKET_INDEX_SQL),
    "sequence_gaps": (feed.sequence_gaps, sql.SEQUENCE_GAPS_SQL),
    "recovered_ticks": (feed.recover_dead_letters, sql.RECOVERED_TICKS_SQL),
    "trailing_day_range": (archive.rolling_day_range, sql.TRAILING_DAY_SQL),
    "return_correlations": (reports.correlated_returns, sql.RETURN_CORRELATIONS_SQL),
    "decoded_ticks": (topic.typed_ticks, sql.DECODED_TICKS_SQL),
    "quarantined_records": (topic.quarantined_records, sql.QUARANTINED_RECORDS_SQL),
    "written_ticks": (topic.written_ticks, sql.DECODED_TICKS_SQL),
    "written_quarantine": (topic.written_quarantine, sql.QUARANTINED_RECORDS_SQL),
    "minute_candles": (topic.backfill_candles, sql.MINUTE_CANDLES_SQL),
    "five_minute_candles": (topic.five_minute_candles, sql.FIVE_MINUTE_CANDLES_SQL),
    "hourly_candles": (topic.hourly_candles, sql.HOURLY_CANDLES_SQL),
    "quote_anomalies": (reports.quote_anomalies, sql.QUOTE_ANOMALIES_SQL),
    "ingest_latency": (reports.ingest_latency, sql.INGEST_LATENCY_SQL),
    "product_summary": (reports.product_summary, sql.PRODUCT_SUMMARY_SQL),
    "hourly_coverage": (reports.coverage_by_hour, sql.HOURLY_COVERAGE_SQL),
    "late_ticks": (reports.late_ticks, sql.LATE_TICKS_SQL),
    "repeated_values": (reports.repeated_values, sql.REPEATED_VALUES_SQL),
    "hourly_leaderboards": (reports.hourly_leaderboards, sql.HOURLY_LEADERBOARDS_SQL),
    "distinct_archive": (archive.distinct_archive_candles, sql.DISTINCT_ARCHIVE_SQL),
    "top_spread": (archive.top_spread, sql.TOP_SPREAD_SQL),
    "top_price": (archive.top_price, sql.TOP_PRICE_SQL),
    "top_volatility": (archive.top_volatility, sql.TOP_VOLATILITY_SQL),
    "metric_series": (archive.price_spread_volatility_series, sql.METRIC_SERIES_SQL),
    "ohlc_series": (archive.open_high_low_close_series, sql.OHLC_SERIES_SQL),
    "candle_lookup": (archive.product_lookup, sql.CANDLE_LOOKUP_SQL),
    "archive_hourly": (archive.archive_hourly, sql.ARCHIVE_HOURLY_SQL),
    "archive_duplicates": (archive.archive_duplicates, sql.ARCHIVE_DUPLICATES_SQL),
    "catalog_products": (catalog.catalog_products, sql.CATALOG_PRODUCTS_SQL),
    "active_products": (catalog.active_products, sql.ACTIVE_PRODUCTS_SQL),
    "active_counts": (catalog.active_product_count, sql.ACTIVE_COUNTS_SQL),
    "active_changes": (catalog.active_product_changes, sql.ACTIVE_CHANGES_SQL),
    "silent_products": (catalog.silent_products, sql.SILENT_PRODUCTS_SQL),
    "feed_classes": (feed.message_classes, sql.FEED_CLASSES_SQL),
    "feed_ticks": (feed.ingested_ticks, sql.FEED_TICKS_SQL),
    "ingest_job": (feed.run_ingest, sql.FEED_TICKS_SQL),
    "feed_flatten": (feed.flattened_tickers, sql.FEED_FLATTEN_SQL),
    "dead_letter_summary": (feed.dead_letter_summary, sql.DEAD_LETTER_SUMMARY_SQL),
    "bad_tickers": (feed.bad_tickers_by_product, sql.BAD_TICKERS_SQL),
    "unsubscribed": (feed.unsubscribed_ticks, sql.UNSUBSCRIBED_SQL),
    "feed_hourly": (feed.hourly_counts, sql.FEED_HOURLY_SQL),
    "feed_candles": (feed.feed_candles, sql.FEED_CANDLES_SQL),
    "merged_candles": (warehouse.merged_candle_table, sql.MERGED_CANDLES_SQL),
    "reconciled_candles": (warehouse.reconciled_candles, sql.RECONCILED_CANDLES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    job, statement = CASES[name]
    root = data_dir(scale)
    assert_same(job(spark, root), statement, root)


def test_rounded_spread_within_allowance(spark):
    """The legacy spread is rounded half-even; Python-style rounding may differ by 1e-8."""
    root = data_dir("sf0.01")
    assert_same(reports.per_tick_metrics(spark, root), sql.PER_TICK_METRICS_SQL, root,
                abs_tol=1.01e-8)
