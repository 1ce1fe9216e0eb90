"""Spark-native analytics for exchange ticker data.

The package turns raw ticker messages and tick-topic records into typed ticks,
one-minute (or any size) OHLCV candles, quality reports and dashboard series.
Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
own column functions, so the same code serves batch backfills and Structured
Streaming.
"""

from tickwise.config import prepare_session, work_dir

__all__ = ["prepare_session", "work_dir"]
