"""Structured Streaming jobs: ingest, candles with a watermark, and compaction."""
