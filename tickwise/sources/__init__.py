"""Readers and writers: landed tables, the tick topic, and candle tables."""
