"""DataFrame-to-DataFrame operators over ticks, messages, catalogues and candles."""
