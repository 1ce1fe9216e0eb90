"""Legacy per-tick load as a stream: replay the tick topic from its earliest
offset into the per-tick metrics table.

Each decoded tick becomes one appended row (time cut to the second, rounded
spread, daily range and range position). The checkpoint records the offsets
already read, so a restart continues where the last committed batch ended and
repeats no row. Re-landed copies of a record are removed by its id, however far
apart they land. No watermark drops a record, so the state holds every id seen;
run such streams with Spark's RocksDB state store, which keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators.wire import tick_metrics
from tickwise.streaming.candles import decode_stream


def tick_metric_rows(records: DataFrame) -> DataFrame:
    """Per-tick rows of a record stream, one for each record that decodes."""
    ticks, _ = decode_stream(records.dropDuplicates(["record_id"]))
    return tick_metrics(ticks)


def start_tick_metrics(records: DataFrame, table_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append per-tick rows of a record stream to ``table_path``."""
    writer = (tick_metric_rows(records).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start(table_path)
