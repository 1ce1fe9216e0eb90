"""Deliver closed candles to an external store as insert records, each exactly once.

The store is any object with the methods of ``InsertStore``. Tasks hand it their
records, which stay invisible at first. Once all tasks of a batch are through,
the batch is published in one step under its number. A batch that is delivered
again, after a failure between the two steps or before the stream could note
its progress, finds its number taken and adds nothing. A refused insert fails
the stream, which then goes on from the same batch when it is started again.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, WriterCommitMessage
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickwise.config import short_lived_state
from tickwise.operators.wire import candle_records
from tickwise.schemas import CANDLE_COLUMNS, CANDLE_REQUIRED, CANDLE_SCHEMA
from tickwise.sources.candle_tables import require_present
from tickwise.streaming.candles import WATERMARK_DELAY, WINDOW, decode_stream, windowed_candles

SINK_NAME = "candle_inserts"


class InsertRefused(Exception):
    """The store doesn't take a record."""


class InsertStore(ABC):
    """What a store must offer. It is copied to every task, so it holds settings, not connections."""

    @abstractmethod
    def insert(self, records: Iterable[str]) -> str:
        """Take JSON records without showing them yet, and return a receipt for them.

        Raises ``InsertRefused`` if the store doesn't take one of them. It may be
        called again for the same records; receipts that are never published count for nothing.
        """

    @abstractmethod
    def publish(self, delivery: str, batch: int, receipts: list[str]) -> None:
        """Show the records of all receipts at once, unless this batch of the delivery was published before."""


@dataclass(frozen=True)
class FolderStore(InsertStore):
    """A store in a folder that all machines share, for which no server is needed.

    Records lie in one file for each receipt. A batch becomes visible when the
    list of its receipts is moved into place.
    """

    path: str

    def _place(self, *parts: str) -> tuple[fs.FileSystem, str]:
        system, root = fs.FileSystem.from_uri(self.path)
        return system, "/".join([root.rstrip("/"), *parts])

    def create(self) -> None:
        for part in ("records", "published"):
            system, folder = self._place(part)
            system.create_dir(folder, recursive=True)

    def check(self, record: str) -> None:
        """Refuse records that aren't a JSON object with all required columns filled."""
        values = json.loads(record)
        missing = [name for name in CANDLE_COLUMNS if name not in values or (name in CANDLE_REQUIRED and values[name] is None)]
        if missing:
            raise InsertRefused(f"no value for {', '.join(missing)} in {record}")

    def insert(self, records: Iterable[str]) -> str:
        receipt = uuid.uuid4().hex
        system, folder = self._place("records", f"receipt={receipt}")
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/records.json") as out:
            for record in records:
                self.check(record)
                out.write(record.encode() + b"\n")
        return receipt

    def publish(self, delivery: str, batch: int, receipts: list[str]) -> None:
        name = hashlib.sha256(delivery.encode()).hexdigest()[:32]
        system, folder = self._place("published", f"delivery={name}")
        target = f"{folder}/{batch}.json"
        if system.get_file_info(target).type != fs.FileType.NotFound:
            return
        system.create_dir(folder, recursive=True)
        # Files whose names begin with a dot are not read.
        waiting = f"{folder}/.{batch}-{uuid.uuid4().hex}"
        with system.open_output_stream(waiting) as out:
            out.write("".join(json.dumps({"receipt": x}) + "\n" for x in receipts).encode())
        system.move(waiting, target)

    def read(self, spark: SparkSession) -> DataFrame:
        """The published candles as typed columns."""
        root = self.path.rstrip("/")
        records = spark.read.schema(StructType(CANDLE_SCHEMA.fields).add("receipt", "string")).json(f"{root}/records")
        published = spark.read.schema("receipt string, delivery string").json(f"{root}/published")
        return records.join(published.select("receipt"), "receipt", "left_semi").select(*CANDLE_COLUMNS)


@dataclass
class _Receipt(WriterCommitMessage):
    receipt: str | None


def insert_sink(store: InsertStore, delivery: str) -> type[DataSource]:
    """A streaming sink that delivers the column ``record`` to a store."""

    class Writer(DataSourceStreamWriter):
        def write(self, iterator: Iterator[Row]) -> _Receipt:
            first = next(iterator, None)
            if first is None:
                return _Receipt(None)

            def records() -> Iterator[str]:
                yield first.record
                for row in iterator:
                    yield row.record

            return _Receipt(store.insert(records()))

        def commit(self, messages: list[_Receipt | None], batchId: int) -> None:
            store.publish(delivery, batchId, [x.receipt for x in messages if x and x.receipt])

        def abort(self, messages: list[_Receipt | None], batchId: int) -> None:
            """Nothing to undo: records without a published receipt don't count."""

    class InsertSink(DataSource):
        @classmethod
        def name(cls) -> str:
            return SINK_NAME

        def streamWriter(self, schema: StructType, overwrite: bool) -> DataSourceStreamWriter:
            return Writer()

    return InsertSink


def start_candle_delivery(records: DataFrame, store: InsertStore, checkpoint: str, available_now: bool = True,
                          delay: str = WATERMARK_DELAY, window: str = WINDOW) -> StreamingQuery:
    """Deliver each candle of a record stream to ``store`` when its window closes.

    The checkpoint's path names the delivery. A stream that starts afresh needs
    another path, because its batches are numbered from 0 again. Undecodable
    records give no candle; ``start_candle_stream`` can set them aside.
    """
    ticks, _ = decode_stream(records)
    inserts = candle_records(require_present(windowed_candles(ticks, delay, window))).select("record")
    records.sparkSession.dataSource.register(insert_sink(store, checkpoint))
    writer = inserts.writeStream.format(SINK_NAME).outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with short_lived_state(records.sparkSession):
        return writer.start()
