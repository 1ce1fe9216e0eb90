"""Jobs over the tick topic: typed ticks, quarantine and candle backfills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tickwise.config import work_dir
from tickwise.operators.candles import ohlcv, with_window_hour
from tickwise.operators.ticks import ARRIVAL_ORDER, decode_ticks, parse_records, split_parsed
from tickwise.sources.candle_tables import read_candle_table, write_candle_table
from tickwise.sources.tables import read_tick_records
from tickwise.sources.versions import new_version, publish_version


class UndecodableRecord(Exception):
    """A strict load met records that don't decode; it names the first one in arrival order."""

    def __init__(self, record_id: int, reason: str, bad_records: int):
        super().__init__(f"tick record {record_id} does not decode: {reason} ({bad_records} such records)")
        self.record_id, self.reason, self.bad_records = record_id, reason, bad_records


def publish_tick_tables(spark: SparkSession, root: str, path: str | None = None,
                        on_bad_record: str = "quarantine") -> str:
    """Decode the whole topic once and replace the tick table of ``path`` and,
    beside it, the quarantine of records that do not decode. Returns the new
    version's folder, which holds ``ticks`` and ``quarantine``;
    ``versions.published_version`` finds it later.

    With ``on_bad_record="fail"`` a single undecodable record fails the load
    with ``UndecodableRecord``, and the target stays as it was.
    """
    if on_bad_record not in ("quarantine", "fail"):
        raise ValueError(f"on_bad_record is {on_bad_record!r}")
    target = path or work_dir(spark, "tick_tables")
    version = new_version(target)
    parsed = parse_records(read_tick_records(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ticks, quarantine = split_parsed(parsed)
        quarantine.write.parquet(f"{version}/quarantine")
        if on_bad_record == "fail":
            # Ticks are only written if nothing speaks against them.
            _refuse_bad_records(spark.read.parquet(f"{version}/quarantine"))
        ticks.write.parquet(f"{version}/ticks")
    finally:
        parsed.unpersist()
    publish_version(spark, target, version)
    return version


def _refuse_bad_records(quarantine: DataFrame) -> None:
    first = F.min_by(F.struct("record_id", "reason"), F.struct(*ARRIVAL_ORDER, "record_id"))
    found = quarantine.agg(F.count_distinct("record_id").alias("records"), first.alias("first")).first()
    if found.records:
        raise UndecodableRecord(found.first.record_id, found.first.reason, found.records)


def strict_load_outcome(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Load the tick table in fail mode and report how it went in one row:
    'loaded' with the ticks made visible, or 'failed' with the number of
    undecodable records and the first of them."""
    schema = "status string, ticks bigint, bad_records bigint, record_id bigint, reason string"
    try:
        version = publish_tick_tables(spark, root, path, on_bad_record="fail")
    except UndecodableRecord as bad:
        return spark.createDataFrame([("failed", 0, bad.bad_records, bad.record_id, bad.reason)], schema)
    ticks = spark.read.parquet(f"{version}/ticks").count()
    return spark.createDataFrame([("loaded", ticks, 0, None, None)], schema)


def written_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The typed tick table, as written by ``publish_tick_tables``."""
    return spark.read.parquet(f"{publish_tick_tables(spark, root)}/ticks")


def written_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine written beside the tick table."""
    return spark.read.parquet(f"{publish_tick_tables(spark, root)}/quarantine")


def typed_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every decodable record of the tick topic as a typed tick."""
    return decode_ticks(read_tick_records(spark, root))[0]


def quarantined_records(spark: SparkSession, root: str) -> DataFrame:
    """Tick-topic records that do not decode, with the reason."""
    return decode_ticks(read_tick_records(spark, root))[1]


def minute_candles(spark: SparkSession, root: str, window: str = "1 minute") -> DataFrame:
    """Candles of the whole tick topic, computed without writing them."""
    return ohlcv(typed_ticks(spark, root), window)


def backfill_candles(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Batch candle job: decode the topic, build one-minute candles and write
    them as an hour-partitioned table, replacing any earlier run. Undecodable
    records go to a quarantine table beside it. Returns the written table.
    """
    target = table_path or work_dir(spark, "candles")
    # Both outputs come from one parse: the parsed records are kept (in memory
    # or on local disk, rebuilt from the scan if an executor is lost) while
    # the two writes run, then released.
    parsed = parse_records(read_tick_records(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ticks, quarantine = split_parsed(parsed)
        quarantine.write.mode("overwrite").parquet(f"{target}_quarantine")
        write_candle_table(with_window_hour(ohlcv(ticks)), target)
    finally:
        parsed.unpersist()
    return read_candle_table(spark, target)


def five_minute_candles(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute candles from the ticks, with the rules of the one-minute candles."""
    return minute_candles(spark, root, "5 minutes")


def hourly_candles(spark: SparkSession, root: str) -> DataFrame:
    """Hourly candles from the ticks themselves, so means are over ticks."""
    return minute_candles(spark, root, "60 minutes")
