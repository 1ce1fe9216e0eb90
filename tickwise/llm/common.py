"""Helpers shared by the corpus jobs: readers, Arrow column maps, written tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.config import work_dir

#: Text handled at once inside a task; a single longer text is handled alone.
SLICE_BYTES = 4 << 20
#: Keys that are sent to every task at most: some 30 MB there.
BROADCAST_KEYS = 1_000_000


def read_texts(spark: SparkSession, data_dir: str, table: str, key: str, text: str = "text") -> DataFrame:
    """The key and text columns of a landed table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").select(
        F.col(key), F.col(text).cast("string").alias(text)
    )


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once to the cluster's shared folder and read it back.

    Later steps then start from files that survive lost executors.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def only_keys(df: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """The rows whose column ``name`` is in ``keys``, a written table of longs.

    A short list goes to every task, so the rows are filtered where they are
    read. A longer one is joined by a shuffle.
    """
    keys = keys.select(name).distinct()
    short = keys.count() <= BROADCAST_KEYS
    return df.join(F.broadcast(keys) if short else keys, name, "left_semi")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in the given folder, or in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds a few megabytes of the column's text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    blocks = np.cumsum(sizes.astype(np.int64)) // SLICE_BYTES
    starts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), batch.num_rows]
    for start, end in zip(starts, starts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def byte_texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def with_text_columns(
    df: DataFrame,
    column: str,
    schema: str,
    compute: Callable[[list[bytes]], list[list]],
) -> DataFrame:
    """Add columns computed from a text column, one Arrow batch at a time.

    ``compute`` takes texts as UTF-8 bytes and returns one list of values for
    each field of ``schema``. All other columns are passed through; a column
    whose name clashes with a new one, in any letter case, is replaced.
    """
    fields = StructType.fromDDL(schema).fields
    added = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in added]
    names = [f.name for f in kept] + [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in fields]
        for whole in batches:
            for batch in slices(whole, column):
                values = compute(byte_texts(batch, column))
                arrays = [batch.column(f.name) for f in kept]
                arrays += [pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.mapInArrow(run, StructType(kept + fields))
