"""Exact duplicates by recipes of content-defined chunks.

A text is cut where a rolling hash of its bytes says so, so equal texts have
equal chunks. Each chunk gets a short identifier, and one pass over all chunks
verifies that no identifier stands for two contents. Texts are then compared
by their lists of identifiers; no text leaves the task that read it.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import read_texts, with_text_columns

#: A chunk ends where the low bits of the hash are zero: every 4096 bytes on average.
CUT_MASK = np.uint64(4095)
#: Bytes that the rolling hash looks at.
HASH_WINDOW = 32
WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]+")
_MULTIPLIER = 0x9E3779B97F4A7C15


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the content-defined chunks; an empty text is one empty chunk."""
    if len(data) <= HASH_WINDOW:
        return [len(data)]
    rolling = np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    span, factor = 1, _MULTIPLIER
    while span < HASH_WINDOW:
        rolling = rolling[:-span] * np.uint64(factor) + rolling[span:]
        span, factor = span * 2, factor * factor % 2**64
    cuts = np.flatnonzero((rolling >> np.uint64(40)) & CUT_MASK == 0) + HASH_WINDOW
    return [*cuts[cuts < len(data)].tolist(), len(data)]


def _chunks(data: bytes) -> list[dict[str, int]]:
    """A short fingerprint of each chunk and, to verify it, the first half of its SHA-256."""
    chunks, start = [], 0
    for end in chunk_ends(data):
        chunk = data[start:end]
        digest = hashlib.sha256(chunk).digest()
        chunks.append({
            "fingerprint": xxhash.xxh3_64_intdigest(chunk) - 2**63,
            "high": int.from_bytes(digest[:8], "big", signed=True),
            "low": int.from_bytes(digest[8:16], "big", signed=True),
        })
        start = end
    return chunks


def with_chunks(df: DataFrame, column: str = "text") -> DataFrame:
    """Add ``text_sha256`` of the text with runs of white space as one space, and its ``chunks``."""

    def compute(texts: list[bytes]) -> list[list]:
        normal = [WHITE_SPACE.sub(b" ", text) for text in texts]
        return [[hashlib.sha256(text).hexdigest() for text in normal], list(map(_chunks, normal))]

    schema = "text_sha256 string, chunks array<struct<fingerprint:bigint,high:bigint,low:bigint>>"
    return with_text_columns(df, column, schema, compute)


def find_exact_copies(df: DataFrame, key: str = "doc_id", column: str = "text") -> DataFrame:
    """One row for each input row: the copy that stays and the size of its group.

    Texts are equal when they are the same after each run of white space is
    one space; null counts as empty. ``keep_id`` is the smallest key of the
    group, nulls last, ``group_size`` its rows, and ``kept`` marks the one row
    that stays, also where rows repeat a key. Other columns aren't returned.
    """
    rows = with_chunks(df.select(F.col(key).alias("key"), F.col(column).alias("text")), "text").drop("text")
    row = ["key", "text_sha256"]
    chunks = rows.select(*row, F.posexplode("chunks").alias("position", "chunk")).select(*row, "position", "chunk.*")

    # A fingerprint is an identifier only if all its chunks have one digest.
    verified = chunks.groupBy("fingerprint").agg(
        ((F.min("high") == F.max("high")) & (F.min("low") == F.max("low"))).alias("unique")
    )
    chunk_id = F.when(F.col("unique"), F.struct("fingerprint", F.lit(0).cast("bigint").alias("high"), F.lit(0).cast("bigint").alias("low")))
    chunk_id = chunk_id.otherwise(F.struct("fingerprint", "high", "low"))
    recipes = (
        chunks.join(verified, "fingerprint")
        .groupBy(*row)
        .agg(
            F.array_sort(F.collect_set(F.struct("position", chunk_id.alias("id")))).alias("parts"),
            F.sum(F.when(F.col("position") == 0, 1).otherwise(0)).alias("copies"),
        )
        .select(*row, "copies", F.col("parts.id").alias("recipe"))
    )
    groups = recipes.groupBy("recipe").agg(F.min("key").alias("keep_id"), F.sum("copies").alias("group_size"))
    return (
        recipes.join(groups, "recipe")
        .select("*", F.posexplode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy", "_"))
        .select(
            F.col("key").alias(key),
            "keep_id",
            "group_size",
            (F.col("key").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 0)).alias("kept"),
            "text_sha256",
        )
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one, and which of each group to keep."""
    return find_exact_copies(read_texts(spark, data_dir, "documents", "doc_id"))
