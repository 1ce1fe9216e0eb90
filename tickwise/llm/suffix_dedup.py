"""Remove passages that occurred earlier in the corpus, to the byte.

Every suffix of every text starts in the bucket of its first eight bytes.
Buckets are refined by pairing a suffix's bucket with that of the suffix 8,
16, 32 ... bytes later; each refinement reuses the last one, so depth 100 takes
four steps. Bucket identifiers depend only on the bytes, so tasks need no
exchange to agree on them.

Two suffixes that agree on 100 bytes also agree on their least 32-byte bucket
within these bytes. Neighbouring suffixes mostly share it and form a run. Runs
are sorted by that bucket: whole runs that recur are settled there, and only
those that agree in part are looked at suffix by suffix.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.common import byte_texts, read_texts, slices, write_table

#: Bytes that two passages must share.
DEPTH = 100
_GRAM = 32
_GRAMS_IN_PASSAGE = DEPTH - _GRAM + 1
#: Stands for a missing document id and comes before all others.
NO_ID = -(2**63)

#: ``place`` is the offset in the text, and below it a checksum of the text.
RUNS = "key bigint, place bigint, passages bigint, gram bigint, content bigint"
PASSAGES = "key bigint, place bigint, gram bigint, content bigint"
_SUM_BITS = 32
#: Tasks that the passages of one gram are dealt to, at most.
_SHARES = 8


def _refine(buckets: np.ndarray, later: np.ndarray) -> np.ndarray:
    """One bucket identifier for each pair of an identifier and a later one."""
    mixed = buckets * np.uint64(0x9E3779B97F4A7C15) + later * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def bucket_identifiers(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the suffixes' buckets at depth 32 and at depth 100."""
    found = np.frombuffer(text, dtype=np.uint8).astype(np.uint64)
    for width in (1, 2, 4):
        found = found[:-width] << np.uint64(8 * width) | found[width:]
    for width in (8, 16):
        found = _refine(found[:-width], found[width:])
    deeper = _refine(found[:-32], found[32:])
    rest = DEPTH - 64
    return found, _refine(deeper[:-rest], deeper[rest:])


def least_grams(grams: np.ndarray) -> np.ndarray:
    """For each passage, where its least gram stands; the first one of equals."""
    least, at, width = grams, np.arange(len(grams)), 1
    while width < _GRAMS_IN_PASSAGE:
        step = min(width, _GRAMS_IN_PASSAGE - width)
        left = least[:-step] <= least[step:]
        least = np.where(left, least[:-step], least[step:])
        at = np.where(left, at[:-step], at[step:])
        width += step
    return at


def passage_runs(text: bytes) -> tuple[np.ndarray, ...]:
    """Runs of passages around one least gram: start, length, gram and content."""
    grams, passages = bucket_identifiers(text)
    at = least_grams(grams)
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    ends = np.append(starts[1:], len(at))
    # A run is shorter than a passage, so its first and last passage cover all its bytes.
    content = _refine(passages[starts], passages[ends - 1]) + (ends - starts).astype(np.uint64)
    return starts, ends - starts, grams[at[starts]].view(np.int64), content.view(np.int64)


def _emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in RUNS.split(", ")]
    for whole in batches:
        for batch in slices(whole, "text"):
            parts = []
            for key, text in zip(batch.column("key").to_pylist(), byte_texts(batch, "text"), strict=True):
                if len(text) >= DEPTH:
                    starts, *found = passage_runs(text)
                    parts.append((np.full(len(starts), key), starts << _SUM_BITS | zlib.crc32(text), *found))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)], names=names)


def _emit_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of the given runs one by one, with their full-depth buckets."""
    for whole in batches:
        for batch in slices(whole, "text"):
            rows = zip(batch.column("key").to_pylist(), byte_texts(batch, "text"), batch.column("runs").to_pylist(), strict=True)
            parts = []
            for key, text, runs in rows:
                text_sum = zlib.crc32(text)
                own = [(x["place"] >> _SUM_BITS, x["passages"], x["gram"]) for x in runs if x["place"] % 2**_SUM_BITS == text_sum]
                if own:
                    passages = bucket_identifiers(text)[1].view(np.int64)
                    at = np.concatenate([np.arange(start, start + size) for start, size, _ in own])
                    grams = np.repeat([gram for *_, gram in own], [size for _, size, _ in own])
                    parts.append((np.full(len(at), key), at << _SUM_BITS | text_sum, grams, passages[at]))
            if parts:
                arrays = [pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["key", "place", "gram", "content"])


def _cut(text: bytes, spans: list[dict[str, int]] | None) -> tuple[int, int, int, bytes]:
    """Size, bytes removed, runs removed, and what is left."""
    text_sum = zlib.crc32(text) if spans else 0
    places = [(x["place"] >> _SUM_BITS, x["passages"]) for x in spans or () if x["place"] % 2**_SUM_BITS == text_sum]
    own = sorted((start, start + passages - 1 + DEPTH) for start, passages in places)
    kept, at, removed, count, until = [], 0, 0, 0, -1
    for start, end in own:
        if start > until:
            kept.append(text[at:start])
            count += 1
            at = start
        if end > at:
            removed += end - at
            at = end
        until = max(until, end)
    kept.append(text[at:])
    return len(text), removed, count, b"".join(kept)


def _emit_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            cut = [_cut(*x) for x in zip(byte_texts(batch, "text"), batch.column("spans").to_pylist(), strict=True)]
            sizes = [pa.array(x, type=pa.int64()) for x in list(zip(*cut, strict=True))[:3]]
            digests = pa.array([hashlib.sha256(x[3]).hexdigest() for x in cut])
            arrays = [batch.column("key"), *sizes, pa.array([x[3] for x in cut], type=pa.binary()), digests]
            yield pa.RecordBatch.from_arrays(arrays, names=["key", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def remove_repeated_passages(df: DataFrame, key: str = "doc_id", column: str = "text") -> DataFrame:
    """Cut every byte covered by 100 bytes that also start earlier in the corpus.

    Earlier means in a text with a smaller key, or before it in the same text.
    Passages are judged on the input, overlaps count, and none crosses texts.
    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept`` (the bytes left) and ``kept_sha256``, one row for each input
    row. Null texts are empty; a null key comes first. Keys are integers that
    name one text each: where rows repeat a key, places are compared by offset
    alone, and equal rows count as one text.
    """
    texts = df.select(
        F.coalesce(F.col(key).cast("bigint"), F.lit(NO_ID)).alias("key"),
        F.coalesce(F.col(column).cast("string"), F.lit("")).alias("text"),
    )
    place = ["key", "place"]
    order = Window.partitionBy("gram").orderBy("content", *place)

    def repeats(rows: DataFrame) -> DataFrame:
        """Rows whose gram occurs again; ``copy`` marks all but the first of equal content."""
        before, after = F.lag(F.struct("content", *place)).over(order), F.lead("content").over(order)
        rows = rows.withColumn("before", before).withColumn("after", after)
        elsewhere = F.struct(*(F.col(f"before.{c}") for c in place)) != F.struct(*place)
        return rows.where("before is not null or after is not null").select(
            *rows.columns[:-2], F.coalesce((F.col("before.content") == F.col("content")) & elsewhere, F.lit(False)).alias("copy")
        )

    runs = write_table(repeats(texts.mapInArrow(_emit_runs, RUNS)), "passage-runs")

    # Runs that share a gram but not all their bytes: compare their passages one by one.
    firsts = runs.where(~F.col("copy"))
    partial = firsts.groupBy("gram").agg(F.count("*").alias("contents")).where("contents > 1").select("gram")
    run = F.struct("place", "passages", "gram")
    open_runs = firsts.join(partial, "gram").groupBy("key").agg(F.collect_list(run).alias("runs"))
    passages = texts.join(open_runs, "key").mapInArrow(_emit_passages, PASSAGES)
    # A gram's passages go to few tasks, where those of a run lie together and take less room.
    passages = passages.withColumn("share", F.pmod("content", F.lit(_SHARES)).cast("byte")).repartition("gram", "share")
    single = Window.partitionBy("gram", "share", "content").orderBy(*place)
    copies = passages.withColumn("nth", F.rank().over(single)).where("nth > 1").withColumn("passages", F.lit(1).cast("bigint"))

    span = F.struct("place", "passages")
    spans = (
        runs.where("copy").select("key", span.alias("span"))
        .unionAll(copies.select("key", span.alias("span")))
        .groupBy("key")
        .agg(F.collect_list("span").alias("spans"))
    )
    schema = "key bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string"
    cut = texts.join(spans, "key", "left").mapInArrow(_emit_texts, schema)
    return cut.withColumn("key", F.when(F.col("key") != NO_ID, F.col("key"))).withColumnRenamed("key", key)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, with a digest of what is left."""
    return remove_repeated_passages(read_texts(spark, data_dir, "documents", "doc_id")).drop("kept")
