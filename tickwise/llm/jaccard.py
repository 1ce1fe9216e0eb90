"""Near duplicates: a set-similarity join on word shingles by grouped prefixes.

The shingles of every text are put in one global order, rare ones first. Two
sets that are similar enough must share a shingle among the first few, their
prefixes. What a text has of its own so comes before what it shares with a
family, and a text with too much of its own is not compared with the family. Texts of equal size and prefix form a group that is indexed once;
pairs of groups are filtered, then their members are expanded and verified.

Near copies come in large families, so pairs are made in three steps. First each
text is compared with the first one for each prefix shingle, which joins most
families, then with random neighbours from other components. Only pairs that are
still in different components have to be compared after that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.common import byte_texts, only_keys, read_texts, slices, with_text_columns, write_table
from tickwise.llm.links import PairTest, connected_components, neighbour_pairs, open_pairs, open_places, star_pairs

SHINGLE_WORDS = 5
#: Least similarity of linked texts, in hundredths.
PERCENT = 80
#: Counters for shingle frequencies, as a power of two. They only decide the order
#: of shingles, which may be any, so shingles that share a counter do no harm.
COUNTER_BITS = 22
_COUNTER_SLICES = 256

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_FACTOR = 0x9E3779B97F4A7C15


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: A random-looking value for each byte, the same everywhere.
_BYTE_VALUES = _mix(_LOWER * np.uint64(_FACTOR) + np.uint64(1))


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words of a text, with A-Z in lower case."""
    raw = np.frombuffer(text, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(~_IS_SPACE[raw], prepend=False, append=False))
    if not len(edges):
        return np.zeros(0, dtype=np.uint64)
    starts, ends = edges[::2], edges[1::2]
    # Each byte counts by its place in the word, so that sums over words tell them apart.
    place = np.arange(len(raw), dtype=np.uint64)
    place[starts[0] :] -= np.repeat(starts, np.diff(starts, append=len(raw))).astype(np.uint64)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_mix(_BYTE_VALUES[raw] + place * np.uint64(_FACTOR)), out=sums[1:])
    return _mix(sums[ends] - sums[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words; all words as one where there are fewer."""
    size = min(size, len(words))
    if not size:
        return words
    mixed = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for at in range(size):
        mixed = _mix(mixed * np.uint64(_FACTOR) + words[at : at + len(mixed)])
    return mixed


def count_shingles(df: DataFrame, column: str, size: int) -> np.ndarray:
    """How often shingles occur in all texts, summed in a fixed number of counters."""
    width = (1 << COUNTER_BITS) // _COUNTER_SLICES

    def emit(counters: np.ndarray) -> Iterator[pa.RecordBatch]:
        parts = counters.reshape(_COUNTER_SLICES, width)
        yield pa.RecordBatch.from_arrays([pa.array(range(_COUNTER_SLICES)), pa.array([x.tobytes() for x in parts])], names=["part", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for whole in batches:
            for batch in slices(whole, column):
                found = [shingle_hashes(word_hashes(text), size) for text in byte_texts(batch, column)]
                found = np.concatenate([np.zeros(0, np.uint64), *found])
                counters += np.bincount((found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(counters))
        yield from emit(counters)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((_COUNTER_SLICES, width), dtype=np.int64)
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                counters[part] += np.frombuffer(counts, dtype=np.int64)
        used = np.flatnonzero(counters.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([counters[x].tobytes() for x in used], type=pa.binary())], names=["part", "counts"])

    schema = "part bigint, counts binary"
    summed = df.select(column).mapInArrow(count, schema).repartition(_COUNTER_SLICES // 4, "part").mapInArrow(add, schema)
    counters = np.zeros((_COUNTER_SLICES, width), dtype=np.int64)
    for row in summed.collect():
        counters[row.part] += np.frombuffer(row.counts, dtype=np.int64)
    # The order needs no more than the magnitude in fine steps, which fits in a byte or two.
    return np.minimum(np.log2(counters.ravel() + 1) * 1024, 65535).astype(np.uint16)


def with_signatures(df: DataFrame, column: str, size: int, percent: int) -> DataFrame:
    """Add the number of shingles, digests of the set and of its size and prefix, parity marks and the prefix."""
    frequency = df.sparkSession.sparkContext.broadcast(count_shingles(df, column, size))

    def compute(texts: list[bytes]) -> list[list]:
        rows = []
        for text in texts:
            words = word_hashes(text)
            if not len(words):
                rows.append((0, None, None, 0, []))
                continue
            shingles = np.unique(shingle_hashes(words, size))
            count = len(shingles)
            seen = frequency.value[(shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
            prefix = shingles[np.lexsort((shingles, seen))][: count - -(-percent * count // 100) + 1]
            rows.append((
                count,
                hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
                hashlib.blake2b(prefix.tobytes() + count.to_bytes(8, "big"), digest_size=16).digest(),
                np.bitwise_xor.reduce(np.uint64(1) << (shingles & np.uint64(63))).view(np.int64),
                prefix.view(np.int64),
            ))
        return list(zip(*rows, strict=True))

    return with_text_columns(df, column, "n_shingles bigint, content binary, family binary, marks bigint, prefix array<bigint>", compute)


def can_link(percent: int) -> PairTest:
    """Whether sets can be similar enough if this is the first shingle that they share.

    They then have at most ``rest`` shingles in common. A pair that fails here
    but shares an earlier shingle is found in that shingle's bucket. Shingles that
    only one of them has are at most the given part of the union, which is at
    most ``a_size`` / ``percent``.
    """

    def test(a_size: Column, a_rest: Column, b_size: Column, b_rest: Column, apart: Column) -> Column:
        alike = percent * apart <= (100 - percent) * a_size
        return ((100 + percent) * F.least(a_rest, b_rest) >= percent * (a_size + b_size)) & alike

    return test


def verified_links(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Of a written table of pairs (``a``, ``b``), those whose shingle sets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shingles(text: bytes) -> np.ndarray:
            return np.unique(shingle_hashes(word_hashes(text), shingle_words))

        for whole in batches:
            for batch in slices(whole, "a_text"):
                linked = []
                for a_text, b_text in zip(byte_texts(batch, "a_text"), byte_texts(batch, "b_text"), strict=True):
                    a, b = shingles(a_text), shingles(b_text)
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    linked.append(100 * common >= percent * (len(a) + len(b) - common))
                yield batch.select(["a", "b"]).filter(pa.array(linked))

    both = pairs.select(F.col("a").alias("key")).unionAll(pairs.select(F.col("b").alias("key")))
    texts = only_keys(texts, both, "key")
    a = texts.select(F.col("key").alias("a"), F.col("text").alias("a_text"))
    b = texts.select(F.col("key").alias("b"), F.col("text").alias("b_text"))
    return pairs.join(b, "b").join(a, "a").select("a", "b", "a_text", "b_text").mapInArrow(verify, "a bigint, b bigint")


def shared_places(signed: DataFrame) -> DataFrame:
    """``bucket, node, size, rest, marks``: distinct sets that share a bucket with another one.

    A node is the smallest key that has the set. Sets of one family, of equal
    size and prefix, enter the index as one, and stand apart again after it. A
    bucket is a prefix shingle or a family. ``rest`` counts the shingles of the
    set from the shared one on.
    """
    sets = signed.groupBy("content", "family", "n_shingles").agg(F.min("key").alias("node"), F.first("marks").alias("marks"))
    families = sets.groupBy("family").agg(F.min("node").alias("leader"), F.count("*").alias("sets"))
    leaders = families.select("family", F.col("leader").alias("key"))
    index = signed.join(leaders, ["family", "key"]).select("key", "n_shingles", F.posexplode("prefix").alias("at", "bucket"))
    order = Window.partitionBy("bucket").orderBy("key")
    # Neighbours in a bucket: one row at a time, however large it is.
    index = index.withColumn("other", F.coalesce(F.lag("key").over(order), F.lead("key").over(order)))
    members = sets.join(families, "family").select("leader", "node", F.col("n_shingles").alias("size"), "marks", "family", "sets")
    expanded = index.where("other is not null").join(members, F.col("key") == F.col("leader"))
    expanded = expanded.select("bucket", "node", "size", (F.col("size") - F.col("at")).alias("rest"), "marks")
    alike = members.where("sets > 1").select(F.xxhash64("family").alias("bucket"), "node", "size", F.col("size").alias("rest"), "marks")
    return expanded.unionAll(alike)


def find_near_copies(
    df: DataFrame,
    key: str = "doc_id",
    column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """``n_shingles`` and ``component_id`` of every row.

    Words are separated by ASCII white space and compared with A-Z in lower
    case. A text's set holds its distinct shingles; with fewer words than a
    shingle it is the whole sequence, and without words, or null, it is empty
    and linked with nothing. Two texts link when their intersection is at least
    ``percent`` hundredths of their union. ``component_id`` is the smallest key
    that links reach, the row's own included. Keys are integers; rows that
    repeat a key are linked with each other, and a row without a key has no
    links and no component. Other columns aren't returned.
    """
    texts = df.select(F.col(key).cast("bigint").alias("key"), F.col(column).cast("string").alias("text"))
    signed = write_table(with_signatures(texts, "text", shingle_words, percent).drop("text"), "signatures")
    usable = signed.where("n_shingles > 0 and key is not null")
    places = write_table(shared_places(usable), "shared-places")

    def verified(pairs: DataFrame) -> DataFrame:
        return write_table(verified_links(write_table(pairs, "pairs"), texts, shingle_words, percent), "links")

    linked = verified(star_pairs(places, can_link(percent)))
    places = open_places(places, connected_components(linked), can_link(percent))
    linked = linked.unionAll(verified(neighbour_pairs(places, can_link(percent))))
    linked = linked.unionAll(verified(open_pairs(places, connected_components(linked), can_link(percent))))
    components = connected_components(linked)

    nodes = usable.groupBy("content").agg(F.min("key").alias("node")).join(components, "node", "left")
    nodes = nodes.select("content", F.coalesce("component", "node").alias("component_id"))
    return signed.join(nodes, "content", "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key")).alias("component_id")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word shingles."""
    return find_near_copies(read_texts(spark, data_dir, "documents", "doc_id"), shingle_words=4, percent=85)
