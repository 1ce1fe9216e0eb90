"""Byte-level BPE encoding and decoding.

Each pre-token keeps its bytes in a linked list. Adjacent pairs that the
vocabulary can merge wait in one bucket for each merge rank, and a two-level
bitmap marks the buckets in use, so the next merge is found by two
find-first-set steps. Entries whose pair has changed since they were queued
are skipped when they come up. A pre-token of n bytes takes O(n log n) time
at worst, so texts without spaces cost no more than prose.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from heapq import heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import read_texts, tokenizer_file, with_text_columns

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Words, and pre-tokens, whose ids a task remembers; it starts afresh beyond that.
REMEMBERED = 600_000
#: Longer ones are rare and are not remembered.
REMEMBERED_LENGTH = 64
_LEAF_BITS = 8
_LEAF_MASK = (1 << _LEAF_BITS) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their merge ranks, which are also their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: lowest rank first, leftmost first within a rank."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    following = list(range(1, size + 1))
    previous = list(range(-1, size - 1))
    pair_rank: list[int | None] = [None] * size
    buckets: dict[int, list[int]] = {}
    leaves: dict[int, int] = {}
    summary = 0
    rank_of = ranks.get

    for at in range(size - 1):
        rank = pair_rank[at] = rank_of(piece[at : at + 2])
        if rank is not None:
            if rank in buckets:
                buckets[rank].append(at)
            else:
                buckets[rank] = [at]
                high = rank >> _LEAF_BITS
                leaves[high] = leaves.get(high, 0) | 1 << (rank & _LEAF_MASK)
                summary |= 1 << high

    while summary:
        high = (summary & -summary).bit_length() - 1
        leaf = leaves[high]
        rank = high << _LEAF_BITS | (leaf & -leaf).bit_length() - 1
        bucket = buckets[rank]
        left = heappop(bucket)
        if not bucket:
            del buckets[rank]
            leaves[high] = leaf = leaf & (leaf - 1)
            if not leaf:
                summary &= summary - 1
        if pair_rank[left] != rank:
            continue
        middle = following[left]
        after = following[left] = following[middle]
        pair_rank[middle] = None
        if after < size:
            previous[after] = left
        for at in (left, previous[left]):
            if at < 0:
                continue
            end = following[at]
            new = rank_of(piece[at : following[end]]) if end < size else None
            if new == pair_rank[at] and at != left:
                continue
            pair_rank[at] = new
            if new is not None:
                if new in buckets:
                    heappush(buckets[new], at)
                else:
                    buckets[new] = [at]
                    high = new >> _LEAF_BITS
                    leaves[high] = leaves.get(high, 0) | 1 << (new & _LEAF_MASK)
                    summary |= 1 << high

    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at : following[at]]])
        at = following[at]
    return ids


class _Remembered(dict):
    """Ids of strings as little-endian 32-bit integers, worked out on first use."""

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        ids = self.compute(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = ids
        return ids


class Encoding:
    """Encoder and decoder for one rank file.

    The split pattern always starts a pre-token at a space that comes before
    anything but white space. Ordinary text is therefore cut at its spaces
    first, and only words not seen lately go through the pattern. Texts with a
    space before white space or at the end go through it whole.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.split = split = regex.compile(pattern).findall
        self.irregular = re.compile(r" (?:\s|\Z)").search
        self.pieces = pieces = _Remembered(lambda piece: np.array(merge_bytes(piece.encode(), ranks), dtype="<u4").tobytes())
        # This doesn't refer to the encoding itself, so its memory is free as soon as the encoding is.
        self.words = _Remembered(lambda word: b"".join(map(pieces.__getitem__, split(" " + word))))
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def encode(self, text: str) -> bytes:
        if self.irregular(text):
            return self.encode_pieces(text)
        first, *words = text.split(" ")
        return self.encode_pieces(first) + b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


class TaskEncoding:
    """The encoding of a rank file, read when a task first needs it and gone when the task is.

    Python processes outlive their tasks, so what they remembered for good would
    take memory from later jobs.
    """

    def __init__(self, path: str) -> None:
        self.path = path
        self.encoding: Encoding | None = None

    def __reduce__(self) -> tuple:
        return TaskEncoding, (self.path,)

    def __call__(self) -> Encoding:
        if self.encoding is None:
            self.encoding = Encoding(read_ranks(self.path))
        return self.encoding


def encode_texts(df: DataFrame, ranks_path: str, column: str = "text") -> DataFrame:
    """Add ``token_ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``.

    A null text is encoded like an empty one: no ids. Every row is kept, and
    columns of those two names are replaced.
    """

    encoding = TaskEncoding(ranks_path)

    def compute(texts: list[bytes]) -> list[list]:
        encode = encoding().encode
        ids = [encode(text.decode()) for text in texts]
        return [ids, [len(x) // 4 for x in ids]]

    return with_text_columns(df, column, "token_ids binary, n_tokens bigint", compute)


def decode_ids(df: DataFrame, ranks_path: str, column: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids of a column stand for; null counts as no ids."""

    encoding = TaskEncoding(ranks_path)

    def compute(rows: list[bytes]) -> list[list]:
        return [list(map(encoding().decode, rows))]

    return with_text_columns(df, column, "decoded binary", compute)


def encode_and_decode(df: DataFrame, ranks_path: str, column: str = "text") -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded`` in one pass over the texts.

    Nulls and clashing names are treated as in ``encode_texts``.
    """

    encoding = TaskEncoding(ranks_path)

    def compute(texts: list[bytes]) -> list[list]:
        ids = [encoding().encode(text.decode()) for text in texts]
        return [ids, [len(x) // 4 for x in ids], list(map(encoding().decode, ids))]

    return with_text_columns(df, column, "token_ids binary, n_tokens bigint, decoded binary", compute)


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and fingerprint both.

    Digests let two tokenizer versions be compared without moving their output.
    """
    path = tokenizer_file(RANKS_FILE, tokenizer_dir)
    return encode_and_decode(read_texts(spark, data_dir, "documents", "doc_id"), path).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
