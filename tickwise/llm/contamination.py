"""Find passages of test sets in a corpus.

The words of every test item form windows of ten; all windows of a block of
items go into one Aho-Corasick automaton. Each text is brought to the same
normal form and scanned once, and the words hit are mapped back to byte
positions in the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import read_texts, with_text_columns

WINDOW_WORDS = 10
#: Item text that one automaton covers. A larger test set takes more passes.
BLOCK_BYTES = 32 << 20
#: Digits, lower-case letters and bytes of other scripts stay; A-Z become lower case; the rest are spaces.
NORMAL_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

COLUMNS = "n_words bigint, n_hit bigint, item_ids array<string>, spans array<struct<start:bigint,end:bigint>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(NORMAL_BYTES).split()


def item_windows(items: list[tuple[str, bytes]], size: int) -> dict[str, list[str]]:
    """Normalised windows and the ids of the items that hold them."""
    windows: dict[str, set[str]] = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for at in range(max(1, len(words) - size + 1) if words else 0):
            windows[f" {b' '.join(words[at : at + size]).decode('latin-1')} "].add(item_id)
    return {window: sorted(ids) for window, ids in windows.items()}


def automaton_of(windows: dict[str, list[str]]) -> ahocorasick.Automaton:
    """One automaton over all windows; each keeps its length, its words and its items."""
    automaton = ahocorasick.Automaton()
    for window, ids in windows.items():
        automaton.add_word(window, (len(window), window.count(" ") - 1, ids))
    automaton.make_automaton()
    return automaton


class HitWords:
    """What the automatons have found in one text so far."""

    def __init__(self, text: bytes) -> None:
        self.flat = text.translate(NORMAL_BYTES)
        words = self.flat.split()
        self.n_words = len(words)
        self.normal = f" {b' '.join(words).decode('latin-1')} "
        self.ranges: list[tuple[int, int]] = []
        self.items: set[str] = set()

    def scan(self, automaton: ahocorasick.Automaton) -> None:
        if found := list(automaton.iter(self.normal)) if len(automaton) else []:
            spaces = np.flatnonzero(np.frombuffer(self.normal.encode("latin-1"), dtype=np.uint8) == 32)
            for end, (length, count, ids) in found:
                first = int(np.searchsorted(spaces, end - length + 1))
                self.ranges.append((first, first + count))
                self.items.update(ids)

    def result(self) -> tuple[int, int, list[str], list[dict[str, int]]]:
        """Words, words hit, items found, and the original byte spans of runs of hit words."""
        if not self.ranges:
            return self.n_words, 0, [], []
        change = np.zeros(self.n_words + 1, dtype=np.int64)
        starts, ends = np.array(self.ranges).T
        np.add.at(change, starts, 1)
        np.add.at(change, ends, -1)
        runs = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)).reshape(-1, 2)
        edges = np.diff(np.frombuffer(self.flat, dtype=np.uint8) != 32, prepend=False, append=False)
        bounds = np.flatnonzero(edges).reshape(-1, 2)
        spans = [{"start": int(bounds[a, 0]), "end": int(bounds[b - 1, 1])} for a, b in runs]
        return self.n_words, int((runs[:, 1] - runs[:, 0]).sum()), sorted(self.items), spans


#: The automaton that this Python process used last, with the windows it was made of.
_latest: list[tuple[dict[str, list[str]], ahocorasick.Automaton]] = []


def _automaton(shared: Broadcast) -> ahocorasick.Automaton:
    windows = shared.value
    if not _latest or _latest[0][0] is not windows:
        _latest[:] = [(windows, automaton_of(windows))]
    return _latest[0][1]


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    """Item ids and texts, a bounded block at a time."""
    block: list[tuple[str, bytes]] = []
    size = 0
    for item_id, text in items.toLocalIterator():
        block.append((item_id, text.encode()))
        size += len(block[-1][1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_contamination(
    df: DataFrame,
    benchmark: DataFrame,
    column: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Add what each text shares with the test items.

    ``n_words`` counts its words, ``n_hit`` those inside an occurrence of an
    item's window, ``item_ids`` lists the items found, as sorted strings, and
    ``spans`` the byte ranges of the hit passages in the original text. An item
    with fewer words than a window is one window. Null texts have no words;
    items without an id or words are never found. An empty test set hits
    nothing. Clashing columns are replaced.
    """
    items = benchmark.where(F.col(item_key).isNotNull() & F.col(item_text).isNotNull()).select(
        F.col(item_key).cast("string"), F.col(item_text).cast("string")
    )
    context = df.sparkSession.sparkContext
    blocks = [context.broadcast(item_windows(block, window_words)) for block in _blocks(items)]

    def compute(texts: list[bytes]) -> list[list]:
        found = list(map(HitWords, texts))
        for block in blocks:
            automaton = _automaton(block)
            for text in found:
                text.scan(automaton)
        return list(zip(*(text.result() for text in found), strict=True))

    return with_text_columns(df, column, COLUMNS, compute)


def contamination_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for every document how much of it occurs in the benchmark."""
    found = find_contamination(
        read_texts(spark, data_dir, "documents", "doc_id"), read_texts(spark, data_dir, "benchmark", "item_id")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
