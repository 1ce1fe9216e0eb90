"""Runs of repeated words: stretches of a text that go round with some period.

A text such as "buy now buy now buy now buy now" holds one run of period 2.
All words of a batch of texts get one suffix array, ordered by text first.
Suffixes that share their first d words form an interval of it. Where a suffix
and the one d words later are both in an interval of depth d, but in different
parts of it, the text holds a square (a passage of d words, twice in a row)
that can't move on to the right. Only suffixes outside an interval's largest
part are tested, so each is tested a few times at most. Such a square ends its
run; moved to the left as far as it goes, it also gives the run's start.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from tickwise.llm.common import with_text_columns
from tickwise.llm.ranges import RangeMinimum

#: A run has its period this many times, and at least this many words.
MIN_EXPONENT = 4
MIN_WORDS = 6


class _Passages:
    """Classes of equal passages of 1, 2, 4, ... words that start at each word.

    Passages of different texts are never equal. Refinement ends when all are
    different, so equal stretches are shorter than twice the last width.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray):
        size = len(words)
        self.order = np.lexsort((words, text))
        new = np.ones(size, bool)
        new[1:] = (np.diff(words[self.order]) != 0) | (np.diff(text[self.order]) != 0)
        rank = np.empty(size, np.int32 if size < 1 << 31 else np.int64)
        rank[self.order] = np.maximum.accumulate(np.where(new, np.arange(size), 0))
        self.levels = [rank]
        open_places = np.flatnonzero(~(new & np.append(new[1:], True)))
        width = 1
        while len(open_places):
            # Suffixes that are still equal are ordered by what follows, which is ranked already.
            at = self.order[open_places]
            after = np.minimum(at + width, size - 1)
            beyond = (at + width >= size) | (text[after] != text[at])
            following = np.where(beyond, -1, rank[after])
            by = np.lexsort((following, rank[at]))
            at, following, groups = at[by], following[by], rank[at][by]
            self.order[open_places] = at
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(groups) != 0) | (np.diff(following) != 0)
            rank = rank.copy()
            rank[at] = np.maximum.accumulate(np.where(new, open_places, 0))
            self.levels.append(rank)
            open_places = open_places[~(new & np.append(new[1:], True))]
            width *= 2
        self.place = rank

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from ``a`` and ``b`` on."""
        a, b = a.copy(), b.copy()
        start = a.copy()
        for k in reversed(range(len(self.levels))):
            rank, last = self.levels[k], len(self.place) - 1
            same = (np.maximum(a, b) <= last) & (rank[np.minimum(a, last)] == rank[np.minimum(b, last)])
            step = same.astype(a.dtype) << k
            a += step
            b += step
        return a - start

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words just before ``a`` and ``b``."""
        a, b = a.copy(), b.copy()
        end = a.copy()
        for k in reversed(range(len(self.levels))):
            rank, width = self.levels[k], 1 << k
            same = (np.minimum(a, b) >= width) & (rank[np.maximum(a - width, 0)] == rank[np.maximum(b - width, 0)])
            step = same.astype(a.dtype) << k
            a -= step
            b -= step
        return end - a


def _last_squares(passages: _Passages) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of every square that can't move on to the right."""
    order, place = passages.order, passages.place
    size = len(order)
    # Equal words at the start of each suffix and the one before it; 0 closes the last interval.
    common = np.zeros(size + 1, np.int64)
    paired = 1 + np.flatnonzero(passages.levels[0][order[1:]] == passages.levels[0][order[:-1]])
    common[paired] = passages.common_after(order[paired - 1], order[paired])
    table = RangeMinimum(common, int(np.diff(np.flatnonzero(common == 0)).max()))
    depth = common[paired]
    # Bounds of the interval around each border between two parts, and of the parts beside the border.
    left, right = table.start_of(paired, depth) - 1, table.end_of(paired, depth)
    part_end = table.end_of(paired + 1, depth + 1)
    part_start = table.start_of(paired, depth + 1) - 1
    first = part_start == left
    start = np.concatenate([paired, left[first]])
    end = np.concatenate([part_end, paired[first]])
    depth, left, right = (np.concatenate([x, x[first]]) for x in (depth, left, right))
    # An interval is named by one of its bounds, which no other one is then named by.
    name = np.where(common[left] >= common[right], left, right - 1)
    largest = np.zeros(size, np.int64)
    weight = (end - start) * (len(start) + 1) + np.arange(len(start))
    np.maximum.at(largest, name, weight)
    small = weight != largest[name]
    start, end, depth, left, right = (x[small] for x in (start, end, depth, left, right))
    counts = end - start
    part = np.repeat(np.arange(len(start)), counts)
    within = np.arange(len(part)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffix, period = order[start[part] + within], depth[part]
    starts, periods = [], []
    for other, first_of in ((suffix + period, suffix), (suffix - period, suffix - period)):
        inside = (other >= 0) & (other < size)
        at = place[np.where(inside, other, 0)]
        found = inside & (at >= left[part]) & (at < right[part]) & ((at < start[part]) | (at >= end[part]))
        starts.append(first_of[found])
        periods.append(period[found])
    return np.concatenate(starts), np.concatenate(periods)


def find_runs(
    texts: list[list[int]] | list[np.ndarray], min_exponent: int = MIN_EXPONENT, min_words: int = MIN_WORDS
) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of every run of each text, given as word numbers, by start and period.

    A run is as long as its period holds. Its period is the smallest one, and
    it is there ``min_exponent`` times, which must be 2 or more.
    """
    lengths = np.array([len(x) for x in texts], np.int64)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not lengths.sum():
        return found
    text = np.repeat(np.arange(len(texts)), lengths)
    passages = _Passages(np.concatenate([np.asarray(x, np.int64) for x in texts]), text)
    start, period = _last_squares(passages)
    end = start + 2 * period
    start = start - passages.common_before(start, start + period)
    # The same stretch also goes round with multiples of its period; the smallest comes first.
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    keep = np.ones(len(start), bool)
    keep[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    keep &= end - start >= np.maximum(min_words, min_exponent * period)
    start, end, period = start[keep], end[keep], period[keep]
    by = np.lexsort((period, start))
    offset = np.cumsum(lengths) - lengths
    for a, b, p in zip(start[by].tolist(), end[by].tolist(), period[by].tolist(), strict=True):
        found[text[a]].append((a - int(offset[text[a]]), b - a, p))
    return found


@dataclass
class TextRuns:
    """The words of a text and its runs."""

    words: list[bytes]
    runs: list[tuple[int, int, int]]

    def strongest(self) -> tuple[int, int, int] | None:
        """The run that repeats its period most often; of equal ones the first."""
        return min(self.runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)

    def collapsed(self) -> bytes:
        """The text with one round of each run left, its words joined by one space."""
        if not self.runs:
            return b" ".join(self.words)
        kept = np.ones(len(self.words), bool)
        for start, length, period in self.runs:
            kept[start + period : start + length] = False
        return b" ".join([word for word, keep in zip(self.words, kept.tolist(), strict=True) if keep])


def text_runs(texts: list[bytes]) -> list[TextRuns]:
    """Words (split at ASCII white space) and runs of each text."""
    numbers: dict[bytes, int] = {}
    words = [text.split() for text in texts]
    coded = [[numbers.setdefault(word, len(numbers)) for word in x] for x in words]
    return [TextRuns(x, runs) for x, runs in zip(words, find_runs(coded), strict=True)]


def collapse_runs(df: DataFrame, column: str = "text") -> DataFrame:
    """Cut the repeats of every run from the texts and describe the runs.

    ``collapsed`` is the text with one round of each run left, ``runs`` lists
    all runs by start and period, and ``strongest`` is the one that repeats
    most often, null where there is none. Starts, lengths and periods count
    words. Null and empty texts have no runs and collapse to an empty text.
    Each row is treated alone, repeated rows too. All other columns stay;
    ones named like a new column are replaced.
    """
    run = "struct<start: bigint, length: bigint, period: bigint>"

    def as_row(found: tuple[int, int, int]) -> dict:
        return dict(zip(("start", "length", "period"), found, strict=True))

    def compute(texts: list[bytes]) -> list[list]:
        found = text_runs(texts)
        strongest = [x.strongest() for x in found]
        return [
            [x.collapsed() for x in found],
            [[as_row(run) for run in x.runs] for x in found],
            [as_row(x) if x else None for x in strongest],
        ]

    return with_text_columns(df, column, f"collapsed string, runs array<{run}>, strongest {run}", compute)


def run_digests(df: DataFrame, column: str = "text") -> DataFrame:
    """Add to each text its number of runs, the strongest run and checksums of all runs and the collapsed text.

    ``runs_sha256`` covers a line ``start,length,period`` for each run. The
    four columns of the strongest run are null where there is none. Nulls,
    empty texts and clashing columns are treated as in ``collapse_runs``.
    """
    schema = (
        "n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, "
        "runs_sha256 string, collapsed_sha256 string"
    )

    def compute(texts: list[bytes]) -> list[list]:
        rows = []
        for found in text_runs(texts):
            start, length, period = found.strongest() or (None, None, None)
            lines = "".join(f"{a},{n},{p}\n" for a, n, p in found.runs).encode()
            digests = [hashlib.sha256(x).hexdigest() for x in (lines, found.collapsed())]
            rows.append((len(found.runs), start, length, period, 1000 * length // period if period else None, *digests))
        return [list(x) for x in zip(*rows, strict=True)]

    return with_text_columns(df, column, schema, compute)
