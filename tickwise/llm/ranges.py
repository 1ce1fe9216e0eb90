"""Range minimum over an array, from a sparse table of doubling widths.

The table answers how far the values stay at or above a bound, to either side
of any position, for many positions at once.
"""

from __future__ import annotations

import numpy as np


class RangeMinimum:
    """Minima of all stretches of 1, 2, 4, ... values.

    ``longest`` may bound the stretches that are asked for, which saves tables.
    """

    def __init__(self, values: np.ndarray, longest: int | None = None):
        longest = len(values) if longest is None else min(longest, len(values))
        self.levels = [values]
        width = 1
        while 2 * width <= longest:
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def end_of(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The greatest ``end`` for which all values from ``start`` up to it, without it, are at least ``bound``."""
        end = start.copy()
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            inside = end < len(level)
            holds = inside & (level[np.where(inside, end, 0)] >= bound)
            end += holds.astype(end.dtype) << k
        return end

    def start_of(self, end: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The least ``start`` for which all values from it up to ``end``, without it, are at least ``bound``."""
        start = end.copy()
        for k in reversed(range(len(self.levels))):
            before = start - (1 << k)
            inside = before >= 0
            holds = inside & (self.levels[k][np.where(inside, before, 0)] >= bound)
            start -= holds.astype(start.dtype) << k
        return start

    def minimum(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Least value of each stretch from ``start`` up to ``end``, without it; none may be empty."""
        found = np.empty(len(start), self.levels[0].dtype)
        level = np.frexp((end - start).astype(float))[1] - 1
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.levels[k][start[at]], self.levels[k][end[at] - (1 << int(k))])
        return found
