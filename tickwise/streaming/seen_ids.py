"""Remove re-landed copies from a stream, however late they land.

Landing ids are nearly dense, so the ids seen so far are kept as spans of
neighbouring ids. That takes a few bytes where a set of ids would grow with
the stream. Ids are dealt to lanes by their remainder, so that the newest ones,
which follow each other, are worked on by many tasks. Within a lane each range
of ids has its own state, and a batch reads only the ranges that it touches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BinaryType, DataType, StringType, TimestampType

#: Tasks that share the newest ids at most.
LANES = 32
#: Ids of a lane that one state covers; it takes 1 MB at worst, if every other id is missing.
RANGE_BITS = 17


def add_ids(spans: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ids are new, and the spans with them.

    ``spans`` has rows (first, end) in order, the end not included. Of ids
    that occur more than once, the first occurrence is new.
    """
    new = np.zeros(len(ids), bool)
    different, at = np.unique(ids, return_index=True)
    before = np.searchsorted(spans[:, 0], different, side="right") - 1
    known = (before >= 0) & (different < spans[before, 1]) if len(spans) else np.zeros(len(different), bool)
    new[at[~known]] = True
    added = different[~known]
    both = np.concatenate([spans, np.stack([added, added + 1], 1)])
    both = both[np.argsort(both[:, 0], kind="stable")]
    starts = np.ones(len(both), bool)
    starts[1:] = both[1:, 0] > both[:-1, 1]
    first = np.flatnonzero(starts)
    last = np.append(first[1:], len(both))[: len(first)] - 1
    return new, np.stack([both[first, 0], both[last, 1]], 1)


def _carried(column: str, kind: DataType) -> Column:
    """A column in a form that pandas hands through unchanged, nulls and all bytes included."""
    if isinstance(kind, StringType | BinaryType):
        return F.col(column).cast("binary")
    return (F.unix_micros(column) if isinstance(kind, TimestampType) else F.col(column)).cast("string")


def _restored(column: str, kind: DataType) -> Column:
    if isinstance(kind, TimestampType):
        return F.timestamp_micros(F.col(column).cast("bigint")).alias(column)
    return F.col(column).cast(kind).alias(column)


def first_copies(rows: DataFrame, id_column: str) -> DataFrame:
    """The first row of each id of a stream of flat rows; later ones are copies and go.

    Rows without an id are never copies of each other and would all stay, so
    they fail the stream instead.
    """
    fields = rows.schema.fields
    number = F.coalesce(F.col(id_column).cast("bigint"), F.raise_error(F.lit(f"{id_column} is null")).cast("bigint"))
    keyed = rows.select(number.alias("_id"), *[_carried(f.name, f.dataType).alias(f.name) for f in fields])
    lane = F.pmod("_id", F.lit(LANES))
    within = F.expr(f"(_id - pmod(_id, {LANES})) div {LANES}")
    keyed = keyed.select("*", lane.alias("_lane"), within.alias("_within"))
    keyed = keyed.withColumn("_range", F.call_function("shiftright", F.col("_within"), F.lit(RANGE_BITS)))
    names = [f.name for f in fields]

    def keep_new(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        stored = state.get[0] if state.exists else b""
        spans = np.frombuffer(stored, np.int64).reshape(-1, 2)
        for frame in frames:
            new, spans = add_ids(spans, frame["_within"].to_numpy())
            if new.any():
                yield frame.loc[new, names]
        state.update((spans.tobytes(),))

    carried = keyed.select(*names).schema
    kept = keyed.groupBy("_lane", "_range").applyInPandasWithState(
        keep_new, carried, "spans binary", "append", GroupStateTimeout.NoTimeout
    )
    return kept.select(*[_restored(f.name, f.dataType) for f in fields])
