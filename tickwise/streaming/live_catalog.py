"""Subscription filter of a running ingest: ticks meet the catalogue in force when they landed.

Catalogue snapshots arrive as a stream beside the messages. The times in which
each product was active are kept as state, so a snapshot takes effect in the
batch that brings it, without a restart, and a message that comes late is still
judged by the catalogue of its own time.

Ticks are dealt to lanes, and each lane keeps all products' times: some hundred
kilobytes, which grow only with changes of the active set. So a product with
most of the ticks still fills all lanes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickwise.operators.catalog import QUOTE_CURRENCY, active_product_ids

LANES = 32
#: End of a time that has none yet, in microseconds.
OPEN = 2**63 - 1

Times = list[tuple[int, int]]


def with_range(times: Times, start: int, end: int, active: bool) -> Times:
    """Active times (start, end without it) after the product's state from ``start`` to ``end`` is known."""
    parts = [(a, min(b, start)) for a, b in times if a < start] + [(max(a, end), b) for a, b in times if b > end]
    merged: Times = []
    for a, b in sorted(parts + [(start, end)] * active):
        if merged and merged[-1][1] == a:
            merged[-1] = (merged[-1][0], b)
        else:
            merged.append((a, b))
    return merged


class ActiveTimes:
    """When each product was active, by all snapshots seen so far, in whatever order they came."""

    SCHEMA = "fetched array<bigint>, snapshots array<bigint>, products array<string>, starts array<bigint>, ends array<bigint>"

    def __init__(self, state: tuple | None = None):
        fetched, snapshots, products, starts, ends = state or ([], [], [], [], [])
        self.seen = set(zip(fetched, snapshots, strict=True))
        self.times: dict[str, Times] = {}
        for product, start, end in zip(products, starts, ends, strict=True):
            self.times.setdefault(product, []).append((start, end))

    def add(self, fetched: int, snapshot: int, active: Iterable[str]) -> None:
        """Take up a snapshot: it holds from its fetch to the next one's."""
        following = min((at for at, other in self.seen if (at, other) > (fetched, snapshot)), default=OPEN)
        self.seen.add((fetched, snapshot))
        if following > fetched:
            active = set(active)
            for product in active | self.times.keys():
                self.times[product] = with_range(self.times.get(product, []), fetched, following, product in active)

    def rows(self) -> list[tuple[str, int, int]]:
        return [(product, start, end) for product, times in self.times.items() for start, end in times]

    def state(self) -> tuple:
        seen, rows = sorted(self.seen), self.rows()
        return ([x for x, _ in seen], [x for _, x in seen], *([row[i] for row in rows] for i in range(3)))


def subscribed_ticks(ticks: DataFrame, snapshots: DataFrame, quote: str = QUOTE_CURRENCY) -> DataFrame:
    """The ticks of a stream whose product was active when their message landed.

    ``ticks`` has ``msg_id`` and ``received_at`` besides the tick's own
    columns, none of them null. ``snapshots`` is a stream of catalogue
    responses, each landing before the first message received after its
    fetch. Ticks come first in the union: Spark lists the new files of its
    sources in that order, so a snapshot that landed before a message is never
    missed. A batch's ticks of one lane are held in memory.
    """
    names = [name for name in ticks.columns if name != "received_at"]
    lane = F.pmod(F.xxhash64("msg_id"), F.lit(LANES)).cast("int").alias("_lane")
    rows = ticks.select(lane, F.unix_micros("received_at").alias("_at"), F.lit(0).cast("bigint").alias("_snapshot"),
                        F.lit(None).cast("array<string>").alias("_active"), *names)
    empty = [F.lit("" if f.dataType.typeName() == "string" else 0).cast(f.dataType).alias(f.name)
             for f in ticks.select(*names).schema]
    listed = snapshots.select("snapshot_id", "fetched_at", active_product_ids("body", quote).alias("_active")).where("_active is not null")
    listed = listed.select(F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))).alias("_lane"), F.unix_micros("fetched_at").alias("_at"),
                           F.col("snapshot_id").alias("_snapshot"), "_active", *empty)

    def keep_active(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = ActiveTimes(state.get if state.exists else None)
        waiting, changed = [], False
        for frame in frames:
            is_snapshot = frame["_active"].notna()
            for row in frame[is_snapshot].itertuples(index=False, name=None):
                at, snapshot, active = (row[frame.columns.get_loc(c)] for c in ("_at", "_snapshot", "_active"))
                known.add(int(at), int(snapshot), active)
                changed = True
            waiting.append(frame[~is_snapshot])
        if changed:
            state.update(known.state())
        times = pd.DataFrame(known.rows(), columns=["product_id", "_start", "_end"])
        for frame in waiting:
            found = frame.merge(times, on="product_id")
            found = found.loc[(found["_at"] >= found["_start"]) & (found["_at"] < found["_end"]), names]
            if len(found):
                yield found

    return rows.unionByName(listed).groupBy("_lane").applyInPandasWithState(
        keep_active, ticks.select(*names).schema, ActiveTimes.SCHEMA, "append", GroupStateTimeout.NoTimeout)
