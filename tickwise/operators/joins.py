"""Join helpers: broadcasts behind a size check, and an interval (as-of) join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a join may broadcast to every executor.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    The count is a separate small job on the (small) side being checked; above
    the bound the frame is returned as is and Spark plans a shuffle join, with
    adaptive execution splitting skewed partitions.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def interval_join(left: DataFrame, intervals: DataFrame, time_col: str,
                  start_col: str = "valid_from", end_col: str = "valid_to",
                  max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left-join each row to the interval with ``start <= time < end``.

    A null end means the interval is open; intervals must not overlap, so each
    row meets at most one. Intervals are listed under every UTC day they cover,
    up to the day on which the last one starts, and rows look under their own
    day or, if they are later, under that last one. So the join has a key, and
    is a hash join when the list is small enough to be broadcast.
    """
    t, start, end = F.col(time_col), F.col(start_col), F.col(end_col)
    last = intervals.agg(F.max(F.to_date(start))).first()[0]
    last_day = F.lit(last).cast("date")
    # least() passes over nulls, so an open interval reaches the last day.
    days = F.sequence(F.to_date(start), F.least(F.to_date(end), last_day))
    listed = bounded_broadcast(intervals.withColumn("_day", F.explode(days)), max_rows)
    keyed = left.withColumn("_day", F.when(t.isNotNull(), F.least(F.to_date(t), last_day)))
    inside = (keyed["_day"] == listed["_day"]) & (t >= start) & (end.isNull() | (t < end))
    return keyed.join(listed, inside, "left").drop("_day")
