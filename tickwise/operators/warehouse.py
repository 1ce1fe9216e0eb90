"""Merge recomputed candles into the warehouse table and compare the two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.values import hour_label
from tickwise.schemas import CANDLE_COLUMNS, CANDLE_VALUES

KEY = ["product_id", "window_start"]
RELATIVE_TOLERANCE = 1e-9


def merge_candles(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Every new candle, plus every existing candle whose key has no new one.

    Both inputs carry ``window_hour`` and ``source``. Only the hours that hold
    new candles need to be rewritten, so callers pass the existing rows of
    those hours.
    """
    kept = existing.join(new.select(*KEY), KEY, "left_anti")
    return new.unionByName(kept)


def _close(a: Column, b: Column) -> Column:
    both_null = a.isNull() & b.isNull()
    near = F.abs(a - b) <= F.lit(RELATIVE_TOLERANCE) * F.greatest(F.abs(a), F.abs(b))
    return both_null | F.coalesce(near, F.lit(False))


def reconcile(archive_rows: DataFrame, new: DataFrame) -> DataFrame:
    """Compare archive candles (all copies) with recomputed ones over the hours
    both cover. Status per key: archive_only, ticks_only, equal (some archive
    copy agrees in every value within 1e-9 relative, nulls matching) or
    differ.

    Each input is read once: the two sides are joined on the candle key, and
    the hours that both cover are found afterwards with a window per hour.
    """
    value_cols = ["window_end"] + CANDLE_VALUES
    a = archive_rows.select(*CANDLE_COLUMNS).dropDuplicates().select(
        *KEY, *[F.col(c).alias(f"a_{c}") for c in value_cols], F.lit(True).alias("in_archive"))
    n = new.select(*KEY, *[F.col(c).alias(f"n_{c}") for c in value_cols],
                   F.lit(True).alias("in_ticks"))
    joined = a.join(n, KEY, "full_outer")
    agree = F.col("a_window_end") == F.col("n_window_end")
    for c in CANDLE_VALUES:
        agree = agree & _close(F.col(f"a_{c}"), F.col(f"n_{c}"))
    joined = joined.withColumn("agree", F.coalesce(agree, F.lit(False)))
    per_key = joined.groupBy(*KEY).agg(
        F.max(F.col("in_archive").isNotNull()).alias("has_archive"),
        F.max(F.col("in_ticks").isNotNull()).alias("has_ticks"),
        F.max("agree").alias("equal"),
        # The agreeing copy's close; else that of the copy with the lowest
        # open, the copy the de-duplicated archive keeps.
        F.max_by("a_price_close", F.struct("agree", -F.col("a_price_open"))).alias("close_archive"),
        F.max("n_price_close").alias("close_ticks"),
    )
    hour = Window.partitionBy(hour_label(F.col("window_start")))
    shared = per_key.withColumn(
        "_shared", F.max("has_archive").over(hour) & F.max("has_ticks").over(hour)
    ).where("_shared")
    status = (F.when(~F.col("has_ticks"), F.lit("archive_only"))
              .when(~F.col("has_archive"), F.lit("ticks_only"))
              .when(F.col("equal"), F.lit("equal"))
              .otherwise(F.lit("differ")))
    return shared.select(*KEY, status.alias("status"), "close_archive", "close_ticks")
