"""Product catalogue: unnest saved responses and derive the active USD set.

A product is active when its quote currency is exactly ``USD``, its status is
exactly ``online`` and it is not disabled (an absent or null flag means
enabled). Catalogue responses are small and few (one per fetch), so the
snapshot-ordering windows below run over that short list only; the tick-sized
inputs meet the catalogue through joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.joins import MAX_BROADCAST_ROWS, bounded_broadcast, interval_join
from tickwise.schemas import CATALOG_BODY_SCHEMA

QUOTE_CURRENCY = "USD"
ONLINE = "online"


def catalog_entries(snapshots: DataFrame) -> DataFrame:
    """One row per element of each body's products list, numbered from 0.

    Bodies may span many lines; ``from_json`` reads them whole. A body with no
    list gives no rows; repeated entries stay separate rows.
    """
    parsed = snapshots.select(
        "snapshot_id", "fetched_at",
        F.from_json("body", CATALOG_BODY_SCHEMA).getField("products").alias("products"))
    return parsed.select(
        "snapshot_id", "fetched_at", F.posexplode("products").alias("entry_pos", "p")
    ).select(
        "snapshot_id", "fetched_at", F.col("entry_pos").cast("int"),
        "p.product_id", "p.quote_currency_id", "p.base_currency_id", "p.status",
        "p.is_disabled",
    )


def is_active(quote: str = QUOTE_CURRENCY, field: Callable[[str], Column] = F.col) -> Column:
    """Whether a catalogue entry, whose fields ``field`` gives, is an active product."""
    return ((field("quote_currency_id") == F.lit(quote)) & (field("status") == F.lit(ONLINE))
            & ~F.coalesce(field("is_disabled"), F.lit(False)))


def active_product_ids(body: str, quote: str = QUOTE_CURRENCY) -> Column:
    """Active products of a response as an array, null if it has no products list."""
    products = F.from_json(body, CATALOG_BODY_SCHEMA).getField("products")
    active = F.filter(products, lambda entry: is_active(quote, entry.getField))
    return F.array_distinct(F.array_compact(F.transform(active, lambda entry: entry.getField("product_id"))))


def listed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose body holds a products list (possibly empty)."""
    has_list = F.from_json("body", CATALOG_BODY_SCHEMA).getField("products").isNotNull()
    return snapshots.where(has_list).select("snapshot_id", "fetched_at")


def active_pairs(snapshots: DataFrame, quote: str = QUOTE_CURRENCY) -> DataFrame:
    """Distinct (snapshot_id, product_id) of products active in each snapshot."""
    return (catalog_entries(snapshots).where(is_active(quote))
            .select("snapshot_id", "product_id").distinct())


def current_active_products(snapshots: DataFrame, quote: str = QUOTE_CURRENCY) -> DataFrame:
    """Active products of the snapshot with the greatest fetched_at."""
    latest = snapshots.agg(F.max_by("snapshot_id", "fetched_at").alias("snapshot_id"))
    pairs = active_pairs(snapshots, quote)
    return pairs.join(F.broadcast(latest), "snapshot_id", "left_semi").select("product_id").distinct()


def active_counts(snapshots: DataFrame, quote: str = QUOTE_CURRENCY) -> DataFrame:
    """Per snapshot: distinct active products and distinct listed products."""
    entries = catalog_entries(snapshots)
    per_snapshot = entries.groupBy("snapshot_id").agg(
        F.count_distinct(F.when(is_active(quote), F.col("product_id"))).alias("active"),
        F.count_distinct("product_id").alias("listed"),
    )
    return snapshots.select("snapshot_id", "fetched_at").join(
        per_snapshot, "snapshot_id", "left"
    ).select("snapshot_id", "fetched_at",
             F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
             F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"))


def validity_intervals(snapshots: DataFrame) -> DataFrame:
    """For each snapshot with a products list: [fetched_at, next such fetch).

    The last interval is open (null end).
    """
    listed = listed_snapshots(snapshots)
    order = Window.orderBy("fetched_at", "snapshot_id")
    return listed.select(
        "snapshot_id",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(order).alias("valid_to"),
        F.lag("snapshot_id").over(order).alias("previous_id"),
    )


def active_changes(snapshots: DataFrame, quote: str = QUOTE_CURRENCY) -> DataFrame:
    """Products entering ('activated') or leaving ('deactivated') the active
    set between consecutive snapshots that hold a products list."""
    steps = validity_intervals(snapshots).where(F.col("previous_id").isNotNull()).select(
        "snapshot_id", "previous_id")
    pairs = active_pairs(snapshots, quote)
    now = pairs.join(steps.select("snapshot_id"), "snapshot_id").withColumn("now", F.lit(True))
    # Each snapshot's active set, relabelled as the "before" set of the next one.
    before = pairs.select(F.col("snapshot_id").alias("previous_id"), "product_id").join(
        steps, "previous_id").select("snapshot_id", "product_id", F.lit(True).alias("before"))
    both = now.join(before, ["snapshot_id", "product_id"], "full_outer")
    return both.where(F.col("now").isNull() | F.col("before").isNull()).select(
        "snapshot_id", "product_id",
        F.when(F.col("now"), F.lit("activated")).otherwise(F.lit("deactivated")).alias("change"))


def with_catalog_in_force(rows: DataFrame, snapshots: DataFrame, time_col: str,
                          max_intervals: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``catalog_id``: the latest snapshot with a products list fetched at
    or before ``time_col``, null when there is none."""
    intervals = validity_intervals(snapshots).select(
        F.col("snapshot_id").alias("catalog_id"), "valid_from", "valid_to")
    return interval_join(rows, intervals, time_col, max_rows=max_intervals).drop(
        "valid_from", "valid_to")


def subscription_split(ticks: DataFrame, snapshots: DataFrame,
                       quote: str = QUOTE_CURRENCY) -> tuple[DataFrame, DataFrame]:
    """Split ticks into those whose product is active in the catalogue that
    ``catalog_id`` names (kept) and the rest (dropped, including ticks with no
    catalogue in force). ``with_catalog_in_force`` adds the column, best to
    whole messages before they are cut into ticks."""
    pairs = bounded_broadcast(active_pairs(snapshots, quote).select(
        F.col("snapshot_id").alias("catalog_id"), "product_id"))
    kept = ticks.join(pairs, ["catalog_id", "product_id"], "left_semi")
    dropped = ticks.join(pairs, ["catalog_id", "product_id"], "left_anti")
    return kept.drop("catalog_id"), dropped.drop("catalog_id")


def with_subscription(rows: DataFrame, snapshots: DataFrame,
                      quote: str = QUOTE_CURRENCY) -> DataFrame:
    """Add ``subscribed``: whether the row's product is active in the
    catalogue that ``catalog_id`` names (false when none is in force or the
    product is null)."""
    pairs = bounded_broadcast(active_pairs(snapshots, quote).select(
        F.col("snapshot_id").alias("catalog_id"), "product_id",
        F.lit(True).alias("_active")))
    joined = rows.join(pairs, ["catalog_id", "product_id"], "left")
    return joined.withColumn("subscribed", F.coalesce(F.col("_active"), F.lit(False))).drop(
        "_active", "catalog_id")
