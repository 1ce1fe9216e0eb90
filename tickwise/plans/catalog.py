"""Jobs over saved catalogue responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import catalog
from tickwise.plans.topic import typed_ticks
from tickwise.sources.tables import read_catalog_snapshots


def catalog_products(spark: SparkSession, root: str) -> DataFrame:
    """Every saved catalogue response unnested to one row per listed product entry."""
    return catalog.catalog_entries(read_catalog_snapshots(spark, root))


def active_products(spark: SparkSession, root: str) -> DataFrame:
    """The active USD products of the latest catalogue: the subscription set."""
    return catalog.current_active_products(read_catalog_snapshots(spark, root))


def active_product_count(spark: SparkSession, root: str) -> DataFrame:
    """Per saved catalogue snapshot: distinct active USD products and distinct listed products."""
    return catalog.active_counts(read_catalog_snapshots(spark, root))


def active_product_changes(spark: SparkSession, root: str) -> DataFrame:
    """Products entering or leaving the active set between consecutive catalogue snapshots."""
    return catalog.active_changes(read_catalog_snapshots(spark, root))


def silent_products(spark: SparkSession, root: str) -> DataFrame:
    """Active products with no tick on the topic ('silent') and ticking
    products outside the active set ('unlisted')."""
    active = active_products(spark, root).withColumn("active", F.lit(True))
    ticking = typed_ticks(spark, root).groupBy("product_id").agg(F.count(F.lit(1)).alias("ticks"))
    both = active.join(ticking, "product_id", "full_outer")
    return both.where(F.col("active").isNull() | F.col("ticks").isNull()).select(
        "product_id",
        F.when(F.col("active"), F.lit("silent")).otherwise(F.lit("unlisted")).alias("state"),
        F.coalesce("ticks", F.lit(0)).cast("bigint").alias("ticks"),
    )
