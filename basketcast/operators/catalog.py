"""The target catalog: listings, categories and items.

Helpers accept the raw catalog (``item_id, item_geohash, item_category``) or
its written listings table (``item_id, category_id, listings``).

The catalog grows with the number of target items only, so it is usually
small; joins against it are left to Catalyst and adaptive execution, which
broadcast it when its measured size is below the broadcast threshold and
shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def catalog_listings(target_items: DataFrame) -> DataFrame:
    """One row per (item_id, category_id) with the number of catalog rows listing it."""
    if "listings" in target_items.columns:
        return target_items.select("item_id", "category_id", "listings")
    return (target_items
            .groupBy(F.col("item_id"), F.col("item_category").alias("category_id"))
            .agg(F.count(F.lit(1)).cast("long").alias("listings")))


def catalog_categories(target_items: DataFrame) -> DataFrame:
    """Distinct catalog categories."""
    if "listings" in target_items.columns:
        return target_items.select("category_id").distinct()
    return target_items.select(F.col("item_category").alias("category_id")).distinct()


def catalog_items(target_items: DataFrame) -> DataFrame:
    """Distinct catalog items with ``listings``, the number of catalog rows of the item."""
    if "listings" in target_items.columns:
        return target_items.groupBy("item_id").agg(F.sum("listings").cast("long").alias("listings"))
    return target_items.groupBy("item_id").agg(F.count(F.lit(1)).cast("long").alias("listings"))
