"""Row filters: catalog scopes, trailing windows and history cut-offs.

All of them work on clean events and on summary rows alike, since both carry
``user_id, item_id, category_id, day, behavior``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.functions import date_lit
from basketcast.operators.catalog import catalog_categories, catalog_items


def scope_to_categories(rows: DataFrame, target_items: DataFrame) -> DataFrame:
    """Rows whose own category is a catalog category, whatever the item.

    A semi join never multiplies rows, however often a category is listed.
    """
    return rows.join(catalog_categories(target_items), "category_id", "left_semi").select(*rows.columns)


def scope_to_items(rows: DataFrame, target_items: DataFrame, fanout: bool = True) -> DataFrame:
    """Rows on catalog items within catalog categories.

    With ``fanout`` a row is repeated once per catalog row of its item, so an
    item listed m times counts m times (catalog fan-out); otherwise it appears
    once.
    """
    in_categories = scope_to_categories(rows, target_items)
    items = catalog_items(target_items)
    if not fanout:
        return in_categories.join(items.select("item_id"), "item_id", "left_semi").select(*rows.columns)
    joined = in_categories.join(items, "item_id", "inner")
    columns = rows.columns
    return (joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("listings"))))
            .select(*columns))


def weighted_scope_to_items(rows: DataFrame, target_items: DataFrame, fanout: bool = True) -> DataFrame:
    """Summary rows on catalog items with ``cnt`` multiplied by the item's listings.

    Aggregates over these rows equal aggregates over :func:`scope_to_items` with
    fan-out, without materialising the copies.
    """
    in_categories = scope_to_categories(rows, target_items)
    items = catalog_items(target_items)
    if not fanout:
        return in_categories.join(items.select("item_id"), "item_id", "left_semi").select(*rows.columns)
    return (in_categories.join(items, "item_id", "inner")
            .withColumn("cnt", F.col("cnt") * F.col("listings"))
            .drop("listings")
            .select(*rows.columns))


def before(rows: DataFrame, end: dt.date) -> DataFrame:
    """Rows of days before ``end``."""
    return rows.where(F.col("day") < date_lit(end))


def trailing_window(rows: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Rows of the ``days`` days before ``as_of`` (ages 1 to ``days``)."""
    start = as_of - dt.timedelta(days=days)
    return rows.where((F.col("day") >= date_lit(start)) & (F.col("day") < date_lit(as_of)))


def history_cutoff(rows: DataFrame, end: dt.date) -> DataFrame:
    """Rows of days before ``end``, for profiles that stop before the predicted day."""
    return before(rows, end)
