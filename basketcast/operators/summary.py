"""The shared daily summary and the daily count tables derived from it.

``(user_id, item_id, category_id, day, behavior) -> cnt, first_time, last_time``
is the one table every feature reads. Clean events map onto the same shape with
``cnt = 1`` (:func:`as_summary_rows`), so each operator accepts raw events or a
saved summary. All rollups are sums, minima and maxima: Spark combines them map
side before the shuffle, so a hot user or item never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.schema import SUMMARY_KEYS


def as_summary_rows(events: DataFrame) -> DataFrame:
    """Clean events as summary rows of count 1."""
    return events.select(
        *SUMMARY_KEYS,
        F.lit(1).cast("long").alias("cnt"),
        F.col("event_time").alias("first_time"),
        F.col("event_time").alias("last_time"),
    )


def daily_summary(rows: DataFrame) -> DataFrame:
    """Merge clean events or partial summaries into one row per summary key."""
    if "cnt" not in rows.columns:
        rows = as_summary_rows(rows)
    return (rows.groupBy(*SUMMARY_KEYS)
            .agg(F.sum("cnt").cast("long").alias("cnt"),
                 F.min("first_time").alias("first_time"),
                 F.max("last_time").alias("last_time")))


def daily_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts per ``keys + [day, behavior]`` from events or summary rows."""
    if "cnt" not in rows.columns:
        rows = as_summary_rows(rows)
    return (rows.groupBy(*keys, "day", "behavior")
            .agg(F.sum("cnt").cast("long").alias("cnt")))


def time_extrema(rows: DataFrame, keys: Sequence[str], first: bool = True, last: bool = True) -> DataFrame:
    """First and/or last hour per ``keys + [behavior]``."""
    if "cnt" not in rows.columns:
        rows = as_summary_rows(rows)
    aggs = []
    if first:
        aggs.append(F.min("first_time").alias("first_time"))
    if last:
        aggs.append(F.max("last_time").alias("last_time"))
    return rows.groupBy(*keys, "behavior").agg(*aggs)


def behavior_pivot(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ``keys`` with a count column per behaviour (0 when absent).

    Conditional sums in one aggregate (a single shuffle) always give all four
    columns, even for a behaviour that never occurs.
    """
    from basketcast.config import BEHAVIORS

    return counts.groupBy(*keys).agg(*[
        F.coalesce(F.sum(F.when(F.col("behavior") == code, F.col("cnt"))), F.lit(0)).cast("long").alias(name)
        for code, name in BEHAVIORS.items()
    ])


def merge_partial_counts(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge per-shard partial counts: summed ``cnt`` and the number of shards holding the key."""
    return (partials.groupBy(*keys)
            .agg(F.sum("cnt").cast("long").alias("cnt"),
                 F.countDistinct("shard").cast("int").alias("shards")))


def restrict_to(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key is in ``keys_df`` (a semi join, never multiplying rows)."""
    return rows.join(keys_df.select(*keys), list(keys), "left_semi")
