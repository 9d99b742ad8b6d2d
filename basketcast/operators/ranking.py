"""Average ranks within a group, without gathering a group in one task.

A plain ``Window.partitionBy(user)`` sends every pair of a user to one task;
one crawler-like user can hold a large share of all pairs. Instead:

1. count pairs per (group, score) -- map-side combined;
2. cut the scores of a group into ranges of ``width``, which splits a hot group
   across tasks, and take running sums within each range;
3. carry the totals across the ranges of a group;
4. rank = pairs with a higher score + (pairs with an equal score + 1) / 2,
   joined back on (group, score).

Ties get the mean of the positions they span, and a group with m members has
ranks summing to m(m+1)/2.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def average_rank(df: DataFrame, group: str | Sequence[str], score: str, rank_name: str,
                 width: int = 1, rows: DataFrame | None = None) -> DataFrame:
    """``df`` with ``rank_name``: 1 for the largest ``score`` within ``group``.

    ``rows`` are the rows of ``df`` to return, if not all of them.

    ``group`` is one or more columns. Rows with a NULL score get a NULL rank.
    ``width`` is the length of a score range; any gives the same ranks. Ranges
    depend on the scores alone, so a stage that runs again gives the same ones.
    """
    groups = [group] if isinstance(group, str) else list(group)
    distinct = (df.where(F.col(score).isNotNull()).groupBy(*groups, score).agg(F.count(F.lit(1)).alias("_n_eq"))
                .withColumn("_range", F.floor(F.col(score) / F.lit(width))))
    in_range = Window.partitionBy(*groups, "_range").orderBy(F.col(score).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    across = Window.partitionBy(*groups).orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carries = (distinct.groupBy(*groups, "_range").agg(F.sum("_n_eq").alias("_n"))
               .select(*groups, "_range", F.coalesce(F.sum("_n").over(across), F.lit(0)).alias("_carry")))
    ranks = (distinct.withColumn("_before", F.coalesce(F.sum("_n_eq").over(in_range), F.lit(0)))
             .join(carries, [*groups, "_range"])
             .select(*groups, score, (F.col("_carry") + F.col("_before") + (F.col("_n_eq") + F.lit(1)) / F.lit(2.0))
                     .cast("double").alias(rank_name)))
    return (df if rows is None else rows).join(ranks, [*groups, score], "left")
