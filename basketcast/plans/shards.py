"""Whole-log tables from summaries of the log's shards.

Each shard is summarised on its own and the summaries are saved. All whole-log
tables are rolled up from them, so a shard that arrives again costs its own
summary and the merge, not another pass over the log. Counts add up, first and
last times widen, and candidates follow from the merged days, wherever a pair's
events were logged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast import schema
from basketcast.config import Settings
from basketcast.operators.featureset import FeatureSet
from basketcast.operators.scope import trailing_window
from basketcast.operators.summary import daily_summary
from basketcast.sources import read_table, write_table

KEYS = ["user_id", "item_id", "category_id", "day", "behavior"]
VALUES = ["cnt", "first_time", "last_time", "candidate_category"]


def write_shard_summaries(events: DataFrame, path: str) -> None:
    """Write the daily summary of each shard of clean events, partitioned by shard."""
    summary = events.groupBy("shard", *schema.SUMMARY_KEYS).agg(
        F.count("*").alias("cnt"), F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
    # Written as grouped: every task has a few files, and no row is shuffled a second time.
    summary.write.mode("overwrite").partitionBy("shard").parquet(path)


def _rolled_up(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys, "day", "behavior").agg(
        F.sum("cnt").alias("cnt"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))


def write_merged_tables(summaries: DataFrame, catalog: DataFrame, path: str, settings: Settings) -> DataFrame:
    """Merge shard summaries into five tables under ``path``; return them all, told apart by ``grain``.

    ``category``, ``user_category``, ``item`` and ``user_item`` count events on
    the catalog, ``recent`` those of the last days on all items. Rows of pairs
    carry the category in which the pair is a candidate.
    """
    spark = summaries.sparkSession
    write_table(daily_summary(summaries), f"{path}/summary")
    features = FeatureSet(read_table(spark, f"{path}/summary", schema.DAILY_SUMMARY), catalog, settings)

    def merged(grain: str, rows: DataFrame) -> DataFrame:
        write_table(rows, f"{path}/{grain}")
        return read_table(spark, f"{path}/{grain}", rows.schema)

    pairs = features.candidate_pairs().withColumnRenamed("category_id", "candidate_category")
    interests = features.candidate_categories().withColumn("candidate_category", F.col("category_id"))
    user_item = merged("user_item", features.item_rows.join(pairs, ["user_id", "item_id"], "left"))
    user_category = merged("user_category", _rolled_up(features.category_rows, ["user_id", "category_id"])
                           .join(interests, ["user_id", "category_id"], "left"))
    recent = trailing_window(features.rows, settings.as_of, settings.candidate_days)
    tables = {
        "user_item": user_item,
        "item": merged("item", _rolled_up(user_item, ["item_id"])),
        "user_category": user_category,
        "category": merged("category", _rolled_up(user_category, ["category_id"])),
        "recent": merged("recent", _rolled_up(recent, ["user_id", "item_id"])),
    }
    types = {f.name: f.dataType for f in schema.DAILY_SUMMARY.fields} | {"candidate_category": "long"}
    return reduce(DataFrame.unionByName, [
        table.select(F.lit(grain).alias("grain"), *[
            (F.col(c) if c in table.columns else F.lit(None)).cast(types[c]).alias(c) for c in [*KEYS, *VALUES]])
        for grain, table in tables.items()])
