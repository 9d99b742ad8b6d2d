"""Explicit schemas of the inputs and of the shared intermediate tables."""

from pyspark.sql.types import (ArrayType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

# The raw behaviour log, one row per logged action; ``shard`` names the source file.
BEHAVIOR_LOG = StructType([
    StructField("user_id", LongType()),
    StructField("item_id", LongType()),
    StructField("behavior_type", IntegerType()),
    StructField("user_geohash", StringType()),
    StructField("item_category", LongType()),
    StructField("time_text", StringType()),
    StructField("shard", IntegerType()),
])

# The headerless tab-separated log shards have the first six columns, in this order.
BEHAVIOR_TSV = StructType(BEHAVIOR_LOG.fields[:6])

TARGET_ITEMS = StructType([
    StructField("item_id", LongType()),
    StructField("item_geohash", StringType()),
    StructField("item_category", LongType()),
])

ENSEMBLES = StructType([
    StructField("model_id", LongType()),
    StructField("role", StringType()),
    StructField("base_score", DoubleType()),
    StructField("features", ArrayType(StringType())),
])

ENSEMBLE_NODES = StructType([
    StructField("model_id", LongType()),
    StructField("tree_id", IntegerType()),
    StructField("node_id", IntegerType()),
    StructField("feature", StringType()),
    StructField("split", DoubleType()),
    StructField("yes_id", IntegerType()),
    StructField("no_id", IntegerType()),
    StructField("missing_id", IntegerType()),
    StructField("leaf", DoubleType()),
])

# Validated hourly events: the input of every feature.
CLEAN_EVENTS = StructType([
    StructField("user_id", LongType()),
    StructField("item_id", LongType()),
    StructField("behavior", IntegerType()),
    StructField("category_id", LongType()),
    StructField("event_time", TimestampNTZType()),
    StructField("day", DateType()),
    StructField("shard", IntegerType()),
])

SUMMARY_KEYS = ["user_id", "item_id", "category_id", "day", "behavior"]

# The shared daily summary; clean events map onto it with cnt = 1.
DAILY_SUMMARY = StructType([
    StructField("user_id", LongType()),
    StructField("item_id", LongType()),
    StructField("category_id", LongType()),
    StructField("day", DateType()),
    StructField("behavior", IntegerType()),
    StructField("cnt", LongType()),
    StructField("first_time", TimestampNTZType()),
    StructField("last_time", TimestampNTZType()),
])
