"""Scans of the input tables with explicit schemas (no inference)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast import schema
from basketcast.sources.delimited import read_lines, to_lines

SHARD_NUMBER = r"[^/]*?(\d+)(?:\.\w+)*(?:/part-[^/]*)?$"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _select_schema(df: DataFrame, struct) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields])


def read_behavior_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The behaviour log stored as Parquet, with its seven columns in order."""
    df = spark.read.schema(schema.BEHAVIOR_LOG).parquet(table_path(tables_dir, "behavior_log"))
    return _select_schema(df, schema.BEHAVIOR_LOG)


def read_behavior_tsv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Tab-separated log files, or folders of them, in one scan however many there are.

    ``shard`` is the last number in a file's name, or in that of its folder for
    files that Spark wrote (``part-...``).
    """
    rows = read_lines(spark, paths, schema.BEHAVIOR_TSV)
    name = F.substring_index("_path", "/", -2)  # searching the whole path for each row takes longer than reading it
    return rows.withColumn("shard", F.regexp_extract(name, SHARD_NUMBER, 1).try_cast("int")).drop("_path")


def write_behavior_tsv(log: DataFrame, path: str) -> None:
    """Write the log as tab-separated text with a folder for each shard."""
    lines = log.select("shard", to_lines(schema.BEHAVIOR_TSV).alias("value"))
    lines.write.mode("overwrite").partitionBy("shard").text(path)


def read_target_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = spark.read.schema(schema.TARGET_ITEMS).parquet(table_path(tables_dir, "target_items"))
    return _select_schema(df, schema.TARGET_ITEMS)


def read_target_items_tsv(spark: SparkSession, path: str) -> DataFrame:
    return read_lines(spark, [path], schema.TARGET_ITEMS).drop("_path")


def write_target_items_tsv(target_items: DataFrame, path: str) -> None:
    target_items.select(to_lines(schema.TARGET_ITEMS)).write.mode("overwrite").text(path)


def read_ensembles(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = spark.read.schema(schema.ENSEMBLES).parquet(table_path(tables_dir, "ensembles"))
    return _select_schema(df, schema.ENSEMBLES)


def read_ensemble_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = spark.read.schema(schema.ENSEMBLE_NODES).parquet(table_path(tables_dir, "ensemble_nodes"))
    return _select_schema(df, schema.ENSEMBLE_NODES)
