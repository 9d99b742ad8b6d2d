"""Structured Streaming jobs over arriving log files.

The log arrives as Parquet files in a folder. Each micro-batch is validated
like the batch ingest: invalid rows and rows past the cut-off go to a
quarantine folder of that batch, and clean rows are reduced to a partial
daily summary (or partial candidate pairs) and appended to the stored table,
a :class:`KeyedTable`. Progress is checkpointed by Spark; a batch that is
replayed after a restart is recognised by its id and skipped, so rows are
neither lost nor counted twice, whatever the batch boundaries. Late rows
need no special handling: a row of an old day simply lands in that day's
partition. Between runs, ``summary_table(...).compact()`` keeps reads cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from basketcast import schema
from basketcast.config import Settings
from basketcast.operators.events import quarantined_rows, with_validation, _clean_projection
from basketcast.operators.scope import trailing_window, weighted_scope_to_items
from basketcast.operators.summary import as_summary_rows, daily_summary
from basketcast.streaming.keyed_table import KeyedTable

def summary_merge() -> dict:
    """Counts add up; first and last hours widen."""
    return {
        "cnt": F.sum("cnt").cast("long"),
        "first_time": F.min("first_time"),
        "last_time": F.max("last_time"),
    }

CANDIDATE_STRUCT = StructType([
    StructField("user_id", LongType()),
    StructField("item_id", LongType()),
    StructField("category_id", LongType()),
])


def summary_table(spark: SparkSession, root: str) -> KeyedTable:
    """The daily summary as an updatable table, partitioned by day."""
    return KeyedTable(spark, root, schema.DAILY_SUMMARY, schema.SUMMARY_KEYS, summary_merge(), "day")


def candidate_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, CANDIDATE_STRUCT, ["user_id", "item_id"],
                      {"category_id": F.min("category_id")})


def _log_stream(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema.BEHAVIOR_LOG)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def summary_stream(spark: SparkSession, source_dir: str, out_dir: str, as_of: dt.date,
                   files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``out_dir/summary`` equal to the daily summary.

    Quarantined rows are written to ``out_dir/quarantine/batch_id=<id>``.
    There is no streaming state to expire: a row of any earlier day, however
    late, is added to that day's partition, so the result does not depend
    on when rows arrive.
    """
    out_dir = out_dir.rstrip("/")
    table = summary_table(spark, f"{out_dir}/summary")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if table.applied(batch_id):
            return
        validated = with_validation(batch, as_of)
        bad = validated.where(F.col("_reason").isNotNull())
        (bad.select(*[f.name for f in schema.BEHAVIOR_LOG.fields], F.col("_reason").alias("reason"))
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}"))
        clean = validated.where(F.col("_reason").isNull()).select(_clean_projection())
        table.upsert(daily_summary(clean), batch_id, unique=True)

    stream = _log_stream(spark, source_dir, files_per_batch)
    writer = (stream.writeStream.foreachBatch(merge_batch)
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def candidate_stream(spark: SparkSession, source_dir: str, target_items: DataFrame, out_dir: str,
                     settings: Settings | None = None, files_per_batch: int = 1,
                     available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``out_dir/candidates`` equal to the candidate pairs.

    The catalog is a static table joined to every micro-batch.
    """
    settings = settings or Settings()
    out_dir = out_dir.rstrip("/")
    table = candidate_table(spark, f"{out_dir}/candidates")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if table.applied(batch_id):
            return
        validated = with_validation(batch, settings.as_of)
        clean = validated.where(F.col("_reason").isNull()).select(_clean_projection())
        rows = weighted_scope_to_items(as_summary_rows(clean), target_items, fanout=False)
        recent = trailing_window(rows, settings.as_of, settings.candidate_days)
        pairs = recent.groupBy("user_id", "item_id").agg(F.min("category_id").alias("category_id"))
        table.upsert(pairs, batch_id, unique=True)

    writer = (_log_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(merge_batch)
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def quarantine_of(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/quarantine")


__all__ = ["summary_stream", "candidate_stream", "summary_table", "candidate_table", "quarantine_of",
           "quarantined_rows"]
