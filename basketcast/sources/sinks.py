"""Writers of feature tables and results.

Every write replaces its target (``overwrite``), so a rerun after a stop leaves
no partial files from the stopped run: Spark's commit protocol only publishes
files on job commit, and the overwrite clears the folder first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a table as Parquet, partitioned by the given columns (usually ``day``)."""
    if partition_by:  # few files for a small partition, several for a large one
        df = df.hint("rebalance", *partition_by)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def read_table(spark: SparkSession, path: str, struct: StructType) -> DataFrame:
    """Read a table written by :func:`write_table`, restoring column order and types.

    The schema is needed as a table without rows may have no file to take it from.
    """
    return spark.read.schema(struct).parquet(path).select([f.name for f in struct.fields])


PREDICTION_SCHEMA = StructType([StructField("user_id", LongType()), StructField("item_id", LongType())])


def write_predictions(pairs: DataFrame, paths: Sequence[str]) -> None:
    """Write ``user_id<TAB>item_id`` lines, no header, to every path.

    The pairs are written once to the first path and copied from there to the
    other paths, so every copy holds the same lines.
    """
    if not paths:
        raise ValueError("no output path given")
    out = pairs.select("user_id", "item_id")
    out.write.mode("overwrite").option("sep", "\t").option("header", "false").csv(paths[0])
    if len(paths) > 1:
        spark = pairs.sparkSession
        written = read_predictions(spark, paths[0])
        for path in paths[1:]:
            written.write.mode("overwrite").option("sep", "\t").option("header", "false").csv(path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(PREDICTION_SCHEMA).option("sep", "\t").option("header", "false")
            .option("mode", "FAILFAST").csv(path))
