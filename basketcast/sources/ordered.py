"""Tables written as files that hold the rows in order when read one after another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_in_order(rows: DataFrame, order: Sequence[Column], columns: Sequence[str], path: str,
                   rows_per_file: int) -> None:
    """Write ``columns`` as tab-separated text in ``order``, in files of about ``rows_per_file`` rows.

    Files are cut anywhere in the order, so rows of one user may be spread over
    several. ``order`` must settle the place of every row. An earlier export goes.
    """
    files = max(1, -(-rows.count() // rows_per_file))
    (rows.repartitionByRange(files, *order).sortWithinPartitions(*order).select(*columns)
     .write.mode("overwrite").option("sep", "\t").option("header", "false").csv(path))


def read_in_order(spark: SparkSession, path: str, struct: StructType) -> DataFrame:
    """The rows of all files with ``line``, their number in the order of the file names, from 1.

    Each task numbers the rows of its part of a file; only one row for each part
    is needed to place them.
    """
    rows = (spark.read.schema(struct).option("sep", "\t").option("header", "false").option("mode", "FAILFAST").csv(path)
            .select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                    F.monotonically_increasing_id().alias("_place")))
    part = ["_file", "_start"]
    before = F.sum("_n").over(Window.orderBy(*part).rowsBetween(Window.unboundedPreceding, -1))
    parts = (rows.groupBy(*part).agg(F.count("*").alias("_n"))
             .select(*part, F.coalesce(before, F.lit(0)).alias("_before")))
    numbered = rows.withColumn("_row", F.row_number().over(Window.partitionBy(*part).orderBy("_place")))
    return numbered.join(parts, part).select(*struct.names, (F.col("_before") + F.col("_row")).alias("line"))
