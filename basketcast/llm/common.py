"""Helpers shared by the text operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.session import checkpoint_root

#: Up to so many rejected ids are broadcast; beyond, the join shuffles.
REJECTED_ROWS = 200_000


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; null counts as the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Later uses read the files, so a lost executor never changes values that
    depend on how rows were spread over tasks (such as generated numbers).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``saved``, as a Parquet table: smaller, and later uses read only the columns they need."""
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a saved table for broadcast when it has at most ``max_rows`` rows.

    Beyond that the hint is left out and the join shuffles both sides.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def without_ids(docs: DataFrame, id_col: str, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is not in ``rejected`` (id), with all their columns.

    Rows without an id stay, as nothing can single them out. While few ids are
    rejected, the documents are filtered where they are read and never shuffled.
    """
    ids = broadcast_if_small(saved(rejected.select("id").distinct()), REJECTED_ROWS)
    return docs.join(ids, docs[id_col] == ids["id"], "left_anti")


def slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``max_bytes``; a longer row stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // max_bytes
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(run)]):
        yield batch.slice(a, b - a)
