"""Incremental maintenance of the daily summary and the candidate pairs.

Both the batch upsert and the streaming jobs append a batch to a stored
table through :class:`KeyedTable`, which records applied batch ids, so a
repeated or replayed batch changes nothing, and merges batches when read.
"""

from basketcast.streaming.keyed_table import KeyedTable
from basketcast.streaming.jobs import (candidate_stream, summary_stream, summary_table,
                                       candidate_table)

__all__ = ["KeyedTable", "candidate_stream", "summary_stream", "summary_table", "candidate_table"]
