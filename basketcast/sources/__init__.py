"""Readers of the log, catalog and models, and writers of tables and results."""

from basketcast.sources.readers import (read_behavior_log, read_behavior_tsv, read_ensemble_nodes,
                                        read_ensembles, read_target_items, read_target_items_tsv,
                                        table_path, write_behavior_tsv, write_target_items_tsv)
from basketcast.sources.sinks import read_predictions, read_table, write_predictions, write_table

__all__ = [
    "read_behavior_log", "read_behavior_tsv", "read_ensemble_nodes", "read_ensembles",
    "read_target_items", "read_target_items_tsv", "table_path", "read_predictions", "read_table",
    "write_behavior_tsv", "write_predictions", "write_table", "write_target_items_tsv",
]
