"""The 21 per-grain feature tables, the full matrix and the training export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.config import BEHAVIORS
from basketcast.operators.featureset import FeatureSet
from basketcast.sources import read_table, write_table


def feature_tables(fs: FeatureSet) -> dict[str, DataFrame]:
    """The feature tables of one day, by name; each is keyed by its grain.

    Recency is one table per behaviour (a pair without that behaviour has no
    row), and the funnel is split into its gap and its view count.
    """
    tables = {
        "user_profile": fs.user_profile(),
        "user_horizons": fs.user_horizons(),
        "item_profile": fs.item_profile(),
        "item_decayed": fs.item_decayed(),
        "user_item_profile": fs.user_item_profile(),
    }
    ui_recency = fs.user_item_recency()
    for name in BEHAVIORS.values():
        col = f"ui_hours_since_{name}"
        tables[f"user_item_hours_since_{name}"] = (ui_recency.where(F.col(col).isNotNull())
                                                   .select("user_id", "item_id", col))
    tables["user_item_decayed"] = fs.user_item_decayed()
    tables["interaction_rank"] = fs.interaction_rank()
    tables["category_profile"] = fs.category_profile()
    tables["category_horizons"] = fs.category_horizons()
    tables["user_category_profile"] = fs.user_category_profile()
    uc_recency = fs.user_category_recency()
    for name in BEHAVIORS.values():
        col = f"uc_hours_since_{name}"
        tables[f"user_category_hours_since_{name}"] = (uc_recency.where(F.col(col).isNotNull())
                                                       .select("user_id", "category_id", col))
    funnel = fs.user_category_funnel()
    tables["user_category_view_to_buy_hours"] = funnel.select("user_id", "category_id", "uc_view_to_buy_hours")
    tables["user_category_converted_views"] = funnel.select("user_id", "category_id", "uc_converted_views")
    tables["user_category_decayed"] = fs.user_category_decayed()
    return tables


GRAIN_ATTRIBUTES = {"user": "user_agg", "item": "item_agg", "category": "category_agg",
                    "user_item": "user_item_agg", "user_category": "user_category_agg", "rank": "ranks"}


def store_grains(fs: FeatureSet, out_dir: str) -> FeatureSet:
    """Write the grain aggregates once and return a feature set that reads them.

    Every feature table is a projection of one of them, so the log is
    aggregated once per grain however many tables are written.
    """
    spark = fs.rows.sparkSession
    stored = FeatureSet(fs.rows, fs.target_items, fs.settings, events=fs.events, stored=fs.stored)
    for name, attr in GRAIN_ATTRIBUTES.items():
        grain = getattr(fs, attr)
        write_table(grain, f"{out_dir}/{name}")
        stored.__dict__[attr] = read_table(spark, f"{out_dir}/{name}", grain.schema)
    return stored


def write_feature_tables(fs: FeatureSet, out_dir: str) -> DataFrame:
    """Write every feature table under ``out_dir``; return ``table, rows`` read back."""
    spark = fs.rows.sparkSession
    fs = store_grains(fs, f"{out_dir}/grains")
    counts = []
    for name, df in feature_tables(fs).items():
        write_table(df, f"{out_dir}/{name}")
        counts.append(read_table(spark, f"{out_dir}/{name}", df.schema)
                      .agg(F.count(F.lit(1)).cast("long").alias("rows"))
                      .select(F.lit(name).alias("table"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def all_feature_names(fs: FeatureSet) -> list[str]:
    """Every feature the registry defines, grouped by grain, in a stable order."""
    return fs.known_features()


def export_training_matrix(fs: FeatureSet, names: Sequence[str], path: str, seed: int = 2023) -> DataFrame:
    """Write the matrix with ``sample_id`` instead of keys, in a seeded shuffled order.

    The order is a sort by a seeded hash of the id: repeatable, and the range
    partitioned sort spreads any key range over many tasks.
    """
    matrix = fs.matrix(names)
    sample_id = F.concat(F.lit("train_"), F.col("user_id").cast("string"), F.lit("_"),
                         F.col("item_id").cast("string"))
    with_id = matrix.select(sample_id.alias("sample_id"), *names)
    ordered = with_id.orderBy(F.xxhash64(F.lit(seed), F.col("sample_id")), "sample_id")
    write_table(ordered, path)
    return read_table(fs.rows.sparkSession, path, ordered.schema)
