"""The prediction job, step by step, with a written table after every step.

``log + catalog + models -> clean events -> daily summary -> feature tables ->
scores -> threshold -> result``. Each step reads the previous step's table,
which cuts the lineage: a lost executor only repeats the step it was in, and
a rerun overwrites every table, so a stopped run leaves nothing behind that
the next run would read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketcast import schema
from basketcast.config import Settings
from basketcast.operators.catalog import catalog_listings
from basketcast.operators.events import clean_events, late_day_events, quarantined_rows
from basketcast.operators.featureset import FeatureSet
from basketcast.operators.scope import scope_to_items
from basketcast.operators.scoring import feature_list, load_models, score_columns, screened_means
from basketcast.operators.selection import above_threshold, require_rows, threshold_search
from basketcast.operators.summary import daily_summary
from basketcast.sources import (read_behavior_log, read_behavior_tsv, read_ensemble_nodes, read_ensembles,
                                read_predictions, read_table, read_target_items, read_target_items_tsv,
                                write_predictions, write_table)


@dataclass
class Inputs:
    """The four input tables of a run."""

    log: DataFrame
    target_items: DataFrame
    ensembles: DataFrame
    nodes: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, tables_dir: str) -> "Inputs":
        return cls(read_behavior_log(spark, tables_dir), read_target_items(spark, tables_dir),
                   read_ensembles(spark, tables_dir), read_ensemble_nodes(spark, tables_dir))


class PredictionRun:
    """One prediction day, writing its tables under ``out_dir``."""

    def __init__(self, spark: SparkSession, inputs: Inputs, out_dir: str, settings: Settings | None = None):
        self.spark = spark
        self.inputs = inputs
        self.out = out_dir.rstrip("/")
        self.settings = settings or Settings()

        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def _write(self, df: DataFrame, name: str) -> None:
        write_table(df, self.path(name))
        self._schemas[name] = df.schema

    def _read(self, name: str) -> DataFrame:
        """A table that this run wrote."""
        return read_table(self.spark, self.path(name), self._schemas[name])

    # -- step 1: validate and write the log and the catalog ---------------
    def ingest(self) -> None:
        as_of = self.settings.as_of
        write_table(clean_events(self.inputs.log, as_of), self.path("clean_events"), ["day"])
        write_table(quarantined_rows(self.inputs.log, as_of), self.path("quarantine"), ["reason"])
        self._write(catalog_listings(self.inputs.target_items), "catalog")

    def clean(self) -> DataFrame:
        return read_table(self.spark, self.path("clean_events"), schema.CLEAN_EVENTS)

    def catalog(self) -> DataFrame:
        return self._read("catalog")

    # -- step 2: the shared daily summary -----------------------------------
    def summarize(self) -> None:
        write_table(daily_summary(self.clean()), self.path("daily_summary"), ["day"])

    def summary(self) -> DataFrame:
        return read_table(self.spark, self.path("daily_summary"), schema.DAILY_SUMMARY)

    # -- step 3: feature tables -------------------------------------------
    def feature_set(self) -> FeatureSet:
        return FeatureSet(self.summary(), self.catalog(), self.settings, events=self.clean(), stored=True)

    def build_features(self) -> None:
        """Write the grain aggregates; every feature table is a projection of one."""
        from basketcast.plans.tables import store_grains

        self._stored = store_grains(self.feature_set(), self.path("features"))

    def stored_features(self) -> FeatureSet:
        """A feature set whose grain aggregates are the written tables."""
        return self._stored

    # -- step 4: scores -------------------------------------------------------
    def score_cascade(self) -> None:
        """Screen with the first models, then average all cascade models over the survivors."""
        s = self.settings
        names = feature_list(self.inputs.ensembles)
        matrix = self.stored_features().matrix(names)
        models = load_models(self.inputs.ensembles, self.inputs.nodes,
                             sorted(set(s.screen_models) | set(s.cascade_models)))
        scored = write_cascade_scores(matrix, models, s)
        self._write(scored, "scores")

    def scores(self) -> DataFrame:
        return self._read("scores")

    # -- step 5: threshold and result -------------------------------------------
    def select(self, target: int | None = None) -> DataFrame:
        s = self.settings
        lo, hi, scale = s.grid
        scores = self.scores()
        threshold = threshold_search(scores, s.target_count if target is None else target, lo, hi, scale)
        return above_threshold(scores, threshold).select("user_id", "item_id", "score")

    def write_result(self, paths: Sequence[str] | None = None) -> DataFrame:
        selected = require_rows(self.select().select("user_id", "item_id"))
        paths = list(paths) if paths else [self.path("result")]
        write_predictions(selected, paths)
        return read_predictions(self.spark, paths[0])

    def run(self, paths: Sequence[str] | None = None) -> DataFrame:
        self.ingest()
        self.summarize()
        self.build_features()
        self.score_cascade()
        return self.write_result(paths)

    # -- the stand-alone model --------------------------------------------
    def run_single(self, paths: Sequence[str] | None = None) -> DataFrame:
        s = self.settings
        names = feature_list(self.inputs.ensembles)
        models = load_models(self.inputs.ensembles, self.inputs.nodes, [s.single_model])
        matrix = self.stored_features().matrix(names)
        scored = score_columns(matrix, ["user_id", "item_id"], models, [s.single_model], ["score"])
        kept = scored.where(F.col("score") > F.lit(s.single_floor))
        self._write(kept, "single_scores")
        kept = self._read("single_scores")
        lo, hi, scale = s.single_grid
        threshold = threshold_search(kept, s.single_target, lo, hi, scale)
        selected = require_rows(above_threshold(kept, threshold).select("user_id", "item_id"))
        paths = list(paths) if paths else [self.path("single_result")]
        write_predictions(selected, paths)
        return read_predictions(self.spark, paths[0])


def predict_from_files(spark: SparkSession, log_paths: Sequence[str], catalog_path: str, models_dir: str,
                       work_dir: str, out_path: str, settings: Settings | None = None) -> DataFrame:
    """Predict from tab-separated log and catalog files; write the pairs to ``out_path`` and return them read back.

    An earlier result is replaced. If no pair qualifies, the run fails and
    leaves ``out_path`` alone. Its tables stay in ``work_dir``, with the
    quarantined log rows among them.
    """
    inputs = Inputs(read_behavior_tsv(spark, log_paths), read_target_items_tsv(spark, catalog_path),
                    read_ensembles(spark, models_dir), read_ensemble_nodes(spark, models_dir))
    return PredictionRun(spark, inputs, work_dir, settings).run([out_path])


def write_cascade_scores(matrix: DataFrame, models, settings: Settings) -> DataFrame:
    """``user_id, item_id, screen_score, score`` of the candidates passing the screen.

    The cascade models are only evaluated on the candidates that pass.
    """
    return screened_means(matrix, ["user_id", "item_id"], models, [int(m) for m in settings.screen_models],
                          settings.screen_floor, [int(m) for m in settings.cascade_models])


def actual_purchases(log: DataFrame, target_items: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct (user, item) bought on the day starting at ``as_of``, on catalog items."""
    bought = late_day_events(log, as_of).where(F.col("behavior") == 4)
    return scope_to_items(bought, target_items, fanout=False).select("user_id", "item_id").distinct()


def evaluate(predicted: DataFrame, actual: DataFrame) -> DataFrame:
    """One row: predicted, actual, hits, precision, recall and F1 (NULL on a zero denominator)."""
    p = predicted.select("user_id", "item_id").distinct().withColumn("_p", F.lit(1))
    a = actual.select("user_id", "item_id").distinct().withColumn("_a", F.lit(1))
    both = p.join(a, ["user_id", "item_id"], "full")
    counts = both.agg(F.count("_p").cast("long").alias("predicted"),
                      F.count("_a").cast("long").alias("actual"),
                      F.count(F.when(F.col("_p").isNotNull() & F.col("_a").isNotNull(), 1)).cast("long")
                      .alias("hits"))
    return with_ratios(counts)


def with_ratios(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 to ``predicted, actual, hits`` (NULL on a zero denominator)."""
    precision = F.when(F.col("predicted") > 0, F.col("hits") / F.col("predicted"))
    recall = F.when(F.col("actual") > 0, F.col("hits") / F.col("actual"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return counts.select("*", precision.alias("precision"), recall.alias("recall")).select("*", f1.alias("f1"))
