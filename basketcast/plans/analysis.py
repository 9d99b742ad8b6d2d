"""Analyses of the prediction: how stable it is, what it loses, and what a change would do.

Like the queries, each function takes ``(spark, tables_dir)``. Those over several
predicted days write the daily summary once, roll it up for all of the days, and
derive each day's features from the part before that day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcast import schema
from basketcast.config import PREDICTED_DAY, Settings
from basketcast.operators.events import clean_events
from basketcast.operators.featureset import USER_ITEM, FeatureSet
from basketcast.operators.rollup import roll_up
from basketcast.operators.scope import scope_to_items
from basketcast.operators.scoring import feature_list, load_models, long_scores, mean_of, score_columns
from basketcast.operators.selection import grid_bucket, threshold_search
from basketcast.operators.summary import daily_summary
from basketcast.plans.pipeline import actual_purchases, evaluate, with_ratios, write_cascade_scores
from basketcast.session import dataset_key, work_dir
from basketcast.sources import (read_behavior_log, read_ensemble_nodes, read_ensembles, read_table,
                                read_target_items, write_table)

PAIR = ["user_id", "item_id"]
#: The last seven days of the log, and the day to predict.
WEEK = [PREDICTED_DAY - dt.timedelta(days=n) for n in range(7, 0, -1)]


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _kept(df: DataFrame, path: str) -> DataFrame:
    """Write a table and continue from the copy."""
    write_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


def _summary(spark: SparkSession, tables_dir: str, folder: str, last_day: dt.date) -> DataFrame:
    """The daily summary up to and including ``last_day``, written as grouped: no row is shuffled a second time."""
    events = clean_events(read_behavior_log(spark, tables_dir), last_day + dt.timedelta(days=1))
    write_table(daily_summary(events), f"{folder}/summary")
    return read_table(spark, f"{folder}/summary", schema.DAILY_SUMMARY)


def _day_features(summary: DataFrame, catalog: DataFrame, settings: Settings) -> FeatureSet:
    return FeatureSet(summary.where(F.col("day") < F.lit(settings.as_of)), catalog, settings, stored=True)


def _features_by_day(summary: DataFrame, catalog: DataFrame, folder: str,
                     days: Sequence[dt.date]) -> Callable[[dt.date], FeatureSet]:
    """The features of each of the days, from tables that all of them share."""
    return roll_up(summary, catalog, days, Settings(), lambda df, name: _kept(df, f"{folder}/history/{name}"))


def _with_selected(scores: DataFrame, settings: Settings, score: str = "score", name: str = "selected") -> DataFrame:
    """Mark the scores above the threshold that comes closest to the target count."""
    threshold = threshold_search(scores, settings.target_count, *settings.grid, score=score)
    return scores.withColumn(name, (F.col(score) > threshold.select("threshold").scalar()) & ~F.isnan(score))


def _scored_days(spark: SparkSession, tables_dir: str, features: Callable[[dt.date], FeatureSet], folder: str,
                 days: Sequence[dt.date]) -> DataFrame:
    """(predicted_day, user_id, item_id, score, selected) of the pairs that pass each day's screen."""
    ensembles = read_ensembles(spark, tables_dir)
    names, base, out = feature_list(ensembles), Settings(), []
    models = load_models(ensembles, read_ensemble_nodes(spark, tables_dir),
                         sorted({*base.screen_models, *base.cascade_models}))
    for day in days:
        settings = base.with_as_of(day)
        scored = write_cascade_scores(features(day).matrix(names), models, settings)
        scores = _kept(scored.select(*PAIR, "score"), f"{folder}/scores/{day}")
        out.append(_with_selected(scores, settings).withColumn("predicted_day", F.lit(day)))
    return _union(out)


def _purchases(summary: DataFrame, catalog: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """(predicted_day, user_id, item_id): the distinct catalog purchases of each day."""
    bought = summary.where((F.col("behavior") == 4) & F.col("day").isin(list(days)))
    return (scope_to_items(bought, catalog, fanout=False)
            .select(F.col("day").alias("predicted_day"), *PAIR).distinct())


def backtest_window_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of the prediction for each day of the log's last week."""
    folder = work_dir(spark, dataset_key(tables_dir), "window_sweep")
    summary, catalog = _summary(spark, tables_dir, folder, WEEK[-1]), read_target_items(spark, tables_dir)
    features = _features_by_day(summary, catalog, folder, WEEK)
    predicted = (_scored_days(spark, tables_dir, features, folder, WEEK).where("selected")
                 .select("predicted_day", *PAIR, F.lit(1).alias("p")))
    actual = _purchases(summary, catalog, WEEK).withColumn("a", F.lit(1))
    counts = (predicted.join(actual, ["predicted_day", *PAIR], "full").groupBy("predicted_day")
              .agg(F.count("p").alias("predicted"), F.count("a").alias("actual"), F.count(F.expr("p + a")).alias("hits")))
    days = spark.createDataFrame([(d,) for d in WEEK], "predicted_day date")
    return with_ratios(days.join(counts, "predicted_day", "left").fillna(0, ["predicted", "actual", "hits"]))


def feature_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily means of the model inputs over the candidate pairs, to watch them drift."""
    folder = work_dir(spark, dataset_key(tables_dir), "feature_drift")
    summary = _summary(spark, tables_dir, folder, WEEK[-1])
    catalog, names = read_target_items(spark, tables_dir), feature_list(read_ensembles(spark, tables_dir))
    days, out = [*WEEK, PREDICTED_DAY], []
    features = _features_by_day(summary, catalog, folder, days)
    for day in days:
        matrix = features(day).matrix(names)
        sums = matrix.agg(F.count("*").alias("pairs"),
                          *[f(F.col(n).cast("double")).alias(f"{tag}{i}") for i, n in enumerate(names)
                            for tag, f in (("n", F.count), ("m", F.avg))])
        rows = F.inline(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"n{i}").alias("present"),
                                           F.col(f"m{i}").alias("mean")) for i, n in enumerate(names)]))
        out.append(_kept(sums.select("pairs", rows), f"{folder}/means/{day}").withColumn("predicted_day", F.lit(day)))
    return _union(out).select("predicted_day", "feature", "pairs", "present", "mean")


def purchase_loss_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stage at which the prediction lost each actual purchase of the last days."""
    folder, days = work_dir(spark, dataset_key(tables_dir), "purchase_loss"), [*WEEK, PREDICTED_DAY]
    summary, catalog = _summary(spark, tables_dir, folder, days[-1]), read_target_items(spark, tables_dir)
    actual = _kept(_purchases(summary, catalog, days), f"{folder}/purchases")
    features = _features_by_day(summary, catalog, folder, days)
    active = features(days[0]).history(USER_ITEM)  # its oldest days are one, too old for a candidate on any of the days
    last = (actual.join(active, PAIR).where("day < predicted_day")
            .groupBy("predicted_day", *PAIR).agg(F.max("day").alias("last_day")))
    scores = _scored_days(spark, tables_dir, features, folder, days)
    stage = (F.when(F.col("last_day").isNull(), "new")
             .when(F.datediff("predicted_day", "last_day") > Settings().candidate_days, "stale")
             .when(F.col("selected").isNull(), "screened_out")
             .when(~F.col("selected"), "below_threshold").otherwise("predicted"))
    keys = ["predicted_day", *PAIR]
    return actual.join(last, keys, "left").join(scores, keys, "left").select(*keys, stage.alias("stage"), "score")


def _matrix(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """The written model inputs of the day to predict."""
    summary = _summary(spark, tables_dir, folder, WEEK[-1])
    names = feature_list(read_ensembles(spark, tables_dir))
    return _kept(_day_features(summary, read_target_items(spark, tables_dir), Settings()).matrix(names), f"{folder}/matrix")


def feature_grain_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the prediction loses without the features of each grain."""
    folder, settings = work_dir(spark, dataset_key(tables_dir), "grain_ablation"), Settings()
    matrix = _matrix(spark, tables_dir, folder)
    models = load_models(read_ensembles(spark, tables_dir), read_ensemble_nodes(spark, tables_dir),
                         sorted({*settings.screen_models, *settings.cascade_models}))
    actual = _kept(actual_purchases(read_behavior_log(spark, tables_dir), read_target_items(spark, tables_dir),
                                    settings.as_of), f"{folder}/purchases")
    out = []
    for removed in ("none", "u", "i", "c", "ui", "uc"):
        inputs = matrix.select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                 if f.name not in PAIR and f.name.split("_")[0] == removed else F.col(f.name)
                                 for f in matrix.schema])
        scores = _kept(write_cascade_scores(inputs, models, settings), f"{folder}/scores/{removed}")
        passed = scores.agg(F.count("*").alias("passed_screen"))
        result = evaluate(_with_selected(scores, settings).where("selected"), actual)
        out.append(result.select(F.lit(removed).alias("removed"), passed.scalar().alias("passed_screen"), "*"))
    return _union(out)


def replace_model_scores(spark: SparkSession, tables_dir: str, old: int = 49, new: int = 50) -> DataFrame:
    """Put the scores of model ``new`` in the place of those saved for ``old``, and average again.

    Scores are saved by model, so only the new one runs; a second replacement
    overwrites the first by the same values.
    """
    folder, settings = work_dir(spark, dataset_key(tables_dir), "replace_model"), Settings()
    matrix, ids = _matrix(spark, tables_dir, folder), [int(m) for m in settings.cascade_models]
    screen = [int(m) for m in settings.screen_models]
    models = load_models(read_ensembles(spark, tables_dir), read_ensemble_nodes(spark, tables_dir),
                         sorted({*screen, *ids, new}))
    screened = (score_columns(matrix, PAIR, models, screen)
                .where(mean_of([f"score_{m}" for m in screen]) > settings.screen_floor))
    passed = _kept(matrix.join(screened.select(*PAIR), PAIR, "left_semi"), f"{folder}/passed")
    saved = long_scores(score_columns(passed, PAIR, models, ids), PAIR, ids)
    write_table(saved, f"{folder}/scores", ["model_id"])
    saved = read_table(spark, f"{folder}/scores", saved.schema)
    update = _kept(score_columns(passed, PAIR, models, [new], ["score"])
                   .select(*PAIR, F.lit(old).cast("long").alias("model_id"), "score"), f"{folder}/replacement")

    def mean(scores: DataFrame, name: str) -> DataFrame:
        """Means with the models added in order, so that the last digit is settled too."""
        ordered = F.array_sort(F.collect_list(F.struct("model_id", "score")))
        total = F.aggregate(ordered, F.lit(0.0), lambda t, s: t + s["score"])
        return scores.groupBy(*PAIR).agg((total / len(ids)).alias(name))

    replaced = saved.where(F.col("model_id") != old).unionByName(update)
    means = _kept(mean(saved, "old_score").join(mean(replaced, "new_score"), PAIR), f"{folder}/means")
    both = _with_selected(_with_selected(means, settings, "old_score", "old_selected"),
                          settings, "new_score", "new_selected")
    return both.select(*PAIR, "old_score", "new_score", "old_selected", "new_selected")


def threshold_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 at every grid threshold; ``best`` marks the largest F1."""
    folder, settings = work_dir(spark, dataset_key(tables_dir), "threshold_tradeoff"), Settings()
    lo, hi, scale = settings.grid
    summary = _summary(spark, tables_dir, folder, WEEK[-1])
    features = _features_by_day(summary, read_target_items(spark, tables_dir), folder, [settings.as_of])
    scores = _scored_days(spark, tables_dir, features, folder, [settings.as_of]).where(~F.isnan("score"))
    actual = _kept(actual_purchases(read_behavior_log(spark, tables_dir), read_target_items(spark, tables_dir),
                                    settings.as_of), f"{folder}/purchases")
    buckets = (scores.join(actual.withColumn("a", F.lit(1)), PAIR, "left")
               .groupBy(grid_bucket(F.col("score"), scale, lo, hi).alias("i"))
               .agg(F.count("*").alias("n"), F.count("a").alias("h")))
    above = Window.orderBy(F.col("grid_step").desc())
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(above)
    counts = _kept(spark.range(lo, hi).select(F.col("id").cast("int").alias("grid_step"))
                   .join(buckets, F.col("grid_step") == F.col("i"), "left")
                   .select("grid_step", (F.col("grid_step") / F.lit(float(scale))).alias("threshold"),
                           total("n").alias("predicted"), actual.agg(F.count("*")).scalar().alias("actual"),
                           total("h").alias("hits")), f"{folder}/counts")
    # F1 is 2 hits / (predicted + actual); fractions are compared by cross products, without rounding.
    step = F.struct("grid_step", F.col("hits").cast("decimal(19,0)").alias("hits"),
                    (F.col("predicted") + F.col("actual")).cast("decimal(19,0)").alias("size"))
    steps = counts.where("hits > 0").agg(F.array_sort(F.collect_list(step)).alias("s"))
    best = steps.select(F.aggregate("s", F.get("s", F.lit(0)), lambda b, x: F.when(
        x["hits"] * b["size"] > b["hits"] * x["size"], x).otherwise(b))["grid_step"])
    return with_ratios(counts).withColumn("best", F.coalesce(F.col("grid_step") == best.scalar(), F.lit(False)))
