"""One entry point per query: ``fn(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds ``behavior_log``, ``target_items``, ``ensembles`` and
``ensemble_nodes`` as Parquet. Queries that write tables put them in a folder
of the session's checkpoint root named after the input folder, so a rerun on
the same input replaces its own output.

Queries of one grain aggregate clean events directly (count-1 summary rows) in
one scan. Those that join several grains write the daily summary first and
read that, so the log is scanned once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast import schema
from basketcast.config import PREDICTED_DAY, TRAINING_DAY, Settings
from basketcast.functions import decay_scale
from basketcast.operators import catalog as cat
from basketcast.operators.events import clean_events, quarantined_rows
from basketcast.operators.featureset import FeatureSet, interest_scores
from basketcast.operators.scope import (history_cutoff as cut_history, scope_to_categories as in_categories,
                                        scope_to_items as on_items, trailing_window as in_window,
                                        weighted_scope_to_items)
from basketcast.operators.scoring import feature_list, load_models, long_scores, mean_of, score_columns
from basketcast.operators.summary import (as_summary_rows, behavior_pivot as pivot, daily_counts,
                                          daily_summary, merge_partial_counts, restrict_to, time_extrema)
from basketcast.plans.pipeline import (Inputs, PredictionRun, actual_purchases, evaluate,
                                       write_cascade_scores)
from basketcast.plans.shards import write_merged_tables, write_shard_summaries
from basketcast.session import dataset_key, work_dir
from basketcast.sources import (read_behavior_log, read_ensemble_nodes, read_ensembles, read_table,
                                read_target_items, write_table)
from basketcast.sources.ordered import read_in_order, write_in_order
from basketcast.sources.sinks import read_predictions


def _clean(spark: SparkSession, tables_dir: str, as_of: dt.date = PREDICTED_DAY) -> DataFrame:
    return clean_events(read_behavior_log(spark, tables_dir), as_of)


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_target_items(spark, tables_dir)


def _features(spark: SparkSession, tables_dir: str, settings: Settings | None = None) -> FeatureSet:
    settings = settings or Settings()
    events = _clean(spark, tables_dir, settings.as_of)
    return FeatureSet(as_summary_rows(events), _catalog(spark, tables_dir), settings, events=events)


def _summed_features(spark: SparkSession, tables_dir: str, name: str, settings: Settings | None = None) -> FeatureSet:
    """Features that read one written summary: the log is parsed once, however many grains are joined.

    ``name`` is the query's own folder, so that no other query replaces the summary.
    """
    settings, path = settings or Settings(), _out(spark, tables_dir, name, "summary")
    write_table(daily_summary(_clean(spark, tables_dir, settings.as_of)), path)
    return FeatureSet(read_table(spark, path, schema.DAILY_SUMMARY), _catalog(spark, tables_dir), settings,
                      stored=True)


def _out(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    return work_dir(spark, dataset_key(tables_dir), *parts)


# -- ingest -----------------------------------------------------------------------

def ingest_behavior_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the log, write clean events by day and the quarantine; return the clean table."""
    run = PredictionRun(spark, Inputs.from_folder(spark, tables_dir), _out(spark, tables_dir, "ingest"))
    as_of = run.settings.as_of
    write_table(clean_events(run.inputs.log, as_of), run.path("clean_events"), ["day"])
    write_table(quarantined_rows(run.inputs.log, as_of), run.path("quarantine"), ["reason"])
    return run.clean()


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the log rows that are not clean events, with the reason, and return them."""
    path = _out(spark, tables_dir, "quarantine")
    bad = quarantined_rows(read_behavior_log(spark, tables_dir), PREDICTED_DAY)
    write_table(bad, path, ["reason"])
    return read_table(spark, path, bad.schema).select(*[f.name for f in schema.BEHAVIOR_LOG.fields], "reason")


def ingest_target_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalog listings per (item, category) and return them."""
    path = _out(spark, tables_dir, "catalog")
    listings = cat.catalog_listings(_catalog(spark, tables_dir))
    write_table(listings, path)
    return read_table(spark, path, listings.schema).select("item_id", "category_id", "listings")


def daily_summary_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the shared daily summary by day (replacing any earlier one) and return it."""
    path = _out(spark, tables_dir, "daily_summary")
    write_table(daily_summary(_clean(spark, tables_dir)), path, ["day"])
    return read_table(spark, path, schema.DAILY_SUMMARY)


def feature_table_io(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the daily summary partitioned by day and read it back with its schema."""
    path = _out(spark, tables_dir, "io", "daily_summary")
    write_table(daily_summary(_clean(spark, tables_dir)), path, ["day"])
    return read_table(spark, path, schema.DAILY_SUMMARY)


def shard_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard: partial daily counts, first/last times and recent candidate pairs.

    Every partial keeps ``shard`` as a column and is written partitioned by it,
    so shards are summarised independently and merged later by a plain
    re-aggregation. Returns the partial candidate pairs.
    """
    settings = Settings()
    clean = _clean(spark, tables_dir)
    catalog = _catalog(spark, tables_dir)
    rows = clean.select(*schema.SUMMARY_KEYS, "shard", F.lit(1).cast("long").alias("cnt"),
                        F.col("event_time").alias("first_time"), F.col("event_time").alias("last_time"))
    base = _out(spark, tables_dir, "shards")
    write_table(daily_counts(rows, ["shard", "user_id"]), f"{base}/user_daily_counts", ["shard"])
    scoped_c = in_categories(rows, catalog)
    write_table(daily_counts(scoped_c, ["shard", "category_id"]), f"{base}/category_daily_counts", ["shard"])
    write_table(daily_counts(scoped_c, ["shard", "user_id", "category_id"]),
                f"{base}/user_category_daily_counts", ["shard"])
    write_table(time_extrema(scoped_c, ["shard", "user_id", "category_id"]),
                f"{base}/user_category_times", ["shard"])
    scoped_i = weighted_scope_to_items(rows, catalog, True)
    write_table(daily_counts(scoped_i, ["shard", "user_id", "item_id", "category_id"]),
                f"{base}/user_item_daily_counts", ["shard"])
    write_table(time_extrema(scoped_i, ["shard", "user_id", "item_id"]), f"{base}/user_item_times", ["shard"])
    recent = in_window(scoped_i, settings.as_of, settings.candidate_days)
    pairs = recent.groupBy("shard", "user_id", "item_id").agg(F.min("category_id").alias("category_id"))
    write_table(pairs, f"{base}/candidate_pairs", ["shard"])
    return read_table(spark, f"{base}/candidate_pairs", pairs.schema).select("shard", "user_id", "item_id", "category_id")


def merge_shard_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write per-shard partial user counts, merge them and write the merged table."""
    clean = _clean(spark, tables_dir)
    base = _out(spark, tables_dir, "merge")
    partial = clean.groupBy("shard", "user_id", "day", "behavior").agg(F.count(F.lit(1)).cast("long").alias("cnt"))
    write_table(partial, f"{base}/partials", ["shard"])
    merged = merge_partial_counts(read_table(spark, f"{base}/partials", partial.schema), ["user_id", "day", "behavior"])
    write_table(merged, f"{base}/merged")
    return read_table(spark, f"{base}/merged", merged.schema).select("user_id", "day", "behavior", "cnt", "shards")


def merge_shard_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise each log shard, then merge the saved summaries into whole-log tables of five grains."""
    base = _out(spark, tables_dir, "merged_shards")
    write_shard_summaries(_clean(spark, tables_dir), f"{base}/shards")
    summaries = read_table(spark, f"{base}/shards", schema.DAILY_SUMMARY)
    return write_merged_tables(summaries, _catalog(spark, tables_dir), f"{base}/merged", Settings())


# -- catalog and scopes -------------------------------------------------------------

def catalog_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_categories(_catalog(spark, tables_dir)).select(F.col("category_id").cast("long"))


def scope_to_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_categories(_clean(spark, tables_dir), _catalog(spark, tables_dir))


def scope_to_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return on_items(_clean(spark, tables_dir), _catalog(spark, tables_dir), fanout=True)


def trailing_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_window(_clean(spark, tables_dir), PREDICTED_DAY, 5)


def history_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cut_history(_clean(spark, tables_dir), PREDICTED_DAY - dt.timedelta(days=1))


# -- candidates and daily counts ------------------------------------------------------

def candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir).candidate_pairs()


def candidate_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir).candidate_categories()


def user_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_counts(_clean(spark, tables_dir), ["user_id"])


def category_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    fs = _features(spark, tables_dir)
    return daily_counts(fs.category_rows, ["category_id"])


def user_category_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    fs = _features(spark, tables_dir)
    return daily_counts(fs.category_rows, ["user_id", "category_id"])


def user_item_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    fs = _features(spark, tables_dir)
    return daily_counts(fs.item_rows, ["user_id", "item_id", "category_id"])


def item_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    fs = _features(spark, tables_dir)
    return daily_counts(fs.item_rows, ["item_id"])


def recent_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_counts(in_window(_clean(spark, tables_dir), PREDICTED_DAY, 5), ["user_id", "item_id"])


def behavior_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivot(daily_counts(_clean(spark, tables_dir), ["user_id"]), ["user_id", "day"])


def candidate_pair_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    fs = _features(spark, tables_dir)
    counts = daily_counts(fs.item_rows, ["user_id", "item_id", "category_id"])
    return restrict_to(counts, fs.candidate_pairs(), ["user_id", "item_id"])


def candidate_category_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    fs = _features(spark, tables_dir)
    counts = daily_counts(fs.category_rows, ["user_id", "category_id"])
    return restrict_to(counts, fs.candidate_categories(), ["user_id", "category_id"])


def user_category_first_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    fs = _features(spark, tables_dir)
    return time_extrema(fs.category_rows, ["user_id", "category_id"], last=False)


def user_category_last_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    fs = _features(spark, tables_dir)
    return time_extrema(fs.category_rows, ["user_id", "category_id"], first=False)


def user_item_last_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = weighted_scope_to_items(as_summary_rows(_clean(spark, tables_dir)), _catalog(spark, tables_dir),
                                   fanout=False)
    return time_extrema(rows, ["user_id", "item_id"]).select(
        "user_id", "item_id", "behavior", "first_time", "last_time")


# -- feature tables -------------------------------------------------------------------

def user_profile(spark, tables_dir):
    return _features(spark, tables_dir).user_profile()


def item_profile(spark, tables_dir):
    return _features(spark, tables_dir).item_profile()


def category_profile(spark, tables_dir):
    return _features(spark, tables_dir).category_profile()


def user_item_profile(spark, tables_dir):
    return _features(spark, tables_dir).user_item_profile()


def user_category_profile(spark, tables_dir):
    return _features(spark, tables_dir).user_category_profile()


def item_decayed(spark, tables_dir):
    return _features(spark, tables_dir).item_decayed()


def user_item_decayed(spark, tables_dir):
    return _features(spark, tables_dir).user_item_decayed()


def user_category_decayed(spark, tables_dir):
    return _features(spark, tables_dir).user_category_decayed()


def user_item_decayed_tuned(spark, tables_dir):
    return _features(spark, tables_dir).user_item_decayed_tuned(5, 2)


def user_horizons(spark, tables_dir):
    return _features(spark, tables_dir).user_horizons()


def category_horizons(spark, tables_dir):
    return _features(spark, tables_dir).category_horizons()


def user_item_recency(spark, tables_dir):
    return _features(spark, tables_dir).user_item_recency()


def user_category_recency(spark, tables_dir):
    return _features(spark, tables_dir).user_category_recency()


def user_category_funnel(spark, tables_dir):
    return _features(spark, tables_dir).user_category_funnel()


def user_item_funnel(spark, tables_dir):
    return _features(spark, tables_dir).user_item_funnel()


def interaction_rank(spark, tables_dir):
    return _features(spark, tables_dir).interaction_rank()


def ranked_items(spark: SparkSession, tables_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Export each user's items of the last days in order of interest, and number the lines read back.

    Files are cut by rows, so the items of a very active user fill several.
    """
    settings, path = Settings(), _out(spark, tables_dir, "ranked_items")
    scale = float(decay_scale(settings.rank_days, settings.rank_k))
    scores = interest_scores(as_summary_rows(_clean(spark, tables_dir)), settings)
    write_table(scores.withColumn("score", F.col("_s_total") / F.lit(scale)), f"{path}/scores")
    stored = spark.read.schema(scores.schema.add("score", "double")).parquet(f"{path}/scores")
    order = [F.col("user_id"), F.col("_s_total").desc(), F.col("item_id")]
    write_in_order(stored, order, ["user_id", "item_id", "score"], f"{path}/lines", rows_per_file)
    return read_in_order(spark, f"{path}/lines", stored.select("user_id", "item_id", "score").schema)


def user_recency(spark, tables_dir):
    return _features(spark, tables_dir).user_recency()


def any_behavior_recency(spark, tables_dir):
    return _summed_features(spark, tables_dir, "any_behavior_recency").matrix(["ui_hours_since_any", "uc_hours_since_any"])


def cross_grain_shares(spark, tables_dir):
    names = [f"ui_over_{g}_d10_{m}" for g in ("u", "uc") for m in ("view", "fav", "cart", "buy", "total")]
    return _summed_features(spark, tables_dir, "cross_grain_shares").matrix(names)


def relative_recency(spark, tables_dir):
    names = [f"{g}_minus_u_hours_since_{b}" for g in ("ui", "uc") for b in ("view", "fav", "cart", "buy", "any")]
    return _summed_features(spark, tables_dir, "relative_recency").matrix(names)


def feature_tables_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the 21 feature tables, each keyed by its grain; return a per-table row count."""
    from basketcast.plans.tables import write_feature_tables

    return write_feature_tables(_summed_features(spark, tables_dir, "feature_tables"), _out(spark, tables_dir, "feature_tables"))


def feature_matrix_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All features of the model inputs and the ranks, one row per candidate pair."""
    fs = _summed_features(spark, tables_dir, "feature_matrix")
    from basketcast.plans.tables import all_feature_names

    return fs.matrix(all_feature_names(fs))


# -- models ---------------------------------------------------------------------------

def _model_inputs(spark, tables_dir, name: str, settings: Settings | None = None):
    ensembles = read_ensembles(spark, tables_dir)
    names = feature_list(ensembles)
    fs = _summed_features(spark, tables_dir, name, settings)
    return fs.matrix(names), ensembles, read_ensemble_nodes(spark, tables_dir), names


def model_input_matrix(spark, tables_dir):
    return _model_inputs(spark, tables_dir, "model_inputs")[0]


def score_model(spark, tables_dir):
    matrix, ensembles, nodes, _ = _model_inputs(spark, tables_dir, "score_model")
    models = load_models(ensembles, nodes)
    ids = sorted(models.base)
    return long_scores(score_columns(matrix, ["user_id", "item_id"], models, ids), ["user_id", "item_id"], ids)


def _screened(spark, tables_dir, name: str, settings: Settings | None = None):
    settings = settings or Settings()
    matrix, ensembles, nodes, _ = _model_inputs(spark, tables_dir, name, settings)
    models = load_models(ensembles, nodes, sorted(set(settings.screen_models) | set(settings.cascade_models)))
    return write_cascade_scores(matrix, models, settings)


def prescreen(spark, tables_dir):
    s = Settings()
    matrix, ensembles, nodes, _ = _model_inputs(spark, tables_dir, "prescreen")
    screen = [int(m) for m in s.screen_models]
    scored = score_columns(matrix, ["user_id", "item_id"], load_models(ensembles, nodes, screen), screen)
    return (scored.select("user_id", "item_id", mean_of([f"score_{m}" for m in screen]).alias("screen_score"))
            .where(F.col("screen_score") > F.lit(s.screen_floor)))


def ensemble_mean(spark, tables_dir):
    return _screened(spark, tables_dir, "ensemble_mean").select("user_id", "item_id", "score")


def _stored_scores(spark, tables_dir, name: str):
    """Screened mean scores with their lineage cut (a reliable checkpoint).

    The search and the selection both read the scores; materialising them
    once keeps the tree expressions out of the later plans.
    """
    from basketcast.session import checkpoint_root

    checkpoint_root(spark)
    return _screened(spark, tables_dir, name).checkpoint(eager=True)


def score_preview(spark, tables_dir):
    s = Settings()
    matrix, ensembles, nodes, _ = _model_inputs(spark, tables_dir, "score_preview")
    screen = [int(m) for m in s.screen_models]
    models = load_models(ensembles, nodes, screen)
    first = matrix.orderBy("user_id", "item_id").limit(5)
    names = [f"pred{i}" for i in range(len(screen))]
    scored = score_columns(first, ["user_id", "item_id"], models, screen, names)
    return scored.select("user_id", "item_id", *names, mean_of(names).alias("pred"))


# -- end-to-end jobs ------------------------------------------------------------------

def _run(spark, tables_dir, settings: Settings | None = None, name: str = "predict") -> PredictionRun:
    settings = settings or Settings()
    out = _out(spark, tables_dir, name, settings.as_of.isoformat())
    return PredictionRun(spark, Inputs.from_folder(spark, tables_dir), out, settings)


def cascade_predict(spark, tables_dir):
    """Log, catalog and models to the predicted pairs, written as tab-separated text."""
    return _run(spark, tables_dir).run()


def single_model_predict(spark, tables_dir):
    run = _run(spark, tables_dir, name="predict_single")
    run.ingest()
    run.summarize()
    run.build_features()
    return run.run_single()


def write_predictions_query(spark, tables_dir):
    """The cascade result written to two paths; the lines read back from the first."""
    run = _run(spark, tables_dir, name="predict_copies")
    paths = [run.path("result_a"), run.path("result_b")]
    run.run(paths)
    return read_predictions(spark, paths[0])


def evaluate_predictions(spark, tables_dir):
    run = _run(spark, tables_dir, name="evaluate")
    predicted = run.run()
    actual = actual_purchases(run.inputs.log, run.inputs.target_items, run.settings.as_of)
    return evaluate(predicted, actual)


def backtest_previous_day(spark, tables_dir):
    settings = Settings().with_as_of(TRAINING_DAY)
    run = _run(spark, tables_dir, settings, name="backtest")
    predicted = run.run()
    actual = actual_purchases(run.inputs.log, run.inputs.target_items, settings.as_of)
    return evaluate(predicted, actual)


def candidate_recall(spark, tables_dir):
    """How many of the predicted day's catalog purchases the candidate pairs cover.

    One row: ``actual`` (distinct bought pairs), ``covered`` (those that are
    candidates) and ``recall``. It bounds the recall any model can reach with
    the candidate window.
    """
    settings = Settings()
    log = read_behavior_log(spark, tables_dir)
    catalog = _catalog(spark, tables_dir)
    actual = actual_purchases(log, catalog, settings.as_of).withColumn("_a", F.lit(1))
    cands = _features(spark, tables_dir, settings).candidate_pairs().select("user_id", "item_id")
    joined = actual.join(cands.withColumn("_c", F.lit(1)), ["user_id", "item_id"], "left")
    counts = joined.agg(F.count(F.lit(1)).cast("long").alias("actual"),
                        F.count("_c").cast("long").alias("covered"))
    return counts.select("actual", "covered",
                         F.when(F.col("actual") > 0, F.col("covered") / F.col("actual")).alias("recall"))


def training_sample_ids(spark, tables_dir):
    fs = _features(spark, tables_dir, Settings().with_as_of(TRAINING_DAY))
    pairs = fs.candidate_pairs()
    return pairs.select("user_id", "item_id",
                        F.concat(F.lit("train_"), F.col("user_id").cast("string"), F.lit("_"),
                                 F.col("item_id").cast("string")).alias("sample_id"))


def training_matrix_export(spark, tables_dir):
    """The training-day matrix with a text sample id instead of keys, in a seeded shuffled order."""
    from basketcast.plans.tables import export_training_matrix

    settings = Settings().with_as_of(TRAINING_DAY)
    ensembles = read_ensembles(spark, tables_dir)
    fs = _summed_features(spark, tables_dir, "training_inputs", settings)
    path = _out(spark, tables_dir, "training_matrix")
    return export_training_matrix(fs, feature_list(ensembles), path)
