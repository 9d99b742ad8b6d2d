"""Queries whose output is written tables: round trips against the single queries."""

from pyspark.sql import functions as F

from basketcast import schema
from basketcast.config import Settings
from basketcast.operators.events import clean_events
from basketcast.plans import queries as q
from basketcast.plans.shards import write_merged_tables, write_shard_summaries
from basketcast.session import dataset_key, work_dir
from basketcast.sources import read_behavior_log, read_table, read_target_items


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_feature_tables_are_the_feature_queries(spark, small):
    counts = {r.table: r.rows for r in q.feature_tables_build(spark, small).collect()}
    assert len(counts) == 21
    base = work_dir(spark, dataset_key(small), "feature_tables")
    for name in ("user_profile", "user_horizons", "item_profile", "item_decayed", "user_item_profile",
                 "user_item_decayed", "interaction_rank", "category_profile", "category_horizons",
                 "user_category_profile", "user_category_decayed"):
        written = spark.read.parquet(f"{base}/{name}")
        assert same_rows(written, getattr(q, name)(spark, small)), name
    recency = q.user_item_recency(spark, small)
    cart = spark.read.parquet(f"{base}/user_item_hours_since_cart")
    assert same_rows(cart, recency.where(F.col("ui_hours_since_cart").isNotNull())
                     .select("user_id", "item_id", "ui_hours_since_cart"))
    funnel = q.user_category_funnel(spark, small)
    gap = spark.read.parquet(f"{base}/user_category_view_to_buy_hours")
    assert same_rows(gap, funnel.select("user_id", "category_id", "uc_view_to_buy_hours"))


def test_full_matrix(spark, small):
    m = q.feature_matrix_build(spark, small)
    assert m.count() == q.candidate_pairs(spark, small).count()
    assert len(m.columns) > 500
    picked = m.select("user_id", "item_id", "u_d3_total", "ui_rank_total", "uc_converted_views")
    model = q.model_input_matrix(spark, small).select(*picked.columns)
    assert same_rows(picked, model)


def test_shard_partials_merge_to_the_candidates(spark, small):
    partial = q.shard_ingest(spark, small)
    merged = partial.groupBy("user_id", "item_id").agg(F.min("category_id").alias("category_id"))
    assert same_rows(merged, q.candidate_pairs(spark, small))
    base = work_dir(spark, dataset_key(small), "shards")
    counts = spark.read.parquet(f"{base}/user_daily_counts")
    whole = counts.groupBy("user_id", "day", "behavior").agg(F.sum("cnt").alias("cnt"))
    assert same_rows(whole, q.user_daily_counts(spark, small))


def test_training_export_order_is_repeatable(spark, small):
    first = [r.sample_id for r in q.training_matrix_export(spark, small).select("sample_id").collect()]
    second = [r.sample_id for r in q.training_matrix_export(spark, small).select("sample_id").collect()]
    assert first == second
    ids = {r.sample_id for r in q.training_sample_ids(spark, small).collect()}
    assert set(first) == ids and len(first) == len(ids)
    assert first != sorted(first)
    cols = q.training_matrix_export(spark, small).columns
    assert "user_id" not in cols and "item_id" not in cols


def test_merged_tables_do_not_depend_on_the_shards(spark, odd, tmp_path):
    """The same log under two shard layouts, one with a shard for each user and one with a single shard."""
    settings, catalog = Settings(), read_target_items(spark, odd)
    clean = clean_events(read_behavior_log(spark, odd), settings.as_of)
    merged = []
    for name, shard in (("users", F.pmod("user_id", F.lit(7))), ("one", F.lit(0))):
        write_shard_summaries(clean.withColumn("shard", shard.cast("int")), str(tmp_path / name / "shards"))
        saved = read_table(spark, str(tmp_path / name / "shards"), schema.DAILY_SUMMARY)
        merged.append(write_merged_tables(saved, catalog, str(tmp_path / name / "merged"), settings))
    assert same_rows(*merged)
    assert same_rows(merged[0], q.merge_shard_tables(spark, odd))
