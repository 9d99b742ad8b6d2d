"""Properties that hold on any input: ranks, windows, shards, round trips and plans."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketcast import schema
from basketcast.config import PREDICTED_DAY
from basketcast.operators.events import clean_events, quarantined_rows
from basketcast.operators.summary import merge_partial_counts
from basketcast.plans import queries as q
from basketcast.sources import (read_behavior_log, read_behavior_tsv, read_predictions, read_target_items_tsv,
                                write_behavior_tsv, write_predictions, write_target_items_tsv)
from basketcast.sources.ordered import read_in_order, write_in_order


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_rank_sums(spark, medium, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        ranks = q.interaction_rank(spark, medium).checkpoint()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    per_user = ranks.groupBy("user_id").agg(F.count(F.lit(1)).alias("m"), F.sum("ui_rank_total").alias("s"))
    bad = per_user.where(F.col("s") != F.col("m") * (F.col("m") + 1) / 2)
    assert bad.count() == 0
    carts = ranks.where(F.col("ui_rank_cart").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("m"), F.sum("ui_rank_cart").alias("s"))
    assert carts.where(F.col("s") != F.col("m") * (F.col("m") + 1) / 2).count() == 0


def test_ranks_are_the_same_for_any_range_width(spark, small):
    from basketcast.operators.ranking import average_rank

    # Made-up scores for the test, with many ties and one group far larger than the other.
    rows = [(1, i, s) for i, s in enumerate([5, 5, 3, 9, 9, 9, 1, 5, 3, 2] * 20)] + [(2, 0, 1)]
    df = spark.createDataFrame(rows, "g long, item long, s long")
    for width in (1, 3, 16):
        ranked = {(r.g, r.item): r.r for r in average_rank(df, "g", "s", "r", width).collect()}
        for g, item, s in rows:
            higher = sum(1 for gg, _, ss in rows if gg == g and ss > s)
            equal = sum(1 for gg, _, ss in rows if gg == g and ss == s)
            assert ranked[(g, item)] == higher + (equal + 1) / 2


def test_nothing_at_or_after_as_of(spark, medium):
    for df in (q.trailing_window(spark, medium), q.scope_to_items(spark, medium)):
        assert df.where(F.col("day") >= F.lit(PREDICTED_DAY)).count() == 0
    assert q.trailing_window(spark, medium).agg(F.min("day")).first()[0] == dt.date(2014, 12, 14)


def test_merged_shards_equal_the_whole(spark, medium):
    merged = q.merge_shard_summaries(spark, medium).select("user_id", "day", "behavior", "cnt")
    whole = q.user_daily_counts(spark, medium)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0
    # Re-sharding the same events does not change the merge.
    clean = clean_events(read_behavior_log(spark, medium), PREDICTED_DAY)
    reshard = clean.withColumn("shard", (F.col("user_id") % 7).cast("int"))
    partial = reshard.groupBy("shard", "user_id", "day", "behavior").agg(F.count(F.lit(1)).alias("cnt"))
    remerged = merge_partial_counts(partial, ["user_id", "day", "behavior"]).select(
        "user_id", "day", "behavior", "cnt")
    assert remerged.exceptAll(whole).count() == 0 and whole.exceptAll(remerged).count() == 0


def test_summary_counts_every_clean_event(spark, small):
    summary = q.daily_summary_build(spark, small)
    clean = q.ingest_behavior_log(spark, small)
    assert summary.agg(F.sum("cnt")).first()[0] == clean.count()
    quarantined = q.quarantine_invalid_rows(spark, small)
    assert clean.count() + quarantined.count() == read_behavior_log(spark, small).count()


def test_one_matrix_row_per_candidate(spark, small):
    m = q.model_input_matrix(spark, small)
    c = q.candidate_pairs(spark, small)
    assert m.count() == c.count() == m.select("user_id", "item_id").distinct().count()


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_tsv_keeps_every_value(spark, small, tmp_path):
    """Made-up places that would break a plain reader, beside the log's own rows."""
    odd = ["", " ", '"ab', 'a"b"', "a\tb", "a\nb\r\n", "\r", "\\", "\\t", "\\\\n", "\\e", "é\u2028x", None, "#", "x" * 9000]
    log = read_behavior_log(spark, small)
    rows = spark.createDataFrame([(i, i, 1, v, 5, "2014-12-18 10", 3 + i % 9) for i, v in enumerate(odd)], log.schema)
    log = log.unionByName(rows)
    write_behavior_tsv(log, str(tmp_path / "log"))
    back = read_behavior_tsv(spark, [str(tmp_path / "log")])
    assert same_rows(back, log)
    items = rows.select("item_id", F.col("user_geohash").alias("item_geohash"), "item_category")
    write_target_items_tsv(items, str(tmp_path / "items"))
    assert same_rows(read_target_items_tsv(spark, str(tmp_path / "items")), items)


def test_shard_numbers_come_from_file_names_in_one_scan(spark, tmp_path):
    """Made-up lines, among them some that are cut short or not numbers."""
    for name in ("user_log_v2_0.txt", "user_log_v2_11.txt", "2014/part3.tsv"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text('1\t2\t1\t"ab\t7\t2014-12-18 10\r\n1\t2\n\nx\t2\t1\t\t7\t2014-12-18 10\n')
    back = read_behavior_tsv(spark, [str(tmp_path)])
    clean = clean_events(back, PREDICTED_DAY)
    assert sorted((r.shard, r.user_id, r.category_id) for r in clean.collect()) == [(0, 1, 7), (3, 1, 7), (11, 1, 7)]
    assert back.count() == 12 and quarantined_rows(back, PREDICTED_DAY).count() == 9
    assert _plan(back).count("FileScan") == 1


def test_ordered_export_spreads_a_heavy_user_over_files(spark, tmp_path):
    rows = spark.range(5000).select(F.when(F.col("id") < 4000, 7).otherwise(F.col("id")).alias("user_id"),
                                    (F.col("id") * 37 % 5000).alias("item_id"))
    path = str(tmp_path / "lines")
    for rows_per_file in (600, 10 ** 6, 900):  # the last one replaces the others
        write_in_order(rows, [F.col("user_id"), F.col("item_id").desc()], ["user_id", "item_id"], path, rows_per_file)
        got = [tuple(r) for r in read_in_order(spark, path, rows.schema).orderBy("line").collect()]
        want = sorted((tuple(r) for r in rows.collect()), key=lambda r: (r[0], -r[1]))
        assert got == [(*r, i + 1) for i, r in enumerate(want)]
    files = sorted((tmp_path / "lines").glob("part-*"))
    assert "".join(f.read_text() for f in files) == "".join(f"{u}\t{i}\n" for u, i in want)
    assert sum(f.read_text().startswith("7\t") for f in files) > 1


def test_predictions_round_trip(spark, tmp_path):
    # Made-up pairs for the test; the last one has ids as long as the log's.
    pairs = spark.createDataFrame([(1, 10), (2, 20), (10342874904, 1006617588918)], "user_id long, item_id long")
    paths = [str(tmp_path / "a"), str(tmp_path / "b")]
    write_predictions(pairs, paths)
    write_predictions(pairs, paths)  # replaces, never appends
    for p in paths:
        back = read_predictions(spark, p)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, pairs.collect()))
    lines = sorted(open(f).read() for f in (tmp_path / "a").glob("part-*"))
    assert "10342874904\t1006617588918\n" in "".join(lines)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plans_stay_in_the_jvm(spark, small):
    plan = _plan(q.model_input_matrix(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PythonUDF" not in plan


def test_matrix_reads_the_log_only_to_summarise_it(spark, small):
    plan = _plan(q.model_input_matrix(spark, small))
    assert "model_inputs/summary" in plan and "behavior_log" not in plan


def test_scans_are_pruned(spark, small):
    df = q.user_daily_counts(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "user_geohash" not in text.split("ReadSchema")[1].split("\n")[0]


def test_fixed_schemas(spark, small):
    clean = q.ingest_behavior_log(spark, small)
    assert clean.schema == schema.CLEAN_EVENTS
    summary = q.feature_table_io(spark, small)
    assert [(f.name, f.dataType) for f in summary.schema] == [(f.name, f.dataType) for f in schema.DAILY_SUMMARY]
