"""Threshold search, result selection and tree scoring."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from basketcast.functions.timefmt import parse_log_hour
from basketcast.operators import scoring
from basketcast.operators.events import clean_events
from basketcast.operators.scoring import load_models, score_columns, screened_means
from basketcast.plans import queries as q
from basketcast.schema import BEHAVIOR_LOG, ENSEMBLE_NODES, ENSEMBLES
from basketcast.sources import read_ensemble_nodes, read_ensembles


def brute_force(scores, target, lo, hi, scale):
    best = None
    for i in range(lo, hi):
        t = i / scale
        count = sum(1 for s in scores if s > t)
        key = (abs(target - count), i)
        if best is None or key < best[0]:
            best = (key, t, count)
    return best[1], best[2]


def hand_model(spark):
    # The first split sends missing values to "yes", the second to "no".
    nodes = [(0, "a", 1.5, 1, 2, 1, None), (1, None, None, None, None, None, 0.25), (2, "b", 0.1, 3, 4, 4, None),
             (3, None, None, None, None, None, 1.5), (4, None, None, None, None, None, -0.5)]
    return load_models(spark.createDataFrame([(7, "cascade", 0.5, ["a", "b"])], ENSEMBLES),
                       spark.createDataFrame([(7, 0, *n) for n in nodes], ENSEMBLE_NODES))


def test_hand_model(spark):
    nan = float("nan")
    rows = [(1, None, 0.0), (2, 1.0, None), (3, 2.0, 0.05), (4, 2.0, 0.2), (5, 2.0, None), (6, nan, nan)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    # NaN is a value, not a missing one: it is below no split.
    expected = {1: 0.75, 2: 0.75, 3: 2.0, 4: 0.0, 5: 0.0, 6: 0.0}
    assert {r.id: r.s for r in score_columns(df, ["id"], hand_model(spark), [7], ["s"]).collect()} == expected
    kept = screened_means(df, ["id"], hand_model(spark), [7], 0.5, [7]).collect()
    assert {r.id: (r.screen_score, r.score) for r in kept} == {i: (s, s) for i, s in expected.items() if s > 0.5}


def test_float_rounding_of_inputs(spark):
    # 0.1 as a 32-bit float is slightly above 0.1, so it is not below a split of 0.1.
    df = spark.createDataFrame([(1, 2.0, 0.1)], "id long, a double, b double")
    assert score_columns(df, ["id"], hand_model(spark), [7], ["s"]).collect()[0].s == 0.0


def walk(tree, row):
    node = tree[0]
    while node.feature is not None:
        x = row[node.feature]
        node = tree[node.missing_id if x is None else node.yes_id if float(np.float32(x)) < node.split else node.no_id]
    return node.leaf


def test_scores_depend_neither_on_batches_nor_on_tree_ranges(spark, small, monkeypatch):
    """Leaves that are no binary fractions show any change in the order of addition."""
    rng = random.Random(3)
    nodes = [Row(**r.asDict() | {"leaf": None if r.leaf is None else r.leaf + rng.random()})
             for r in read_ensemble_nodes(spark, small).dropDuplicates(["model_id", "tree_id", "node_id"]).collect()]
    ensembles, trees = read_ensembles(spark, small), {}
    for n in nodes:
        trees.setdefault(n.model_id, {}).setdefault(n.tree_id, {})[n.node_id] = n
    models = load_models(ensembles, spark.createDataFrame(nodes, ENSEMBLE_NODES))
    names = models.features
    draw = lambda: rng.choice([None, float("nan"), rng.uniform(-1, 200), rng.uniform(-1, 200)])
    rows = [(i, *(draw() for _ in names)) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, " + ", ".join(f"{n} double" for n in names))
    expected = {}
    for row in rows:
        values = dict(zip(["id", *names], row))
        for m, base in models.base.items():
            total = base
            for t in sorted(trees[m]):
                total += walk(trees[m][t], values)
            expected[row[0], m] = total
    ids = sorted(models.base)
    for batch, tree_range in ((7, 500), (10_000, 1)):
        monkeypatch.setattr(scoring, "TREES", tree_range)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        try:
            got = {(r["id"], m): r[f"score_{m}"] for r in score_columns(df, ["id"], models, ids).collect() for m in ids}
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        assert got == expected


def test_hours_end_with_the_text(spark):
    df = spark.createDataFrame([("2014-12-18 10",), ("2014-12-18 10\n",), (" 2014-12-18 10 ",)], "t string")
    assert [r[0] is None for r in df.select(parse_log_hour(F.col("t"))).collect()] == [False, True, False]


@pytest.mark.parametrize("rows", ["behavior_type = 1 AND time_text = '2014-12-17 10' AND item_category IS NOT NULL",
                                  "behavior_type NOT BETWEEN 1 AND 4 OR time_text LIKE '%/%'"])
def test_logs_without_bad_or_good_rows(spark, small, tmp_path, rows):
    spark.read.parquet(f"{small}/behavior_log.parquet").where(rows).write.parquet(str(tmp_path / "behavior_log.parquet"))
    for name in ("target_items", "ensembles", "ensemble_nodes"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    good, bad = (f(spark, str(tmp_path)).count() for f in (q.ingest_behavior_log, q.quarantine_invalid_rows))
    assert (good == 0) != (bad == 0) and q.merge_shard_summaries(spark, str(tmp_path)).count() <= good


def test_hour_texts_are_read_once_a_row(spark):
    log = spark.createDataFrame([(1, 2, 1, None, 3, "2014-12-18 10", 0)], BEHAVIOR_LOG)
    rows = clean_events(log, dt.date(2014, 12, 19))
    assert rows.first().event_time == dt.datetime(2014, 12, 18, 10)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("make_timestamp") == 1


@pytest.mark.parametrize("splits", [3, 300])
def test_trees_with_a_way_of_their_own_for_missing_values(spark, splits):
    """A chain of splits, with up to 602 leaves: value v ends at leaf v, a missing one at the first split's third way."""
    nodes = [(0, "a", 1.0, 1, 2, 3, None), (1, None, None, None, None, None, 0.0), (3, None, None, None, None, None, -1.0)]
    for i in range(1, splits):
        nodes += [(3 * i - 1, "a", i + 1.0, 3 * i + 1, 3 * i + 2, 3 * i + 3, None),
                  (3 * i + 1, None, None, None, None, None, float(i)), (3 * i + 3, None, None, None, None, None, -2.0)]
    nodes.append((3 * splits - 1, None, None, None, None, None, float(splits)))
    models = load_models(spark.createDataFrame([(7, "cascade", 0.0, ["a"])], ENSEMBLES),
                         spark.createDataFrame([(7, 0, *n) for n in nodes], ENSEMBLE_NODES))
    df = spark.createDataFrame([(i, float(i)) for i in range(splits + 1)] + [(-1, None)], "id long, a double")
    assert all(r.s == r.id for r in score_columns(df, ["id"], models, [7], ["s"]).collect())
