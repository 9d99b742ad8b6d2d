"""The analyses agree with the single queries that they repeat or split up."""

import datetime as dt

from pyspark.sql import functions as F

from basketcast.operators.events import clean_events
from basketcast.operators.scope import scope_to_items
from basketcast.plans import analysis, queries
from basketcast.sources import read_behavior_log, read_target_items


def test_sweep_and_losses_agree_with_the_backtest(spark, small):
    sweep = {r["predicted_day"]: r for r in analysis.backtest_window_sweep(spark, small).collect()}
    assert sorted(sweep) == analysis.WEEK
    assert tuple(sweep[analysis.WEEK[-1]])[1:] == tuple(queries.backtest_previous_day(spark, small).first())
    stages = analysis.purchase_loss_stages(spark, small)
    losses = (stages.groupBy("predicted_day")
              .agg(F.count("*").alias("n"), F.sum((F.col("stage") == "predicted").cast("int")).alias("hits")).collect())
    for row in losses:
        if row["predicted_day"] in sweep:
            assert (row["n"], row["hits"]) == (sweep[row["predicted_day"]]["actual"], sweep[row["predicted_day"]]["hits"])
    assert not any("/summary/" in file for file in stages.inputFiles())  # the pairs' own history is enough
    end = analysis.PREDICTED_DAY + dt.timedelta(days=1)
    events = scope_to_items(clean_events(read_behavior_log(spark, small), end), read_target_items(spark, small), fanout=False)
    active = {}
    for r in events.select("user_id", "item_id", "day").distinct().collect():
        active.setdefault((r["user_id"], r["item_id"]), []).append(r["day"])
    for r in stages.collect():
        ages = [(r["predicted_day"] - day).days for day in active[r["user_id"], r["item_id"]] if day < r["predicted_day"]]
        assert (r["stage"] == "new", r["stage"] == "stale") == (not ages, bool(ages) and min(ages) > 5)


def test_drift_of_the_predicted_day(spark, small):
    matrix = queries.model_input_matrix(spark, small).toPandas()
    rows = [r for r in analysis.feature_drift_by_day(spark, small).collect()
            if r["predicted_day"] == analysis.PREDICTED_DAY]
    assert [r["feature"] for r in rows] == list(matrix.columns[2:])
    for r in rows:
        values = matrix[r["feature"]].astype(float)
        assert (r["pairs"], r["present"]) == (len(matrix), values.count())
        assert r["mean"] is None or abs(r["mean"] - values.mean()) <= 1e-9 * abs(r["mean"]) or r["mean"] == values.mean()


def test_ablation_tradeoff_and_replacement(spark, small):
    whole = tuple(queries.evaluate_predictions(spark, small).first())
    runs = {r["removed"]: tuple(r)[2:] for r in analysis.feature_grain_ablation(spark, small).collect()}
    assert len(runs) == 6 and runs["none"] == whole
    steps = analysis.threshold_tradeoff(spark, small).orderBy("grid_step").collect()
    assert len(steps) == 2000 and whole in {tuple(r)[2:8] for r in steps}
    f1 = [r["f1"] or 0 for r in steps]
    assert [r["grid_step"] for r in steps if r["best"]] == ([500 + f1.index(max(f1))] if max(f1) else [])
    means = {(r[0], r[1]): r[2] for r in queries.ensemble_mean(spark, small).collect()}
    replaced = analysis.replace_model_scores(spark, small).collect()
    assert {(r[0], r[1]): r[2] for r in replaced} == means
