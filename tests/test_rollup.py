"""Features of several days from shared tables equal those that each day works out alone."""

import datetime as dt

import pytest

from basketcast import schema
from basketcast.config import PREDICTED_DAY, Settings
from basketcast.operators.featureset import FeatureSet
from basketcast.operators.rollup import roll_up


@pytest.fixture(scope="module")
def summary(spark):
    """Four weeks of made-up activity; user 1 changes an item's category, user 4 stops early."""
    rows = []
    for n in range(400):
        day = PREDICTED_DAY - dt.timedelta(days=1 + n * 5 % 28)
        user, item = n % 5, n * 3 % 11
        if user == 4 and day > PREDICTED_DAY - dt.timedelta(days=9):
            continue
        hour = dt.datetime.combine(day, dt.time(n % 24))
        rows.append((user, item, item % 3 + (n % 2 if user == 1 else 0), day, 1 + n * n % 4, 1 + n % 3, hour, hour))
    return spark.createDataFrame(rows, schema.DAILY_SUMMARY)


def test_shared_history_gives_each_days_features(spark, summary):
    catalog = spark.createDataFrame([(i, None, i % 3) for i in [0, 1, 2, 3, 3, 4, 7]], schema.TARGET_ITEMS)
    days, written = [PREDICTED_DAY - dt.timedelta(days=n) for n in (4, 1)], []
    features = roll_up(summary, catalog, days, Settings(), lambda df, name: written.append(name) or df.localCheckpoint())
    assert len(written) == 6  # the history is added up for these tables, not again for each day
    names = ["ui_view", "ui_rank_total", "ui_rank_cart", "u_view", "u_d3_total", "u_hours_since_any", "uc_d10_total",
             "uc_view_to_buy_hours", "i_total", "i_d10_buy", "c_d3_total", "ui_hours_since_buy", "ui_d5_k2_cart"]
    for day in days:
        settings = Settings().with_as_of(day)
        order = lambda df: sorted(map(repr, df.collect()))
        expected = order(FeatureSet(summary, catalog, settings, stored=True).matrix(names))
        assert expected and order(features(day).matrix(names)) == expected
