"""Feature values on the hand-made fixture, worked out from the definitions."""

from dataclasses import replace

import pytest

from basketcast.config import Settings
from basketcast.operators.events import clean_events, quarantined_rows
from basketcast.operators.featureset import FeatureSet
from golden import AS_OF, frames


@pytest.fixture(scope="module")
def inputs(spark):
    return frames(spark)


def feature_set(inputs, **overrides):
    log, catalog = inputs
    settings = replace(Settings(as_of=AS_OF), **overrides)
    return FeatureSet(clean_events(log, AS_OF), catalog, settings)


def by_key(df, n_keys):
    return {tuple(r[:n_keys]): r for r in df.collect()}


def test_validation_splits_the_log(inputs):
    log, _ = inputs
    clean = clean_events(log, AS_OF)
    bad = quarantined_rows(log, AS_OF)
    assert clean.count() == 10
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["after_as_of", "behavior", "category", "time", "time"]
    assert clean.count() + bad.count() == log.count()


def test_candidates(inputs):
    fs = feature_set(inputs)
    pairs = {(r.user_id, r.item_id): r.category_id for r in fs.candidate_pairs().collect()}
    assert pairs == {(1, 10): 100, (1, 11): 100, (2, 20): 200, (3, 20): 200}
    cats = {(r.user_id, r.category_id) for r in fs.candidate_categories().collect()}
    assert cats == {(1, 100), (2, 200), (3, 200)}


def test_user_profile_lag(inputs):
    lagged = by_key(feature_set(inputs).user_profile(), 1)
    assert [lagged[(1,)][f"u_{m}"] for m in ("view", "fav", "cart", "buy")] == [3, 0, 0, 1]
    assert [lagged[(2,)][f"u_{m}"] for m in ("view", "fav", "cart", "buy")] == [1, 1, 0, 1]
    assert (3,) not in lagged
    full = by_key(feature_set(inputs, user_profile_lag=0).user_profile(), 1)
    assert [full[(1,)][f"u_{m}"] for m in ("view", "fav", "cart", "buy")] == [4, 0, 1, 1]
    assert [full[(3,)][f"u_{m}"] for m in ("view", "fav", "cart", "buy")] == [0, 0, 1, 0]


def test_user_item_profile_and_fanout(inputs):
    plain = by_key(feature_set(inputs, catalog_fanout=False).user_item_profile(), 2)
    assert (plain[(1, 10)].ui_view, plain[(1, 10)].ui_cart) == (2, 1)
    fanned = by_key(feature_set(inputs).user_item_profile(), 2)
    assert (fanned[(1, 10)].ui_view, fanned[(1, 10)].ui_cart) == (4, 2)
    r = fanned[(1, 11)]
    assert (r.ui_buy_per_view, r.ui_intent_per_view, r.ui_buy_per_intent) == (1.0, None, 1.0)


def test_user_item_decayed(inputs):
    plain = by_key(feature_set(inputs, catalog_fanout=False).user_item_decayed(), 2)[(1, 10)]
    assert plain.ui_d10_view == pytest.approx(0.6)
    assert plain.ui_d10_cart == pytest.approx(0.5)
    assert plain.ui_d10_total == pytest.approx(1.1)
    fanned = by_key(feature_set(inputs).user_item_decayed(), 2)[(1, 10)]
    assert fanned.ui_d10_view == pytest.approx(1.2)


def test_user_horizons(inputs):
    rows = by_key(feature_set(inputs).user_horizons(), 2)
    r = rows[(3, 1)]
    assert r.u_cart == pytest.approx(0.5)
    assert r.u_buy_per_view == 0.0
    assert r.u_intent_per_view == 1.0
    assert sum(1 for k in rows if k[0] == 3) == 10


def test_user_item_recency(inputs):
    r = by_key(feature_set(inputs).user_item_recency(), 2)[(1, 10)]
    assert (r.ui_hours_since_view, r.ui_hours_since_cart) == (4.0, 3.0)
    assert (r.ui_hours_since_fav, r.ui_hours_since_buy) == (None, None)


def test_user_category_funnel(inputs):
    rows = by_key(feature_set(inputs).user_category_funnel(), 2)
    assert rows[(1, 100)].uc_view_to_buy_hours == 145.0
    assert rows[(1, 100)].uc_converted_views == 3
    assert (2, 200) not in rows
    strict = by_key(feature_set(inputs).user_category_funnel(before_buy_only=True), 2)
    assert strict[(1, 100)].uc_converted_views == 1


def test_interaction_rank(inputs):
    rows = by_key(feature_set(inputs).interaction_rank(), 2)
    assert rows[(1, 10)].ui_rank_total == 1.0
    assert rows[(1, 30)].ui_rank_total == 2.0
    assert rows[(1, 11)].ui_rank_total == 3.5
    assert rows[(1, 12)].ui_rank_total == 3.5
    assert rows[(1, 10)].ui_rank_cart == 1.0
    assert rows[(1, 11)].ui_rank_cart is None


def test_matrix_rows_and_unknown_name(inputs):
    fs = feature_set(inputs)
    m = fs.matrix(["u_view", "ui_rank_total", "uc_view_to_buy_hours", "ui_over_u_d10_view"])
    assert m.count() == 4
    assert m.select("user_id", "item_id").distinct().count() == 4
    with pytest.raises(ValueError):
        fs.matrix(["no_such_feature"])
