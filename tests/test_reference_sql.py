"""Every library query against its DuckDB statement, on the small and the odd tables.

The odd tables hold nulls, repeated rows and repeated keys.
"""

import pytest

from basketcast.plans import queries as q
from basketcast.plans.reference_sql import reference_sql
from compare import compare, duck_connection

# Queries implemented in the library (the incremental ones need arrival files; they are tested elsewhere).
LIBRARY_QUERIES = {
    "write_predictions": q.write_predictions_query,
}
for _name in reference_sql():
    if _name not in LIBRARY_QUERIES and hasattr(q, _name):
        LIBRARY_QUERIES[_name] = getattr(q, _name)

# Queries that score with the models; the odd tables hold malformed trees, which are refused.
MODEL_QUERIES = {"write_predictions", "evaluate_predictions", "backtest_previous_day", "single_model_predict",
                  "score_preview", "prescreen", "cascade_predict",
                 "score_model", "ensemble_mean"}
FAST = [n for n in LIBRARY_QUERIES if n not in MODEL_QUERIES]


@pytest.mark.parametrize("name", sorted(LIBRARY_QUERIES))
def test_small_tables(spark, small, name):
    ok, detail = compare(LIBRARY_QUERIES[name](spark, small), duck_connection(small), reference_sql()[name])
    assert ok, detail


@pytest.mark.parametrize("name", sorted(FAST))
def test_odd_tables(spark, odd, name):
    ok, detail = compare(LIBRARY_QUERIES[name](spark, odd), duck_connection(odd), reference_sql()[name])
    assert ok, detail


def test_malformed_models_are_refused(spark, odd):
    with pytest.raises(ValueError, match="malformed trees"):
        q.score_model(spark, odd)
