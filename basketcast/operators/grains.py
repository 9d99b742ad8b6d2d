"""Fused per-grain aggregates.

Every feature of a grain (user, item, category, user-item, user-category) is a
function of a handful of conditional sums, minima and maxima over the grain's
summary rows. One ``groupBy`` per grain computes them all, so a grain costs
one shuffle of map-side combined partials, whatever number of features it
feeds:

* profile counts per behaviour, leaving out the last ``profile_lag`` days;
* counts per behaviour and age for ages 1..``age_days`` (decayed counts and
  every horizon are weighted sums of these);
* the last hour per behaviour (recency);
* the first view and first buy hour and the view count (funnel);
* whether the key was active in the candidate window, and its smallest
  category there (candidate pairs).

The feature tables are projections of the aggregate (:mod:`features`).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.config import BEHAVIORS
from basketcast.functions.measures import decay_scale
from basketcast.functions.sqltext import sql_over


@dataclass(frozen=True)
class GrainSpec:
    """What one grain aggregate computes."""

    keys: tuple[str, ...]
    profile_lag: int = 0
    age_days: int = 10
    recency: bool = False
    funnel: bool = False
    candidate_days: int = 0
    #: Decays (days, k) to sum up directly, for readers that need no count of each age.
    decays: tuple[tuple[int, int], ...] = ()


def count_col(behavior: int, age: int) -> str:
    return f"_n{behavior}_{age}"


def decayed_col(behavior: int, days: int, k: int) -> str:
    return f"_w{behavior}_{days}_{k}"


def profile_col(behavior: int) -> str:
    return f"_p{behavior}"


def last_col(behavior: int) -> str:
    return f"_last{behavior}"


def grain_aggregate(rows: DataFrame, spec: GrainSpec, as_of: dt.date) -> DataFrame:
    """One row per key of ``spec.keys`` with the internal sums of the grain.

    ``rows`` are summary rows (``cnt``, ``first_time``, ``last_time``); rows on
    or after ``as_of`` are ignored, so a summary built for a later day can be
    reused for an earlier one. The conditional aggregates are written as SQL
    expressions: one plan node per column, all inside one hash aggregate.
    """
    day = f"DATE'{as_of.isoformat()}'"
    lag = spec.profile_lag
    exprs = [f"CAST(sum(CASE WHEN _age > {lag} THEN cnt END) AS BIGINT) AS _p_rows"]
    for code in BEHAVIORS:
        exprs.append(f"CAST(sum(CASE WHEN behavior = {code} AND _age > {lag} THEN cnt END) AS BIGINT) "
                     f"AS {profile_col(code)}")
    for code in BEHAVIORS:
        for a in range(1, spec.age_days + 1):
            exprs.append(f"CAST(sum(CASE WHEN behavior = {code} AND _age = {a} THEN cnt END) AS BIGINT) "
                         f"AS {count_col(code, a)}")
    if spec.recency:
        for code in BEHAVIORS:
            exprs.append(f"max(CASE WHEN behavior = {code} THEN last_time END) AS {last_col(code)}")
        exprs.append("max(last_time) AS _last_any")
    if spec.funnel:
        exprs.append("min(CASE WHEN behavior = 1 THEN first_time END) AS _first_view")
        exprs.append("min(CASE WHEN behavior = 4 THEN first_time END) AS _first_buy")
    if spec.candidate_days:
        exprs.append(f"max(_age <= {spec.candidate_days}) AS _active")
        if "category_id" not in spec.keys:
            exprs.append(f"min(CASE WHEN _age <= {spec.candidate_days} THEN category_id END) AS _window_category")
    weights = []
    for days, k in spec.decays:
        weights.append(f", CASE WHEN _age <= {days} THEN {decay_scale(days, k)} DIV (1 + {k} * _age) END AS _weight_{days}_{k}")
        exprs += [f"CAST(sum(CASE WHEN behavior = {code} THEN cnt * _weight_{days}_{k} END) AS BIGINT) "
                  f"AS {decayed_col(code, days, k)}" for code in BEHAVIORS]
    if spec.decays:
        exprs.append("min(_age) AS _youngest")
    keys = ", ".join(spec.keys)
    return sql_over(rows, f"SELECT {keys}, {', '.join(exprs)} FROM (SELECT *{''.join(weights)} FROM "
                          f"(SELECT *, datediff({day}, day) AS _age FROM {{src}} WHERE day < {day})) "
                          f"GROUP BY {keys}")


def zero_sql(name: str) -> str:
    return f"coalesce({name}, 0)"


def zero(c: Column | str) -> Column:
    if isinstance(c, str):
        return F.expr(f"CAST({zero_sql(c)} AS BIGINT)")
    return F.coalesce(c, F.lit(0)).cast("long")


def weighted_sum_sql(behavior: int, weights: dict[int, int]) -> str:
    return " + ".join(f"{zero_sql(count_col(behavior, a))} * {w}" for a, w in sorted(weights.items()))
