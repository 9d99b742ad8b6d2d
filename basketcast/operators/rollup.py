"""Model inputs of several predicted days from one summary, rolled up once.

A day's features are sums over the whole history before it, so days that each
read the summary repeat nearly the same work. Here the summary is first written
as one table for each grain, with a row for each key, day and behaviour. Days
too old to have an age of their own on any predicted day become one, and of the
user-category pairs only those of candidates stay. Each predicted day then adds
up these shorter tables. The interest of users in items is summed for all days
in one pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.config import Settings
from basketcast.functions import decay_scale
from basketcast.operators.featureset import CATEGORY, ITEM, USER, USER_CATEGORY, USER_ITEM, FeatureSet, interest_ranks
from basketcast.operators.grains import GrainSpec
from basketcast.operators.scope import trailing_window


class RolledUpFeatures(FeatureSet):
    """A feature set for the model inputs, which reads each grain's history from its own table."""

    def __init__(self, summary: DataFrame, tables: dict[tuple[str, ...], DataFrame], target_items: DataFrame,
                 interest: DataFrame, settings: Settings):
        super().__init__(summary, target_items, settings, stored=True)
        self.tables = tables
        self.interest = interest

    def _spec(self, keys: tuple[str, ...], **kw) -> GrainSpec:
        """Decayed sums straight from the rows: summing each age apart takes many times longer."""
        return super()._spec(keys, decays=((self.settings.decay_days, self.settings.decay_k), (5, 2)), **kw)

    def history(self, keys: tuple[str, ...]) -> DataFrame:
        return self.tables[keys]

    @cached_property
    def ranks(self) -> DataFrame:
        pairs = trailing_window(self.history(USER_ITEM), self.settings.as_of, self.settings.candidate_days)
        total, cart = interest_columns(self.settings.as_of)
        scores = self.interest.select(*USER_ITEM, F.col(total).alias("_s_total"), F.col(cart).alias("_s_cart"))
        return interest_ranks(scores, self.settings, pairs.select(*USER_ITEM).distinct())


def interest_columns(day: dt.date) -> tuple[str, str]:
    return f"total_{day:%Y%m%d}", f"cart_{day:%Y%m%d}"


def interest_by_day(summary: DataFrame, days: Sequence[dt.date], settings: Settings) -> DataFrame:
    """The decayed interest of each user in each item, overall and in the cart, as of each of the days."""
    first, last = min(days), max(days)
    scale, exprs = decay_scale(settings.rank_days, settings.rank_k), []
    for day in days:
        age = f"(_age - {(last - day).days})"
        score = f"cnt * ({scale} DIV (1 + {settings.rank_k} * {age}))"
        active = f"{age} BETWEEN 1 AND {settings.rank_days}"
        for name, condition in zip(interest_columns(day), (active, f"behavior = 3 AND {active}")):
            exprs.append(F.expr(f"CAST(sum(CASE WHEN {condition} THEN {score} END) AS BIGINT)").alias(name))
    rows = trailing_window(summary, last, (last - first).days + settings.rank_days)
    return rows.withColumn("_age", F.datediff(F.lit(last), "day")).groupBy(*USER_ITEM).agg(*exprs)


def roll_up(summary: DataFrame, target_items: DataFrame, days: Sequence[dt.date], settings: Settings,
            keep: Callable[[DataFrame, str], DataFrame]) -> Callable[[dt.date], RolledUpFeatures]:
    """Prepare the features of ``days``; the result gives those of one of them.

    ``summary`` is a written daily summary and ``keep`` writes a table under a
    name and returns it as read back.
    """
    base = FeatureSet(summary, target_items, settings.with_as_of(min(days)), stored=True)
    first, last = min(days), max(days)
    oldest = max(base.age_days, settings.candidate_days, settings.user_profile_lag) + 1

    def daily(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        day = F.greatest("day", F.lit(first - dt.timedelta(days=oldest)))
        return (rows.withColumn("day", day).groupBy(*keys, "day", "behavior")
                .agg(F.sum("cnt").cast("long").alias("cnt"), F.min("first_time").alias("first_time"),
                     F.max("last_time").alias("last_time")))

    pairs = keep(daily(base.item_rows, [*USER_ITEM, "category_id"]), "user_item")
    recent = trailing_window(pairs, last, (last - first).days + settings.candidate_days)
    wanted = base.category_rows.join(recent.select(*USER_CATEGORY).distinct(), list(USER_CATEGORY), "left_semi")
    tables = {USER_ITEM: pairs, ITEM: keep(daily(pairs, ITEM), "item"), USER: keep(daily(summary, USER), "user"),
              CATEGORY: keep(daily(base.category_rows, CATEGORY), "category"),
              USER_CATEGORY: keep(daily(wanted, USER_CATEGORY), "user_category")}
    interest = keep(interest_by_day(summary, days, settings), "interest")
    return lambda day: RolledUpFeatures(summary, tables, target_items, interest, settings.with_as_of(day))
