"""All features of one prediction day, built lazily from summary rows.

:class:`FeatureSet` holds the five grain aggregates and the interaction ranks
as DataFrames (nothing runs until an action). Feature tables and the model
input matrix are projections and joins of these, so a matrix that uses a few
features only computes the grains it names.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.config import BEHAVIORS, Settings
from basketcast.functions import decay_weights
from basketcast.functions.measures import COUNT_MEASURES, PROFILE_MEASURES, decay_scale
from basketcast.operators import features as feat
from basketcast.functions.sqltext import sql_over
from basketcast.operators.grains import GrainSpec, grain_aggregate
from basketcast.operators.ranking import average_rank
from basketcast.operators.scope import scope_to_categories, trailing_window, weighted_scope_to_items
from basketcast.operators.summary import as_summary_rows

USER = ("user_id",)
ITEM = ("item_id",)
CATEGORY = ("category_id",)
USER_ITEM = ("user_id", "item_id")
USER_CATEGORY = ("user_id", "category_id")


def interest_scores(rows: DataFrame, settings: Settings) -> DataFrame:
    """``_s_total`` and ``_s_cart``: decayed interest of each user in each item of the last days.

    The scores are whole multiples of one fraction, so equal interest is an exact tie.
    """
    days, k = settings.rank_days, settings.rank_k
    weights = decay_weights(days, k)
    window = trailing_window(rows, settings.as_of, days)
    age = F.datediff(F.lit(settings.as_of).cast("date"), F.col("day"))
    case = " ".join(f"WHEN {a} THEN {w}" for a, w in sorted(weights.items()))
    weighted = window.withColumn("_w", F.expr(f"cnt * CASE datediff(DATE'{settings.as_of.isoformat()}', day) "
                                              f"{case} ELSE 0 END"))
    return (weighted.groupBy(*USER_ITEM)
            .agg(F.expr("CAST(sum(_w) AS BIGINT)").alias("_s_total"),
                 F.expr("CAST(sum(CASE WHEN behavior = 3 THEN _w END) AS BIGINT)").alias("_s_cart")))


def interest_ranks(scores: DataFrame, settings: Settings, pairs: DataFrame | None = None) -> DataFrame:
    """Rank each user's items by their ``_s_total`` and ``_s_cart``.

    Both rankings run as one pass: the cart scores are ranked as a second group
    of the same user. With ``pairs``, only those get a row; their ranks still
    count all items of the user.
    """
    def by_kind(scores: DataFrame) -> DataFrame:
        both = scores.select(*USER_ITEM, F.inline(F.array(
            F.struct(F.lit(0).alias("_kind"), F.col("_s_total").alias("_score")),
            F.struct(F.lit(1).alias("_kind"), F.col("_s_cart").alias("_score")))))
        return both.where(F.col("_score").isNotNull())

    width = decay_scale(settings.rank_days, settings.rank_k)
    listed = None if pairs is None else by_kind(scores.join(pairs, list(USER_ITEM), "left_semi"))
    ranked = average_rank(by_kind(scores), ["user_id", "_kind"], "_score", "_rank", width, listed)
    return (ranked.groupBy(*USER_ITEM)
            .agg(F.max(F.when(F.col("_kind") == 0, F.col("_rank"))).alias("ui_rank_total"),
                 F.max(F.when(F.col("_kind") == 1, F.col("_rank"))).alias("ui_rank_cart")))


def interaction_ranks(rows: DataFrame, settings: Settings) -> DataFrame:
    """Rank each user's items of the last days by decayed interest, overall and carts only."""
    return interest_ranks(interest_scores(rows, settings), settings)


class FeatureSet:
    """Grain aggregates and feature tables for one ``as_of`` day.

    ``rows`` are summary rows (or clean events, mapped to count-1 rows);
    ``events`` are optional clean events, needed only for the strict funnel.
    ``stored`` says that ``rows`` are a written summary, which is cheap to read
    twice.
    """

    def __init__(self, rows: DataFrame, target_items: DataFrame, settings: Settings | None = None,
                 events: DataFrame | None = None, stored: bool = False):
        if "cnt" not in rows.columns:
            events = rows if events is None else events
            rows = as_summary_rows(rows)
        self.rows = rows
        self.events = events
        self.stored = stored
        self.target_items = target_items
        self.settings = settings or Settings()
        self.age_days = max(self.settings.decay_days, max(self.settings.horizons), self.settings.rank_days)

    # -- scoped rows ---------------------------------------------------------
    @cached_property
    def category_rows(self) -> DataFrame:
        return scope_to_categories(self.rows, self.target_items)

    @cached_property
    def item_rows(self) -> DataFrame:
        return weighted_scope_to_items(self.rows, self.target_items, self.settings.catalog_fanout)

    def history(self, keys: tuple[str, ...]) -> DataFrame:
        """The rows that the aggregate over ``keys`` adds up."""
        return {USER: self.rows, ITEM: self.item_rows, USER_ITEM: self.item_rows}.get(keys, self.category_rows)

    # -- grain aggregates ----------------------------------------------------
    def _spec(self, keys, **kw) -> GrainSpec:
        return GrainSpec(keys=keys, age_days=self.age_days, **kw)

    @cached_property
    def user_agg(self) -> DataFrame:
        spec = self._spec(USER, profile_lag=self.settings.user_profile_lag, recency=True)
        return grain_aggregate(self.history(USER), spec, self.settings.as_of)

    @cached_property
    def item_agg(self) -> DataFrame:
        return grain_aggregate(self.history(ITEM), self._spec(ITEM), self.settings.as_of)

    @cached_property
    def category_agg(self) -> DataFrame:
        return grain_aggregate(self.history(CATEGORY), self._spec(CATEGORY), self.settings.as_of)

    def _of_active(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """The history of keys with a row in the candidate window, where finding them first pays.

        A stored summary has one row for each day already, so combining before the
        shuffle saves little, and leaving out inactive keys saves more.
        """
        if not self.stored:
            return rows
        recent = trailing_window(rows, self.settings.as_of, self.settings.candidate_days)
        return rows.join(recent.select(*keys).distinct(), list(keys), "left_semi")

    @cached_property
    def user_item_agg(self) -> DataFrame:
        """Candidate pairs with their user-item sums."""
        spec = self._spec(USER_ITEM, recency=True, funnel=True, candidate_days=self.settings.candidate_days)
        agg = grain_aggregate(self._of_active(self.history(USER_ITEM), USER_ITEM), spec, self.settings.as_of)
        return agg.where(F.col("_active")).withColumnRenamed("_window_category", "category_id")

    @cached_property
    def user_category_agg(self) -> DataFrame:
        spec = self._spec(USER_CATEGORY, recency=True, funnel=True, candidate_days=self.settings.candidate_days)
        agg = grain_aggregate(self._of_active(self.history(USER_CATEGORY), USER_CATEGORY), spec, self.settings.as_of)
        return agg.where(F.col("_active"))

    @cached_property
    def ranks(self) -> DataFrame:
        return interaction_ranks(self.rows, self.settings)

    # -- feature tables ------------------------------------------------------
    def candidate_pairs(self) -> DataFrame:
        if "user_item_agg" in self.__dict__:
            return self.user_item_agg.select(*USER_ITEM, F.col("category_id").cast("long"))
        recent = trailing_window(self.item_rows, self.settings.as_of, self.settings.candidate_days)
        return recent.groupBy(*USER_ITEM).agg(F.min("category_id").cast("long").alias("category_id"))

    def candidate_categories(self) -> DataFrame:
        if "user_category_agg" in self.__dict__:
            return self.user_category_agg.select(*USER_CATEGORY)
        recent = trailing_window(self.category_rows, self.settings.as_of, self.settings.candidate_days)
        return recent.select(*USER_CATEGORY).distinct()

    def user_profile(self) -> DataFrame:
        return feat.profile_table(self.user_agg, USER, "u")

    def user_horizons(self) -> DataFrame:
        return feat.horizons_long(self.user_agg, USER, "u", self.settings.horizons)

    def user_recency(self) -> DataFrame:
        return feat.user_recency_table(self.user_agg, USER, self.settings.user_recency_ref)

    def item_profile(self) -> DataFrame:
        return feat.profile_table(self.item_agg, ITEM, "i")

    def item_decayed(self) -> DataFrame:
        s = self.settings
        return feat.decayed_table(self.item_agg, ITEM, f"i_d{s.decay_days}", s.decay_days, s.decay_k)

    def category_profile(self) -> DataFrame:
        return feat.profile_table(self.category_agg, CATEGORY, "c")

    def category_horizons(self) -> DataFrame:
        return feat.horizons_long(self.category_agg, CATEGORY, "c", self.settings.horizons)

    def user_item_profile(self) -> DataFrame:
        return feat.profile_table(self.user_item_agg, USER_ITEM, "ui")

    def user_item_decayed(self) -> DataFrame:
        s = self.settings
        return feat.decayed_table(self.user_item_agg, USER_ITEM, f"ui_d{s.decay_days}", s.decay_days, s.decay_k)

    def user_item_decayed_tuned(self, days: int = 5, k: int = 2) -> DataFrame:
        return feat.decayed_table(self.user_item_agg, USER_ITEM, f"ui_d{days}_k{k}", days, k)

    def user_item_recency(self) -> DataFrame:
        return feat.recency_table(self.user_item_agg, USER_ITEM, "ui", self.settings.as_of)

    def user_item_funnel(self, before_buy_only: bool | None = None) -> DataFrame:
        return self._funnel(self.user_item_agg, USER_ITEM, "ui", self.item_event_rows, before_buy_only)

    def user_category_profile(self) -> DataFrame:
        return feat.profile_table(self.user_category_agg, USER_CATEGORY, "uc")

    def user_category_decayed(self) -> DataFrame:
        s = self.settings
        return feat.decayed_table(self.user_category_agg, USER_CATEGORY, f"uc_d{s.decay_days}",
                                  s.decay_days, s.decay_k)

    def user_category_recency(self) -> DataFrame:
        return feat.recency_table(self.user_category_agg, USER_CATEGORY, "uc", self.settings.as_of)

    def user_category_funnel(self, before_buy_only: bool | None = None) -> DataFrame:
        return self._funnel(self.user_category_agg, USER_CATEGORY, "uc", self.category_event_rows,
                            before_buy_only)

    def interaction_rank(self) -> DataFrame:
        return self.ranks

    # -- strict funnel -------------------------------------------------------
    def _event_rows(self) -> DataFrame:
        if self.events is None:
            raise ValueError("counting views up to the first buy needs clean events, not a daily summary")
        rows = as_summary_rows(self.events)
        return rows.where(F.col("day") < F.lit(self.settings.as_of).cast("date"))

    def item_event_rows(self) -> DataFrame:
        return weighted_scope_to_items(self._event_rows(), self.target_items, self.settings.catalog_fanout)

    def category_event_rows(self) -> DataFrame:
        return scope_to_categories(self._event_rows(), self.target_items)

    def _funnel(self, agg, keys, prefix, event_rows, before_buy_only):
        strict = self.settings.before_buy_only if before_buy_only is None else before_buy_only
        if not strict:
            return feat.funnel_table(agg, keys, prefix)
        views = feat.strict_funnel_views(event_rows(), agg, keys)
        joined = agg.where(feat.funnel_present()).join(views, list(keys), "left")
        return joined.select(*keys, *feat.funnel_select(prefix, F.col("_strict_views")))

    # -- name registry for the model matrix ----------------------------------
    def registry(self) -> "FeatureRegistry":
        return FeatureRegistry(self.settings)

    def grain_frames(self) -> dict[str, tuple[DataFrame, tuple[str, ...]]]:
        return {
            "user": (self.user_agg, USER),
            "item": (self.item_agg, ITEM),
            "category": (self.category_agg, CATEGORY),
            "user_category": (self.user_category_agg, USER_CATEGORY),
            "rank": (self.ranks, USER_ITEM),
        }

    def known_features(self) -> list[str]:
        return self.registry().names()

    def matrix(self, names: Sequence[str]) -> DataFrame:
        """One row per candidate pair: ``user_id, item_id`` and ``names`` in order.

        A feature is NULL where its table has no row for the key; an unknown
        name raises ``ValueError``. Only the grains and helper sums that the
        names need are computed.
        """
        reg = self.registry()
        unknown = [n for n in names if not reg.defines(n)]
        if unknown:
            raise ValueError(f"no feature query defines {unknown}")
        needed: list[str] = []
        for n in names:
            needed.extend(reg.inputs(n))
        by_grain: dict[str, list[str]] = {}
        for n in dict.fromkeys(needed):
            by_grain.setdefault(reg.grain(n), []).append(n)

        def side(frame: DataFrame, keys: Sequence[str], grain: str, extra=()) -> DataFrame:
            cols = by_grain.get(grain, [])
            helpers = reg.helpers(cols, frame.columns)
            front = ", ".join([*keys, *extra])
            sources = [c for c in reg.helper_sources(grain, cols) if c in frame.columns and c not in keys]
            inner = ", ".join([front, *sources, *[f"{e} AS {n}" for n, e in helpers.items()]])
            outer = ", ".join([front, *[f"{reg.column(n)} AS {n}" for n in cols]])
            return sql_over(frame, f"SELECT {outer} FROM (SELECT {inner} FROM {{src}})")

        matrix = side(self.user_item_agg, USER_ITEM, "user_item", extra=("category_id",))
        frames = self.grain_frames()
        for grain in ("rank", "user_category", "item", "category", "user"):
            if not by_grain.get(grain):
                continue
            frame, keys = frames[grain]
            matrix = matrix.join(side(frame, keys, grain), list(keys), "left")
        out = ", ".join(["user_id", "item_id", *[f"{reg.final(n)} AS {n}" for n in names]])
        return sql_over(matrix, f"SELECT {out} FROM {{src}}")


GRAIN_PREFIX = {"user": "u", "item": "i", "category": "c", "user_item": "ui", "user_category": "uc"}


class FeatureRegistry:
    """Maps every feature name to its grain and builds its column on demand.

    A name is ``<prefix>_<measure>`` (count profile), ``<prefix>_d<n>_<measure>``
    (decayed counts, or the decayed profile at horizon n for users and
    categories), ``<prefix>_d<n>_k<k>_<measure>`` (another decay),
    ``<prefix>_hours_since_<behaviour|any>``, ``<prefix>_view_to_buy_hours``,
    ``<prefix>_converted_views``, ``ui_rank_total``/``ui_rank_cart``, or a
    matrix-level combination (``ui_over_<u|uc>_d<n>_<m>``,
    ``<ui|uc>_minus_u_hours_since_<b>``).
    """

    def __init__(self, settings: Settings):
        self.s = settings
        self._profiles: dict[str, dict[str, Column]] = {}
        d, k = settings.decay_days, settings.decay_k
        self._table: dict[str, tuple[str, tuple]] = {}
        for grain, prefix in GRAIN_PREFIX.items():
            for m in PROFILE_MEASURES:
                self._table[f"{prefix}_{m}"] = (grain, ("profile", m))
        for grain in ("user", "category"):
            prefix = GRAIN_PREFIX[grain]
            for n in settings.horizons:
                for m in PROFILE_MEASURES:
                    self._table[f"{prefix}_d{n}_{m}"] = (grain, ("horizon", n, m))
        decays = {"item": [(d, k)], "user_item": [(d, k), (5, 2)], "user_category": [(d, k)]}
        for grain, pairs in decays.items():
            prefix = GRAIN_PREFIX[grain]
            for days, kk in pairs:
                tag = f"d{days}" if kk == 1 else f"d{days}_k{kk}"
                for m in COUNT_MEASURES:
                    self._table[f"{prefix}_{tag}_{m}"] = (grain, ("decayed", days, kk, m))
        for grain in ("user_item", "user_category"):
            prefix = GRAIN_PREFIX[grain]
            for code, b in BEHAVIORS.items():
                self._table[f"{prefix}_hours_since_{b}"] = (grain, ("recency", code))
            self._table[f"{prefix}_hours_since_any"] = (grain, ("recency_any",))
            self._table[f"{prefix}_view_to_buy_hours"] = (grain, ("funnel_gap",))
            self._table[f"{prefix}_converted_views"] = (grain, ("funnel_views",))
        for code, b in BEHAVIORS.items():
            self._table[f"u_hours_since_{b}"] = ("user", ("user_recency", code))
        self._table["u_hours_since_any"] = ("user", ("user_recency_any",))
        self._table["ui_rank_total"] = ("rank", ("rank",))
        self._table["ui_rank_cart"] = ("rank", ("rank",))
        self._derived: dict[str, tuple[list[str], object]] = {}
        for m in COUNT_MEASURES:
            for other in ("u", "uc"):
                num, den = f"ui_d{d}_{m}", f"{other}_d{d}_{m}"
                self._derived[f"ui_over_{other}_d{d}_{m}"] = ([num, den], ("quotient", num, den))
        for b in (*BEHAVIORS.values(), "any"):
            for pair in ("ui", "uc"):
                a, u = f"{pair}_hours_since_{b}", f"u_hours_since_{b}"
                self._derived[f"{pair}_minus_u_hours_since_{b}"] = ([a, u], ("minus", a, u))

    def names(self) -> list[str]:
        return [*self._table, *self._derived]

    def defines(self, name: str) -> bool:
        return name in self._table or name in self._derived

    def inputs(self, name: str) -> list[str]:
        return list(self._derived[name][0]) if name in self._derived else [name]

    def grain(self, name: str) -> str:
        return self._table[name][0]

    # helper sums, computed in a projection before the features that use them
    def helpers(self, names: Sequence[str], columns: Sequence[str]) -> dict[str, str]:
        """Helper sums by name; ready decayed sums among the ``columns`` of the frame are taken as they are."""
        from basketcast.operators.grains import decayed_col, weighted_sum_sql, zero_sql

        out: dict[str, str] = {}
        active = lambda days: f"_youngest <= {days}" if "_youngest" in columns else f"{feat.window_rows_sql(days)} > 0"
        top = max(self.s.horizons)
        for n in names:
            spec = self._table[n][1]
            if spec[0] == "horizon":
                for code in BEHAVIORS:
                    out.setdefault(f"_h{spec[1]}_{code}", feat.horizon_sum_sql(code, spec[1], top))
                out.setdefault("_h_present", active(top))
            elif spec[0] == "decayed":
                days, kk = spec[1], spec[2]
                weights = decay_weights(days, kk)
                for code in BEHAVIORS:
                    ready = decayed_col(code, days, kk)
                    out.setdefault(f"_d{days}_{kk}_{code}",
                                   zero_sql(ready) if ready in columns else f"({weighted_sum_sql(code, weights)})")
                out.setdefault(f"_d{days}_present", active(days))
        return out

    def helper_sources(self, grain: str, names: Sequence[str]) -> list[str]:
        """Aggregate columns the non-helper features of ``names`` read directly."""
        cols: list[str] = []
        for n in names:
            kind = self._table[n][1][0]
            if kind == "profile":
                cols += ["_p_rows", "_p1", "_p2", "_p3", "_p4"]
            elif kind in ("recency", "recency_any", "user_recency", "user_recency_any"):
                cols += ["_last1", "_last2", "_last3", "_last4"]
                if kind == "user_recency_any":
                    cols.append("_last_any")
            elif kind in ("funnel_gap", "funnel_views"):
                cols += ["_first_view", "_first_buy", "_p1"]
            elif kind == "rank":
                cols.append(n)
            elif kind == "horizon" or kind == "decayed":
                cols += [f"_n{code}_{a}" for code in BEHAVIORS for a in range(1, max(self.s.horizons) + 1)]
        return list(dict.fromkeys(cols))

    def column(self, name: str) -> str:
        """The feature as SQL over the prepared grain frame (aggregate columns plus helpers)."""
        from basketcast.functions.sqltext import profile_sql

        s = self.s
        grain, spec = self._table[name]
        prefix = GRAIN_PREFIX.get(grain, "ui")
        kind = spec[0]
        if kind == "profile":
            if prefix not in self._profiles:
                self._profiles[prefix] = feat.profile_sql_map(prefix)
            return f"CASE WHEN {feat.PROFILE_PRESENT_SQL} THEN {self._profiles[prefix][name]} END"
        if kind == "horizon":
            n, m = spec[1], spec[2]
            measures = profile_sql(*[f"_h{n}_{code}" for code in BEHAVIORS],
                                   scale=decay_scale(max(s.horizons), 1), zero="0.0D")
            return f"CASE WHEN _h_present THEN {measures[m]} END"
        if kind == "decayed":
            days, kk, m = spec[1], spec[2], spec[3]
            scale = float(decay_scale(days, kk))
            sums = {BEHAVIORS[code]: f"_d{days}_{kk}_{code}" for code in BEHAVIORS}
            value = " + ".join(sums[x] for x in ("view", "fav", "cart", "buy")) if m == "total" else sums[m]
            return f"CASE WHEN _d{days}_present THEN CAST({value} AS DOUBLE) / {scale}D END"
        if kind == "recency":
            return feat.recency_sql_map(prefix, s.as_of)[name]
        if kind == "recency_any":
            return "least(" + ", ".join(feat.recency_sql_map(prefix, s.as_of).values()) + ")"
        if kind in ("user_recency", "user_recency_any"):
            return feat.user_recency_sql_map(s.user_recency_ref)[name]
        if kind in ("funnel_gap", "funnel_views"):
            return feat.funnel_sql_map(prefix)[name]
        if kind == "rank":
            return name
        raise ValueError(name)

    def final(self, name: str) -> str:
        """The output column as SQL over the joined matrix."""
        if name not in self._derived:
            return name
        spec = self._derived[name][1]
        if spec[0] == "quotient":
            num, den = spec[1], spec[2]
            return (f"CASE WHEN {num} IS NULL OR {den} IS NULL THEN CAST(NULL AS DOUBLE) "
                    f"WHEN {den} <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) "
                    f"WHEN {num} > 0 THEN CAST('Infinity' AS DOUBLE) END")
        return f"{spec[1]} - {spec[2]}"
