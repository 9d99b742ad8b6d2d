"""Feature tables as projections of the fused grain aggregates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.config import BEHAVIORS
from basketcast.functions import decay_scale, decay_weights, hours_between
from basketcast.functions.measures import COUNT_MEASURES
from basketcast.functions.sqltext import profile_sql, sql_over
from basketcast.operators.grains import count_col, last_col, weighted_sum_sql, zero, zero_sql


PROFILE_PRESENT_SQL = "coalesce(_p_rows, 0) > 0"


def profile_sql_map(prefix: str) -> dict[str, str]:
    """``<prefix>_<measure>`` -> SQL over the grain aggregate's profile counts."""
    v, f, c, b = [zero_sql(f"_p{code}") for code in BEHAVIORS]
    return {f"{prefix}_{m}": e for m, e in profile_sql(v, f, c, b).items()}


def profile_table(agg: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """The 19-column count profile, one row per key with counted events."""
    cols = ", ".join(f"{e} AS {n}" for n, e in profile_sql_map(prefix).items())
    return sql_over(agg, f"SELECT {', '.join(keys)}, {cols} FROM {{src}} WHERE {PROFILE_PRESENT_SQL}")


def window_rows_sql(age_limit: int) -> str:
    return " + ".join(zero_sql(count_col(code, a)) for code in BEHAVIORS for a in range(1, age_limit + 1))


def decayed_sql_map(name_prefix: str, days: int, k: int) -> dict[str, str]:
    """Decayed counts per behaviour and their total as SQL over the per-age counts."""
    weights = decay_weights(days, k)
    scale = float(decay_scale(days, k))
    sums = {BEHAVIORS[code]: f"({weighted_sum_sql(code, weights)})" for code in BEHAVIORS}
    sums["total"] = " + ".join(sums[m] for m in ("view", "fav", "cart", "buy"))
    return {f"{name_prefix}_{m}": f"CAST({sums[m]} AS DOUBLE) / {scale}D" for m in COUNT_MEASURES}


def decayed_table(agg: DataFrame, keys: Sequence[str], name_prefix: str, days: int, k: int) -> DataFrame:
    """Decayed counts over the last ``days`` days; keys idle in the window get no row."""
    cols = ", ".join(f"{e} AS {n}" for n, e in decayed_sql_map(name_prefix, days, k).items())
    return sql_over(agg, f"SELECT {', '.join(keys)}, {cols} FROM {{src}} WHERE {window_rows_sql(days)} > 0")


def horizon_sum_sql(code: int, n: int | str, horizon_max: int) -> str:
    """Scaled decayed sum of one behaviour over ages 1..n (n a number or a column name)."""
    weights = decay_weights(horizon_max, 1)
    if isinstance(n, int):
        return f"({weighted_sum_sql(code, {a: w for a, w in weights.items() if a <= n})})"
    return "(" + " + ".join(f"CASE WHEN {a} <= {n} THEN {zero_sql(count_col(code, a))} * {w} ELSE 0 END"
                            for a, w in sorted(weights.items())) + ")"


def horizons_long(agg: DataFrame, keys: Sequence[str], prefix: str, horizons: Sequence[int]) -> DataFrame:
    """One row per key and horizon n: the profile of decayed counts over ages 1..n."""
    top = max(horizons)
    scale = decay_scale(top, 1)
    key_list = ", ".join(keys)
    sums = ", ".join(f"{horizon_sum_sql(code, 'horizon', top)} AS _h{code}" for code in BEHAVIORS)
    measures = profile_sql(*[f"_h{code}" for code in BEHAVIORS], scale=scale, zero="0.0D")
    cols = ", ".join(f"{e} AS {prefix}_{m}" for m, e in measures.items())
    inner = (f"SELECT {key_list}, CAST(horizon AS INT) AS horizon, {sums} FROM {{src}} "
             f"LATERAL VIEW explode(array({', '.join(str(n) for n in horizons)})) h AS horizon "
             f"WHERE {window_rows_sql(top)} > 0")
    return sql_over(agg, f"SELECT {key_list}, horizon, {cols} FROM ({inner})")


def hours_sql(start: str, end: str) -> str:
    return f"CAST(timestampdiff(HOUR, {start}, {end}) AS DOUBLE)"


def recency_sql_map(prefix: str, as_of: dt.date) -> dict[str, str]:
    end = f"TIMESTAMP_NTZ'{as_of.isoformat()} 00:00:00'"
    return {f"{prefix}_hours_since_{name}": hours_sql(last_col(code), end) for code, name in BEHAVIORS.items()}


def user_recency_sql_map(ref_time: dt.datetime) -> dict[str, str]:
    ref = f"TIMESTAMP_NTZ'{ref_time.strftime('%Y-%m-%d %H:%M:%S')}'"
    out = {f"u_hours_since_{name}": hours_sql(last_col(code), ref) for code, name in BEHAVIORS.items()}
    out["u_hours_since_any"] = hours_sql("_last_any", ref)
    return out


FUNNEL_PRESENT_SQL = "_first_view IS NOT NULL AND _first_buy IS NOT NULL AND _first_buy >= _first_view"


def funnel_sql_map(prefix: str) -> dict[str, str]:
    return {
        f"{prefix}_view_to_buy_hours": f"CASE WHEN {FUNNEL_PRESENT_SQL} THEN {hours_sql('_first_view', '_first_buy')} END",
        f"{prefix}_converted_views": f"CASE WHEN {FUNNEL_PRESENT_SQL} THEN CAST({zero_sql('_p1')} AS BIGINT) END",
    }


def _projection(agg: DataFrame, keys: Sequence[str], cols: dict[str, str], where: str | None = None) -> DataFrame:
    body = ", ".join(f"{e} AS {n}" for n, e in cols.items())
    tail = f" WHERE {where}" if where else ""
    return sql_over(agg, f"SELECT {', '.join(keys)}, {body} FROM {{src}}{tail}")


def recency_table(agg: DataFrame, keys: Sequence[str], prefix: str, as_of: dt.date) -> DataFrame:
    return _projection(agg, keys, recency_sql_map(prefix, as_of))


def user_recency_table(agg: DataFrame, keys: Sequence[str], ref_time: dt.datetime) -> DataFrame:
    return _projection(agg, keys, user_recency_sql_map(ref_time))


def funnel_present() -> Column:
    return (F.col("_first_view").isNotNull() & F.col("_first_buy").isNotNull()
            & (F.col("_first_buy") >= F.col("_first_view")))


def funnel_map(prefix: str, strict_views: Column | None = None) -> dict[str, Column]:
    views = zero("_p1") if strict_views is None else zero(strict_views)
    return {
        f"{prefix}_view_to_buy_hours":
            F.when(funnel_present(), hours_between(F.col("_first_view"), F.col("_first_buy"))),
        f"{prefix}_converted_views": F.when(funnel_present(), views),
    }


def funnel_select(prefix: str, strict_views: Column | None = None) -> list[Column]:
    return [c.alias(n) for n, c in funnel_map(prefix, strict_views).items()]


def funnel_table(agg: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """Pairs whose first buy is not before their first view: gap in hours and views."""
    return _projection(agg, keys, funnel_sql_map(prefix), FUNNEL_PRESENT_SQL)


def strict_funnel_views(rows: DataFrame, agg: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Views up to the first buy, per key: needs event rows (one hour per row).

    The first buy hour of each converted key is joined back to its view rows;
    one row per key on the small side, so adaptive execution can split a hot
    key on the large side.
    """
    firsts = agg.where(funnel_present()).select(*keys, "_first_buy")
    views = rows.where(F.col("behavior") == 1).join(firsts, list(keys), "inner")
    return (views.where(F.col("first_time") <= F.col("_first_buy"))
            .groupBy(*keys).agg(F.sum("cnt").cast("long").alias("_strict_views")))
