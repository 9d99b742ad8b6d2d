"""DuckDB SQL stating what the queries return, used to test the Spark jobs.

Each constant is a complete query over the input tables registered as views
under their names (``behavior_log``, ``target_items``, ``ensembles``,
``ensemble_nodes``). The constants are built from shared common table
expressions; they follow the query definitions directly (joins, window
functions, recursive tree walks) rather than the Spark plans.

Decayed counts are compared as exact fractions: both sides sum integer
weights ``L / (1 + k * age)`` and divide by ``L`` once.
"""

from __future__ import annotations

AS_OF = "DATE '2014-12-19'"
AS_OF_HOUR = "TIMESTAMP '2014-12-19 00:00:00'"


def _clean(as_of: str = "2014-12-19") -> str:
    return f"""
typed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(time_text), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}')
                 THEN try_strptime(trim(time_text), '%Y-%m-%d %H') END AS ts
  FROM behavior_log
),
clean AS (
  SELECT user_id, item_id, behavior_type AS behavior, item_category AS category_id,
         ts AS event_time, CAST(ts AS DATE) AS day, shard,
         date_diff('day', CAST(ts AS DATE), DATE '{as_of}') AS age
  FROM typed
  WHERE behavior_type BETWEEN 1 AND 4 AND item_category IS NOT NULL AND ts IS NOT NULL
    AND ts < TIMESTAMP '{as_of} 00:00:00'
),
cats AS (SELECT DISTINCT item_category AS category_id FROM target_items),
items AS (SELECT item_id, count(*) AS m FROM target_items GROUP BY item_id),
cat_ev AS (SELECT * FROM clean WHERE category_id IN (SELECT category_id FROM cats)),
item_ev AS (SELECT e.*, i.m FROM cat_ev e JOIN items i USING (item_id)),
cand AS (
  SELECT user_id, item_id, min(category_id) AS category_id FROM item_ev
  WHERE age BETWEEN 1 AND 5 GROUP BY user_id, item_id
),
cand_cat AS (SELECT DISTINCT user_id, category_id FROM cat_ev WHERE age BETWEEN 1 AND 5)"""


WITH_CLEAN = "WITH " + _clean()

CLEAN_COLS = "user_id, item_id, behavior, category_id, event_time, day, shard"


def _ratio(a: str, b: str, zero: str = "NULL") -> str:
    return (f"CASE WHEN ({b}) <> 0 THEN CAST(({a}) AS DOUBLE) / ({b}) "
            f"WHEN ({a}) > 0 THEN 1.0 ELSE {zero} END")


def _share(a: str, t: str, zero: str = "NULL") -> str:
    return f"CASE WHEN ({t}) <> 0 THEN CAST(({a}) AS DOUBLE) / ({t}) ELSE {zero} END"


def _profile(prefix: str, v="v", f="f", c="c", b="b", scale: str | None = None, zero: str = "NULL") -> str:
    """The 19 profile columns from count expressions v, f, c, b."""
    def val(x):
        return f"CAST({x} AS BIGINT)" if scale is None else f"CAST({x} AS DOUBLE) / {scale}"
    sums = {
        "view": v, "fav": f, "cart": c, "buy": b,
        "view_fav": f"{v} + {f}", "view_cart": f"{v} + {c}", "view_buy": f"{v} + {b}",
        "fav_cart": f"{f} + {c}", "fav_buy": f"{f} + {b}", "cart_buy": f"{c} + {b}",
        "total": f"{v} + {f} + {c} + {b}",
    }
    t = sums["total"]
    cols = [f"{val(x)} AS {prefix}_{m}" for m, x in sums.items()]
    cols += [
        f"{_ratio(b, v, zero)} AS {prefix}_buy_per_view",
        f"{_ratio(f'{f} + {c}', v, zero)} AS {prefix}_intent_per_view",
        f"{_ratio(b, f'{f} + {c}', zero)} AS {prefix}_buy_per_intent",
        f"{_share(v, t, zero)} AS {prefix}_view_share",
        f"{_share(f, t, zero)} AS {prefix}_fav_share",
        f"{_share(c, t, zero)} AS {prefix}_cart_share",
        f"{_share(f'{f} + {c}', t, zero)} AS {prefix}_intent_share",
        f"{_share(b, t, zero)} AS {prefix}_buy_share",
    ]
    return ",\n  ".join(cols)


def _counts(weight: str = "1", cond: str = "TRUE") -> str:
    return ", ".join(
        f"coalesce(sum(CASE WHEN behavior = {code} AND {cond} THEN {weight} END), 0) AS {name}"
        for code, name in ((1, "v"), (2, "f"), (3, "c"), (4, "b")))


def _decayed(prefix: str, src: str, keys: str, weight_mult: str = "1", days: int = 10, k: int = 1) -> str:
    import math
    scale = math.lcm(*[1 + k * a for a in range(1, days + 1)])
    w = f"{weight_mult} * ({scale} // (1 + {k} * age))"
    name = f"d{days}" if k == 1 else f"d{days}_k{k}"
    return f"""SELECT {keys},
  CAST(v AS DOUBLE) / {scale} AS {prefix}_{name}_view, CAST(f AS DOUBLE) / {scale} AS {prefix}_{name}_fav,
  CAST(c AS DOUBLE) / {scale} AS {prefix}_{name}_cart, CAST(b AS DOUBLE) / {scale} AS {prefix}_{name}_buy,
  CAST(v + f + c + b AS DOUBLE) / {scale} AS {prefix}_{name}_total
FROM (SELECT {keys}, {_counts(w, f"age BETWEEN 1 AND {days}")}, count(CASE WHEN age BETWEEN 1 AND {days} THEN 1 END) AS n
      FROM {src} GROUP BY {keys}) WHERE n > 0"""


def _horizons(prefix: str, src: str, key: str) -> str:
    return f"""SELECT {key}, CAST(h AS INTEGER) AS horizon,
  {_profile(prefix, scale="27720", zero="0.0")}
FROM (SELECT e.{key}, h.h,
        {_counts("cnt * (27720 // (1 + age))", "age BETWEEN 1 AND h.h")}
      FROM (SELECT {key}, age, behavior, count(*) AS cnt FROM {src} WHERE age BETWEEN 1 AND 10
            GROUP BY ALL) e CROSS JOIN range(1, 11) h(h)
      GROUP BY e.{key}, h.h)"""


def _recency(prefix: str, src: str, keys: str, ref: str = AS_OF_HOUR) -> str:
    cols = ", ".join(
        f"CAST(date_diff('hour', max(CASE WHEN behavior = {code} THEN event_time END), {ref}) AS DOUBLE) "
        f"AS {prefix}_hours_since_{name}"
        for code, name in ((1, "view"), (2, "fav"), (3, "cart"), (4, "buy")))
    return f"SELECT {keys}, {cols} FROM {src} GROUP BY {keys}"


def _funnel(prefix: str, src: str, keys: str, view_weight: str = "1") -> str:
    return f"""SELECT {keys},
  CAST(date_diff('hour', fv, fb) AS DOUBLE) AS {prefix}_view_to_buy_hours,
  CAST(views AS BIGINT) AS {prefix}_converted_views
FROM (SELECT {keys}, min(CASE WHEN behavior = 1 THEN event_time END) AS fv,
             min(CASE WHEN behavior = 4 THEN event_time END) AS fb,
             coalesce(sum(CASE WHEN behavior = 1 THEN {view_weight} END), 0) AS views
      FROM {src} GROUP BY {keys})
WHERE fv IS NOT NULL AND fb IS NOT NULL AND fb >= fv"""


UC_EV = "(SELECT e.* FROM cat_ev e JOIN cand_cat USING (user_id, category_id))"
UI_EV = "(SELECT e.* FROM item_ev e JOIN (SELECT user_id, item_id FROM cand) USING (user_id, item_id))"

RANK_CTE = """
rank_scores AS (
  SELECT user_id, item_id, sum(3465 // (1 + 2 * age)) AS s_total,
         sum(CASE WHEN behavior = 3 THEN 3465 // (1 + 2 * age) END) AS s_cart
  FROM clean WHERE age BETWEEN 1 AND 5 GROUP BY user_id, item_id
),
ranks AS (
  SELECT user_id, item_id,
    CAST(rank() OVER (PARTITION BY user_id ORDER BY s_total DESC)
         + (count(*) OVER (PARTITION BY user_id, s_total) - 1) / 2.0 AS DOUBLE) AS ui_rank_total,
    CASE WHEN s_cart IS NOT NULL THEN CAST(
      rank() OVER (PARTITION BY user_id, s_cart IS NULL ORDER BY s_cart DESC)
      + (count(*) OVER (PARTITION BY user_id, s_cart) - 1) / 2.0 AS DOUBLE) END AS ui_rank_cart
  FROM rank_scores
)"""

CATALOG_CATEGORIES = "SELECT DISTINCT item_category AS category_id FROM target_items"

INGEST_TARGET_ITEMS = """SELECT item_id, item_category AS category_id, count(*) AS listings
FROM target_items GROUP BY item_id, item_category"""

INGEST_BEHAVIOR_LOG = WITH_CLEAN + f"\nSELECT {CLEAN_COLS} FROM clean"

QUARANTINE_INVALID_ROWS = """WITH typed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(time_text), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}')
                 THEN try_strptime(trim(time_text), '%Y-%m-%d %H') END AS ts
  FROM behavior_log
), tagged AS (
  SELECT *, CASE WHEN behavior_type IS NULL OR behavior_type NOT BETWEEN 1 AND 4 THEN 'behavior'
                 WHEN item_category IS NULL THEN 'category'
                 WHEN ts IS NULL THEN 'time'
                 WHEN ts >= TIMESTAMP '2014-12-19 00:00:00' THEN 'after_as_of' END AS reason
  FROM typed
)
SELECT user_id, item_id, behavior_type, user_geohash, item_category, time_text, shard, reason
FROM tagged WHERE reason IS NOT NULL"""

DAILY_SUMMARY = WITH_CLEAN + """
SELECT user_id, item_id, category_id, day, behavior, count(*) AS cnt,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM clean GROUP BY user_id, item_id, category_id, day, behavior"""

SCOPE_TO_CATEGORIES = WITH_CLEAN + f"\nSELECT {CLEAN_COLS} FROM cat_ev"

SCOPE_TO_ITEMS = WITH_CLEAN + f"""
SELECT e.user_id, e.item_id, e.behavior, e.category_id, e.event_time, e.day, e.shard
FROM cat_ev e JOIN target_items t ON t.item_id = e.item_id"""

TRAILING_WINDOW = WITH_CLEAN + f"\nSELECT {CLEAN_COLS} FROM clean WHERE age BETWEEN 1 AND 5"

HISTORY_CUTOFF = WITH_CLEAN + f"\nSELECT {CLEAN_COLS} FROM clean WHERE day < DATE '2014-12-18'"

CANDIDATE_PAIRS = WITH_CLEAN + "\nSELECT user_id, item_id, category_id FROM cand"

CANDIDATE_CATEGORIES = WITH_CLEAN + "\nSELECT user_id, category_id FROM cand_cat"

USER_DAILY_COUNTS = WITH_CLEAN + """
SELECT user_id, day, behavior, count(*) AS cnt FROM clean GROUP BY user_id, day, behavior"""

CATEGORY_DAILY_COUNTS = WITH_CLEAN + """
SELECT category_id, day, behavior, count(*) AS cnt FROM cat_ev GROUP BY category_id, day, behavior"""

USER_CATEGORY_DAILY_COUNTS = WITH_CLEAN + """
SELECT user_id, category_id, day, behavior, count(*) AS cnt FROM cat_ev
GROUP BY user_id, category_id, day, behavior"""

USER_ITEM_DAILY_COUNTS = WITH_CLEAN + """
SELECT user_id, item_id, category_id, day, behavior, CAST(sum(m) AS BIGINT) AS cnt FROM item_ev
GROUP BY user_id, item_id, category_id, day, behavior"""

ITEM_DAILY_COUNTS = WITH_CLEAN + """
SELECT item_id, day, behavior, CAST(sum(m) AS BIGINT) AS cnt FROM item_ev GROUP BY item_id, day, behavior"""

RECENT_PAIR_COUNTS = WITH_CLEAN + """
SELECT user_id, item_id, day, behavior, count(*) AS cnt FROM clean WHERE age BETWEEN 1 AND 5
GROUP BY user_id, item_id, day, behavior"""

MERGE_SHARD_SUMMARIES = WITH_CLEAN + """
SELECT user_id, day, behavior, count(*) AS cnt, CAST(count(DISTINCT shard) AS INTEGER) AS shards
FROM clean GROUP BY user_id, day, behavior"""

USER_CATEGORY_FIRST_TIMES = WITH_CLEAN + """
SELECT user_id, category_id, behavior, min(event_time) AS first_time FROM cat_ev
GROUP BY user_id, category_id, behavior"""

USER_CATEGORY_LAST_TIMES = WITH_CLEAN + """
SELECT user_id, category_id, behavior, max(event_time) AS last_time FROM cat_ev
GROUP BY user_id, category_id, behavior"""

USER_ITEM_LAST_TIMES = WITH_CLEAN + """
SELECT user_id, item_id, behavior, min(event_time) AS first_time, max(event_time) AS last_time
FROM item_ev GROUP BY user_id, item_id, behavior"""

BEHAVIOR_PIVOT = WITH_CLEAN + """
SELECT user_id, day,
  count(CASE WHEN behavior = 1 THEN 1 END) AS view, count(CASE WHEN behavior = 2 THEN 1 END) AS fav,
  count(CASE WHEN behavior = 3 THEN 1 END) AS cart, count(CASE WHEN behavior = 4 THEN 1 END) AS buy
FROM clean GROUP BY user_id, day"""

CANDIDATE_PAIR_HISTORY = WITH_CLEAN + """
SELECT user_id, item_id, category_id, day, behavior, CAST(sum(m) AS BIGINT) AS cnt
FROM item_ev WHERE (user_id, item_id) IN (SELECT (user_id, item_id) FROM cand)
GROUP BY user_id, item_id, category_id, day, behavior"""

CANDIDATE_CATEGORY_HISTORY = WITH_CLEAN + """
SELECT user_id, category_id, day, behavior, count(*) AS cnt
FROM cat_ev WHERE (user_id, category_id) IN (SELECT (user_id, category_id) FROM cand_cat)
GROUP BY user_id, category_id, day, behavior"""

USER_PROFILE = WITH_CLEAN + f"""
SELECT user_id,
  {_profile("u")}
FROM (SELECT user_id, {_counts()} FROM clean WHERE age > 1 GROUP BY user_id)"""

ITEM_PROFILE = WITH_CLEAN + f"""
SELECT item_id,
  {_profile("i")}
FROM (SELECT item_id, {_counts("m")} FROM item_ev GROUP BY item_id)"""

CATEGORY_PROFILE = WITH_CLEAN + f"""
SELECT category_id,
  {_profile("c")}
FROM (SELECT category_id, {_counts()} FROM cat_ev GROUP BY category_id)"""

USER_ITEM_PROFILE = WITH_CLEAN + f"""
SELECT user_id, item_id,
  {_profile("ui")}
FROM (SELECT user_id, item_id, {_counts("m")} FROM {UI_EV} GROUP BY user_id, item_id)"""

USER_CATEGORY_PROFILE = WITH_CLEAN + f"""
SELECT user_id, category_id,
  {_profile("uc")}
FROM (SELECT user_id, category_id, {_counts()} FROM {UC_EV} GROUP BY user_id, category_id)"""

ITEM_DECAYED = WITH_CLEAN + "\n" + _decayed("i", "item_ev", "item_id", "m")
USER_ITEM_DECAYED = WITH_CLEAN + "\n" + _decayed("ui", UI_EV, "user_id, item_id", "m")
USER_CATEGORY_DECAYED = WITH_CLEAN + "\n" + _decayed("uc", UC_EV, "user_id, category_id")
USER_ITEM_DECAYED_TUNED = WITH_CLEAN + "\n" + _decayed("ui", UI_EV, "user_id, item_id", "m", 5, 2)

USER_HORIZONS = WITH_CLEAN + "\n" + _horizons("u", "clean", "user_id")
CATEGORY_HORIZONS = WITH_CLEAN + "\n" + _horizons("c", "cat_ev", "category_id")

USER_ITEM_RECENCY = WITH_CLEAN + "\n" + _recency("ui", UI_EV, "user_id, item_id")
USER_CATEGORY_RECENCY = WITH_CLEAN + "\n" + _recency("uc", UC_EV, "user_id, category_id")

USER_CATEGORY_FUNNEL = WITH_CLEAN + "\n" + _funnel("uc", UC_EV, "user_id, category_id")
USER_ITEM_FUNNEL = WITH_CLEAN + "\n" + _funnel("ui", UI_EV, "user_id, item_id", "m")

INTERACTION_RANK = WITH_CLEAN + "," + RANK_CTE + "\nSELECT user_id, item_id, ui_rank_total, ui_rank_cart FROM ranks"

RANKED_ITEMS = WITH_CLEAN + "," + RANK_CTE + """
SELECT user_id, item_id, s_total / 3465.0::DOUBLE AS score,
       row_number() OVER (ORDER BY user_id, s_total DESC, item_id) AS line
FROM rank_scores"""


def _merged(grain: str, src: str, keys: str, candidate: str = "NULL", join: str = "") -> str:
    """One grain of the merged tables: counts and times over the events of ``src``, with catalog fan-out ``m``."""
    columns = ", ".join(f"{c if c in keys.split(', ') else 'NULL::BIGINT'} AS {c}"
                        for c in ("user_id", "item_id", "category_id"))
    return f"""SELECT '{grain}' AS grain, {columns}, day, behavior, cnt, first_time, last_time,
  CAST({candidate} AS BIGINT) AS candidate_category
FROM (SELECT {keys}, day, behavior, CAST(sum(m) AS BIGINT) AS cnt, min(event_time) AS first_time,
             max(event_time) AS last_time FROM {src} GROUP BY {keys}, day, behavior) {join}"""


MERGED_SHARD_TABLES = WITH_CLEAN + "\n" + "\nUNION ALL\n".join([
    _merged("category", "(SELECT *, 1 AS m FROM cat_ev)", "category_id"),
    _merged("user_category", "(SELECT *, 1 AS m FROM cat_ev)", "user_id, category_id", "cc",
            "LEFT JOIN (SELECT user_id, category_id, category_id AS cc FROM cand_cat) USING (user_id, category_id)"),
    _merged("item", "item_ev", "item_id"),
    _merged("user_item", "item_ev", "user_id, item_id, category_id", "cc",
            "LEFT JOIN (SELECT user_id, item_id, category_id AS cc FROM cand) USING (user_id, item_id)"),
    _merged("recent", "(SELECT *, 1 AS m FROM clean WHERE age BETWEEN 1 AND 5)", "user_id, item_id"),
])


def _user_recency(ref: str = "2014-12-18") -> str:
    cols = ", ".join(
        f"CAST(date_diff('hour', max(CASE WHEN behavior = {code} THEN event_time END), "
        f"TIMESTAMP '{ref} 00:00:00') AS DOUBLE) AS u_hours_since_{name}"
        for code, name in ((1, "view"), (2, "fav"), (3, "cart"), (4, "buy")))
    return (f"SELECT user_id, {cols}, CAST(date_diff('hour', max(event_time), TIMESTAMP '{ref} 00:00:00') "
            f"AS DOUBLE) AS u_hours_since_any FROM clean GROUP BY user_id")


USER_RECENCY = WITH_CLEAN + "\n" + _user_recency()

_FEATURE_CTES = f""",
{RANK_CTE.strip()},
u_prof AS (SELECT user_id, {_profile("u")}
           FROM (SELECT user_id, {_counts()} FROM clean WHERE age > 1 GROUP BY user_id)),
u_hor AS ({_horizons("u", "clean", "user_id")}),
u_rec AS ({_user_recency()}),
i_prof AS (SELECT item_id, {_profile("i")}
           FROM (SELECT item_id, {_counts("m")} FROM item_ev GROUP BY item_id)),
i_dec AS ({_decayed("i", "item_ev", "item_id", "m")}),
c_prof AS (SELECT category_id, {_profile("c")}
           FROM (SELECT category_id, {_counts()} FROM cat_ev GROUP BY category_id)),
c_hor AS ({_horizons("c", "cat_ev", "category_id")}),
ui_prof AS (SELECT user_id, item_id, {_profile("ui")}
            FROM (SELECT user_id, item_id, {_counts("m")} FROM {UI_EV} GROUP BY user_id, item_id)),
ui_dec AS ({_decayed("ui", UI_EV, "user_id, item_id", "m")}),
ui_rec AS ({_recency("ui", UI_EV, "user_id, item_id")}),
uc_prof AS (SELECT user_id, category_id, {_profile("uc")}
            FROM (SELECT user_id, category_id, {_counts()} FROM {UC_EV} GROUP BY user_id, category_id)),
uc_dec AS ({_decayed("uc", UC_EV, "user_id, category_id")}),
uc_rec AS ({_recency("uc", UC_EV, "user_id, category_id")}),
uc_fun AS ({_funnel("uc", UC_EV, "user_id, category_id")})"""

_FEATURE_JOINS = """FROM cand p
LEFT JOIN u_prof USING (user_id)
LEFT JOIN (SELECT user_id, u_cart AS u_d1_cart FROM u_hor WHERE horizon = 1) h1 USING (user_id)
LEFT JOIN (SELECT user_id, u_total AS u_d3_total, u_buy_per_view AS u_d3_buy_per_view, u_view AS u_d10_view
           FROM u_hor WHERE horizon = 3) h3 USING (user_id)
LEFT JOIN (SELECT user_id, u_view AS u10_view, u_fav AS u10_fav, u_cart AS u10_cart, u_buy AS u10_buy,
                  u_total AS u10_total FROM u_hor WHERE horizon = 10) h10 USING (user_id)
LEFT JOIN u_rec USING (user_id)
LEFT JOIN i_prof USING (item_id)
LEFT JOIN i_dec USING (item_id)
LEFT JOIN c_prof ON c_prof.category_id = p.category_id
LEFT JOIN (SELECT category_id, c_total AS c_d3_total FROM c_hor WHERE horizon = 3) ch3 ON ch3.category_id = p.category_id
LEFT JOIN (SELECT category_id, c_cart AS c_d1_cart FROM c_hor WHERE horizon = 1) ch1 ON ch1.category_id = p.category_id
LEFT JOIN ui_prof USING (user_id, item_id)
LEFT JOIN ui_dec USING (user_id, item_id)
LEFT JOIN ui_rec USING (user_id, item_id)
LEFT JOIN ranks USING (user_id, item_id)
LEFT JOIN uc_prof ON uc_prof.user_id = p.user_id AND uc_prof.category_id = p.category_id
LEFT JOIN uc_dec ON uc_dec.user_id = p.user_id AND uc_dec.category_id = p.category_id
LEFT JOIN uc_rec ON uc_rec.user_id = p.user_id AND uc_rec.category_id = p.category_id
LEFT JOIN uc_fun ON uc_fun.user_id = p.user_id AND uc_fun.category_id = p.category_id"""

MODEL_FEATURES = [
    "u_view", "u_cart", "u_buy", "u_total", "u_buy_per_view", "u_cart_share", "u_d1_cart", "u_d3_total",
    "u_d3_buy_per_view", "i_buy", "i_total", "i_buy_per_view", "i_d10_buy", "i_d10_total", "c_buy_per_view",
    "c_d3_total", "c_d1_cart", "ui_view", "ui_fav", "ui_cart", "ui_buy", "ui_total", "ui_intent_per_view",
    "ui_d10_view", "ui_d10_cart", "ui_d10_total", "ui_hours_since_view", "ui_hours_since_cart",
    "ui_hours_since_buy", "ui_rank_total", "ui_rank_cart", "uc_view", "uc_buy", "uc_d10_total",
    "uc_hours_since_cart", "uc_view_to_buy_hours", "uc_converted_views",
]

_MATRIX_CTE = WITH_CLEAN + _FEATURE_CTES + f""",
matrix AS (SELECT p.user_id, p.item_id, p.category_id, {", ".join(MODEL_FEATURES)}
{_FEATURE_JOINS})"""

MODEL_INPUT_MATRIX = _MATRIX_CTE + f"\nSELECT user_id, item_id, {', '.join(MODEL_FEATURES)} FROM matrix"

ANY_BEHAVIOR_RECENCY = WITH_CLEAN + _FEATURE_CTES + """
SELECT p.user_id, p.item_id,
  least(ui_hours_since_view, ui_hours_since_fav, ui_hours_since_cart, ui_hours_since_buy) AS ui_hours_since_any,
  least(uc_hours_since_view, uc_hours_since_fav, uc_hours_since_cart, uc_hours_since_buy) AS uc_hours_since_any
""" + _FEATURE_JOINS


def _quotient(num: str, den: str) -> str:
    return (f"CASE WHEN {num} IS NULL OR {den} IS NULL THEN NULL WHEN {den} <> 0 THEN {num} / {den} "
            f"WHEN {num} > 0 THEN CAST('Infinity' AS DOUBLE) END")


CROSS_GRAIN_SHARES = WITH_CLEAN + _FEATURE_CTES + "\nSELECT p.user_id, p.item_id,\n  " + ",\n  ".join(
    [f"{_quotient(f'ui_d10_{m}', f'u10_{m}')} AS ui_over_u_d10_{m}" for m in ("view", "fav", "cart", "buy", "total")]
    + [f"{_quotient(f'ui_d10_{m}', f'uc_d10_{m}')} AS ui_over_uc_d10_{m}"
       for m in ("view", "fav", "cart", "buy", "total")]) + "\n" + _FEATURE_JOINS.replace(
    "LEFT JOIN ui_dec USING (user_id, item_id)",
    "LEFT JOIN (SELECT user_id, item_id, ui_d10_view, ui_d10_fav, ui_d10_cart, ui_d10_buy, ui_d10_total "
    "FROM ui_dec) ui_dec USING (user_id, item_id)")

_UI_ANY = "least(ui_hours_since_view, ui_hours_since_fav, ui_hours_since_cart, ui_hours_since_buy)"
_UC_ANY = "least(uc_hours_since_view, uc_hours_since_fav, uc_hours_since_cart, uc_hours_since_buy)"

RELATIVE_RECENCY = WITH_CLEAN + _FEATURE_CTES + "\nSELECT p.user_id, p.item_id,\n  " + ",\n  ".join(
    [f"ui_hours_since_{b} - u_hours_since_{b} AS ui_minus_u_hours_since_{b}" for b in ("view", "fav", "cart", "buy")]
    + [f"{_UI_ANY} - u_hours_since_any AS ui_minus_u_hours_since_any"]
    + [f"uc_hours_since_{b} - u_hours_since_{b} AS uc_minus_u_hours_since_{b}" for b in ("view", "fav", "cart", "buy")]
    + [f"{_UC_ANY} - u_hours_since_any AS uc_minus_u_hours_since_any"]) + "\n" + _FEATURE_JOINS

# Tree walk: one row per (pair, model, tree) follows the nodes from the root to a leaf.
_SCORES_CTE = "WITH RECURSIVE " + _MATRIX_CTE[len("WITH "):] + f""",
long_values AS (
  UNPIVOT (SELECT user_id, item_id, {", ".join(f"CAST({n} AS DOUBLE) AS {n}" for n in MODEL_FEATURES)} FROM matrix)
  ON {", ".join(MODEL_FEATURES)} INTO NAME feature VALUE value
),
nodes AS (SELECT DISTINCT * FROM ensemble_nodes),
walk AS (
  SELECT p.user_id, p.item_id, n.model_id, n.tree_id, n.node_id, 0 AS depth
  FROM matrix p CROSS JOIN (SELECT model_id, tree_id, node_id FROM nodes WHERE node_id = 0) n
  UNION ALL
  SELECT w.user_id, w.item_id, w.model_id, w.tree_id,
         CASE WHEN v.value IS NULL THEN n.missing_id
              WHEN CAST(CAST(v.value AS FLOAT) AS DOUBLE) < n.split THEN n.yes_id ELSE n.no_id END,
         w.depth + 1
  FROM walk w
  JOIN nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  LEFT JOIN long_values v ON v.user_id = w.user_id AND v.item_id = w.item_id AND v.feature = n.feature
  WHERE n.feature IS NOT NULL
),
scores AS (
  SELECT w.user_id, w.item_id, w.model_id, e.base_score + sum(n.leaf) AS score
  FROM walk w
  JOIN nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN ensembles e ON e.model_id = w.model_id
  WHERE n.feature IS NULL
  GROUP BY w.user_id, w.item_id, w.model_id, e.base_score
),
screened AS (
  SELECT user_id, item_id, avg(score) AS screen_score FROM scores WHERE model_id BETWEEN 0 AND 4
  GROUP BY user_id, item_id HAVING avg(score) > 2
),
means AS (
  SELECT s.user_id, s.item_id, avg(score) AS score FROM scores s
  JOIN screened USING (user_id, item_id) WHERE model_id BETWEEN 0 AND 49 GROUP BY s.user_id, s.item_id
),
grid AS (
  SELECT CAST(i AS DOUBLE) / 500 AS t, i FROM range(500, 2500) r(i)
),
counts AS (
  SELECT g.t, g.i, count(m.score) AS cnt FROM grid g LEFT JOIN means m ON m.score > g.t GROUP BY g.t, g.i
),
best AS (
  SELECT t AS threshold, cnt AS count, abs(38000 - cnt) AS gap FROM counts ORDER BY gap, i LIMIT 1
)"""

SCORE_MODEL = _SCORES_CTE + "\nSELECT user_id, item_id, model_id, score FROM scores"
PRESCREEN = _SCORES_CTE + "\nSELECT user_id, item_id, screen_score FROM screened"
ENSEMBLE_MEAN = _SCORES_CTE + "\nSELECT user_id, item_id, score FROM means"
THRESHOLD_SEARCH = _SCORES_CTE + "\nSELECT threshold, CAST(count AS BIGINT) AS count, CAST(gap AS BIGINT) AS gap FROM best"
SELECT_BY_TARGET_COUNT = _SCORES_CTE + """
SELECT user_id, item_id, score FROM means WHERE score > (SELECT threshold FROM best)"""
CASCADE_PREDICT = _SCORES_CTE + """
SELECT user_id, item_id FROM means WHERE score > (SELECT threshold FROM best)"""

SCORE_PREVIEW = _SCORES_CTE + """,
first5 AS (SELECT user_id, item_id FROM matrix ORDER BY user_id, item_id LIMIT 5)
SELECT f.user_id, f.item_id,
  max(CASE WHEN model_id = 0 THEN score END) AS pred0, max(CASE WHEN model_id = 1 THEN score END) AS pred1,
  max(CASE WHEN model_id = 2 THEN score END) AS pred2, max(CASE WHEN model_id = 3 THEN score END) AS pred3,
  max(CASE WHEN model_id = 4 THEN score END) AS pred4,
  avg(CASE WHEN model_id BETWEEN 0 AND 4 THEN score END) AS pred
FROM first5 f JOIN scores s USING (user_id, item_id) GROUP BY f.user_id, f.item_id"""

SINGLE_MODEL_PREDICT = _SCORES_CTE + """,
kept AS (SELECT user_id, item_id, score FROM scores WHERE model_id = 50 AND score > 1.3),
single_counts AS (
  SELECT CAST(i AS DOUBLE) / 100 AS t, i, count(k.score) AS cnt
  FROM range(0, 1000) r(i) LEFT JOIN kept k ON k.score > CAST(i AS DOUBLE) / 100 GROUP BY i
),
single_best AS (SELECT t FROM single_counts ORDER BY abs(33000 - cnt), i LIMIT 1)
SELECT user_id, item_id FROM kept WHERE score > (SELECT t FROM single_best)"""

_ACTUAL = """,
late AS (
  SELECT user_id, item_id, behavior_type, item_category, ts FROM typed
  WHERE behavior_type = 4 AND item_category IS NOT NULL AND ts >= TIMESTAMP '{d} 00:00:00'
    AND ts < TIMESTAMP '{d} 00:00:00' + INTERVAL 1 DAY
),
actual AS (
  SELECT DISTINCT user_id, item_id FROM late
  WHERE item_category IN (SELECT category_id FROM cats) AND item_id IN (SELECT item_id FROM items)
),
predicted AS (SELECT user_id, item_id FROM means WHERE score > (SELECT threshold FROM best)),
metrics AS (
  SELECT (SELECT count(*) FROM predicted) AS predicted, (SELECT count(*) FROM actual) AS actual,
         (SELECT count(*) FROM predicted JOIN actual USING (user_id, item_id)) AS hits
)
SELECT predicted, actual, hits,
  CASE WHEN predicted > 0 THEN CAST(hits AS DOUBLE) / predicted END AS precision,
  CASE WHEN actual > 0 THEN CAST(hits AS DOUBLE) / actual END AS recall,
  CASE WHEN hits > 0 THEN 2 * (CAST(hits AS DOUBLE) / predicted) * (CAST(hits AS DOUBLE) / actual)
       / ((CAST(hits AS DOUBLE) / predicted) + (CAST(hits AS DOUBLE) / actual)) END AS f1
FROM metrics"""

EVALUATE_PREDICTIONS = _SCORES_CTE + _ACTUAL.format(d="2014-12-19")

TRAINING_SAMPLE_IDS = "WITH " + _clean("2014-12-18") + """
SELECT user_id, item_id, 'train_' || CAST(user_id AS VARCHAR) || '_' || CAST(item_id AS VARCHAR) AS sample_id
FROM cand"""


CANDIDATE_RECALL = WITH_CLEAN + """,
late AS (
  SELECT DISTINCT user_id, item_id FROM typed
  WHERE behavior_type = 4 AND item_category IS NOT NULL AND ts >= TIMESTAMP '2014-12-19 00:00:00'
    AND ts < TIMESTAMP '2014-12-20 00:00:00'
    AND item_category IN (SELECT category_id FROM cats) AND item_id IN (SELECT item_id FROM items)
)
SELECT count(*) AS actual, count(c.user_id) AS covered,
       CASE WHEN count(*) > 0 THEN CAST(count(c.user_id) AS DOUBLE) / count(*) END AS recall
FROM late l LEFT JOIN cand c USING (user_id, item_id)"""


def _previous_day(sql: str) -> str:
    """The same query one day earlier: the user recency reference hour moves too."""
    return sql.replace("2014-12-18", "2014-12-17").replace("2014-12-19", "2014-12-18")


BACKTEST_PREVIOUS_DAY = _previous_day(_SCORES_CTE) + _ACTUAL.format(d="2014-12-18")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL of its result."""
    return {
        "ingest_behavior_log": INGEST_BEHAVIOR_LOG,
        "quarantine_invalid_rows": QUARANTINE_INVALID_ROWS,
        "ingest_target_items": INGEST_TARGET_ITEMS,
        "daily_summary_build": DAILY_SUMMARY,
        "feature_table_io": DAILY_SUMMARY,
        "streaming_daily_summary": DAILY_SUMMARY,
        "incremental_summary_upsert": DAILY_SUMMARY,
        "catalog_categories": CATALOG_CATEGORIES,
        "scope_to_categories": SCOPE_TO_CATEGORIES,
        "scope_to_items": SCOPE_TO_ITEMS,
        "trailing_window": TRAILING_WINDOW,
        "history_cutoff": HISTORY_CUTOFF,
        "candidate_pairs": CANDIDATE_PAIRS,
        "streaming_candidate_refresh": CANDIDATE_PAIRS,
        "candidate_categories": CANDIDATE_CATEGORIES,
        "user_daily_counts": USER_DAILY_COUNTS,
        "category_daily_counts": CATEGORY_DAILY_COUNTS,
        "user_category_daily_counts": USER_CATEGORY_DAILY_COUNTS,
        "user_item_daily_counts": USER_ITEM_DAILY_COUNTS,
        "item_daily_counts": ITEM_DAILY_COUNTS,
        "recent_pair_counts": RECENT_PAIR_COUNTS,
        "merge_shard_summaries": MERGE_SHARD_SUMMARIES,
        "merge_shard_tables": MERGED_SHARD_TABLES,
        "user_category_first_times": USER_CATEGORY_FIRST_TIMES,
        "user_category_last_times": USER_CATEGORY_LAST_TIMES,
        "user_item_last_times": USER_ITEM_LAST_TIMES,
        "behavior_pivot": BEHAVIOR_PIVOT,
        "candidate_pair_history": CANDIDATE_PAIR_HISTORY,
        "candidate_category_history": CANDIDATE_CATEGORY_HISTORY,
        "user_profile": USER_PROFILE,
        "item_profile": ITEM_PROFILE,
        "category_profile": CATEGORY_PROFILE,
        "user_item_profile": USER_ITEM_PROFILE,
        "user_category_profile": USER_CATEGORY_PROFILE,
        "item_decayed": ITEM_DECAYED,
        "user_item_decayed": USER_ITEM_DECAYED,
        "user_category_decayed": USER_CATEGORY_DECAYED,
        "user_item_decayed_tuned": USER_ITEM_DECAYED_TUNED,
        "user_horizons": USER_HORIZONS,
        "category_horizons": CATEGORY_HORIZONS,
        "user_item_recency": USER_ITEM_RECENCY,
        "user_category_recency": USER_CATEGORY_RECENCY,
        "user_category_funnel": USER_CATEGORY_FUNNEL,
        "user_item_funnel": USER_ITEM_FUNNEL,
        "interaction_rank": INTERACTION_RANK,
        "ranked_items": RANKED_ITEMS,
        "user_recency": USER_RECENCY,
        "any_behavior_recency": ANY_BEHAVIOR_RECENCY,
        "cross_grain_shares": CROSS_GRAIN_SHARES,
        "relative_recency": RELATIVE_RECENCY,
        "model_input_matrix": MODEL_INPUT_MATRIX,
        "score_model": SCORE_MODEL,
        "prescreen": PRESCREEN,
        "ensemble_mean": ENSEMBLE_MEAN,
        "cascade_predict": CASCADE_PREDICT,
        "write_predictions": CASCADE_PREDICT,
        "single_model_predict": SINGLE_MODEL_PREDICT,
        "score_preview": SCORE_PREVIEW,
        "evaluate_predictions": EVALUATE_PREDICTIONS,
        "backtest_previous_day": BACKTEST_PREVIOUS_DAY,
        "training_sample_ids": TRAINING_SAMPLE_IDS,
        "candidate_recall": CANDIDATE_RECALL,
    }
