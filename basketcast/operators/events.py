"""Validation of the raw log: clean hourly events and quarantined rows.

A row is valid when it names a user and an item, its behaviour code is 1-4, its category is present and its
hour text is a real ``yyyy-MM-dd HH`` hour. Valid rows at or after the cut-off
(``as_of`` midnight) were logged past it and are quarantined too, so the clean
events and the quarantine together are exactly the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.functions import as_of_hour, parse_log_hour
from basketcast.functions.sqltext import sql_over
from basketcast.functions.timefmt import HOUR_TEXT_PATTERN

RAW_COLUMNS = ["user_id", "item_id", "behavior_type", "user_geohash", "item_category",
               "time_text", "shard"]
CLEAN_COLUMNS = ["user_id", "item_id", "behavior", "category_id", "event_time", "day", "shard"]


def rejection_reason(as_of: dt.date, event_time: Column | None = None) -> Column:
    """Why a raw row is not a clean event, or NULL when it is one."""
    if event_time is None:
        event_time = parse_log_hour(F.col("time_text"))
    behavior = F.col("behavior_type")
    return (F.when(F.col("user_id").isNull() | F.col("item_id").isNull(), F.lit("id"))
            .when(behavior.isNull() | ~behavior.between(1, 4), F.lit("behavior"))
            .when(F.col("item_category").isNull(), F.lit("category"))
            .when(event_time.isNull(), F.lit("time"))
            .when(event_time >= as_of_hour(as_of), F.lit("after_as_of")))


def event_time_sql(text: str = "time_text") -> str:
    """SQL twin of :func:`parse_log_hour`: the hour as TIMESTAMP_NTZ or NULL."""
    t = f"trim({text})"
    fields = ", ".join(f"CAST(substring({t}, {start}, {length}) AS INT)"
                       for start, length in ((1, 4), (6, 2), (9, 2), (12, 2)))
    # Backslashes are doubled for the SQL literal, and braces because the view name is formatted in later.
    pattern = HOUR_TEXT_PATTERN.replace("\\", "\\\\").replace("{", "{{").replace("}", "}}")
    return (f"CASE WHEN {t} RLIKE '{pattern}' "
            f"THEN try_make_timestamp_ntz({fields}, 0, 0) END")


def reason_sql(as_of: dt.date, event_time: str = "_event_time") -> str:
    """SQL twin of :func:`rejection_reason`."""
    cutoff = f"TIMESTAMP_NTZ'{as_of.isoformat()} 00:00:00'"
    return ("CASE WHEN user_id IS NULL OR item_id IS NULL THEN 'id' "
            "WHEN behavior_type IS NULL OR behavior_type NOT BETWEEN 1 AND 4 THEN 'behavior' "
            "WHEN item_category IS NULL THEN 'category' "
            f"WHEN {event_time} IS NULL THEN 'time' "
            f"WHEN {event_time} >= {cutoff} THEN 'after_as_of' END")


def _validated_sql(as_of: dt.date) -> str:
    """The view form reads each hour text once; a plain column would be worked out again for every condition on it."""
    parsed = f"SELECT * FROM {{src}} LATERAL VIEW explode(array({event_time_sql()})) AS _event_time"
    return f"SELECT *, {reason_sql(as_of)} AS _reason FROM ({parsed})"


CLEAN_SELECT = ("user_id, item_id, behavior_type AS behavior, item_category AS category_id, "
                "_event_time AS event_time, CAST(_event_time AS DATE) AS day, shard")


def with_validation(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Raw rows with the parsed hour and the rejection reason (NULL when clean)."""
    return sql_over(raw, _validated_sql(as_of))


def _clean_projection() -> list[Column]:
    return [
        F.col("user_id"), F.col("item_id"), F.col("behavior_type").alias("behavior"),
        F.col("item_category").alias("category_id"), F.col("_event_time").alias("event_time"),
        F.to_date(F.col("_event_time")).alias("day"), F.col("shard"),
    ]


def clean_events(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Valid rows before the cut-off; repeats stay, each is a separate action."""
    return sql_over(raw, f"SELECT {CLEAN_SELECT} FROM ({_validated_sql(as_of)}) WHERE _reason IS NULL")


def quarantined_rows(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows that are not clean events, unchanged, with the reason."""
    cols = ", ".join(RAW_COLUMNS)
    return sql_over(raw, f"SELECT {cols}, _reason AS reason FROM ({_validated_sql(as_of)}) "
                         f"WHERE _reason IS NOT NULL")


def late_day_events(raw: DataFrame, as_of: dt.date, days: int = 1) -> DataFrame:
    """Valid rows on the ``days`` days starting at ``as_of`` (held out as outcomes)."""
    start = as_of_hour(as_of)
    end = as_of_hour(as_of + dt.timedelta(days=days))
    validated = with_validation(raw, as_of)
    valid_late = (F.col("_reason") == "after_as_of") & (F.col("_event_time") < end)
    return validated.where(valid_late & (F.col("_event_time") >= start)).select(_clean_projection())
