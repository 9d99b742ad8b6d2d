"""Hour parsing and date arithmetic, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted hour format of the log: ``yyyy-MM-dd HH`` after trimming blanks.
HOUR_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}\z"


def parse_log_hour(text: Column) -> Column:
    """The hour of a log row as TIMESTAMP_NTZ, or NULL when the text is not a real hour.

    Leading and trailing blanks are removed; then the text must match the pattern
    exactly, name a real calendar date and an hour from 00 to 23. The timestamp is
    built from its fields, so no time zone takes part.
    """
    t = F.trim(text)
    parts = [F.substring(t, 1, 4), F.substring(t, 6, 2), F.substring(t, 9, 2), F.substring(t, 12, 2)]
    built = F.try_make_timestamp_ntz(*[p.cast("int") for p in parts], F.lit(0), F.lit(0))
    return F.when(t.rlike(HOUR_TEXT_PATTERN), built)


def date_lit(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def timestamp_ntz_lit(value: dt.datetime | dt.date) -> Column:
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.make_timestamp_ntz(F.lit(value.year), F.lit(value.month), F.lit(value.day),
                                F.lit(value.hour), F.lit(value.minute), F.lit(value.second))


def as_of_hour(as_of: dt.date) -> Column:
    """Midnight at the start of the predicted day."""
    return timestamp_ntz_lit(as_of)


def age_days(day: Column, as_of: dt.date) -> Column:
    """Whole days from ``day`` to ``as_of``; yesterday has age 1."""
    return F.datediff(date_lit(as_of), day)


def hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` as a double (both are whole hours)."""
    return F.timestamp_diff("HOUR", start, end).cast("double")
