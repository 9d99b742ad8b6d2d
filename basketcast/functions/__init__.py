"""Column expressions: time parsing, window ages, decay weights, ratios and profiles."""

from basketcast.functions.timefmt import (age_days, as_of_hour, date_lit, hours_between,
                                          parse_log_hour, timestamp_ntz_lit)
from basketcast.functions.measures import PROFILE_MEASURES, decay_scale, decay_weights

__all__ = [
    "age_days", "as_of_hour", "date_lit", "hours_between", "parse_log_hour", "timestamp_ntz_lit",
    "PROFILE_MEASURES", "decay_scale", "decay_weights",
]
