"""Run settings shared by all jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Behaviour codes of the log and the short names used in feature columns.
BEHAVIORS = {1: "view", 2: "fav", 3: "cart", 4: "buy"}

# The predicted day of the shipped log; the day before it is the training day.
PREDICTED_DAY = dt.date(2014, 12, 19)
TRAINING_DAY = dt.date(2014, 12, 18)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Settings:
    """Parameters of a prediction run.

    ``as_of`` is midnight at the start of the predicted day; every feature only
    sees events strictly before it.
    """

    as_of: dt.date = PREDICTED_DAY
    candidate_days: int = 5
    # The user profile leaves out the last ``user_profile_lag`` days.
    user_profile_lag: int = 1
    # Decayed counts: window of n days, weight 1 / (1 + k * age).
    decay_days: int = 10
    decay_k: int = 1
    horizons: tuple[int, ...] = tuple(range(1, 11))
    rank_days: int = 5
    rank_k: int = 2
    # Each catalog listing of an item multiplies its item and user-item counts.
    catalog_fanout: bool = True
    # Count only views up to the first buy in the view-to-buy funnel.
    before_buy_only: bool = False
    # Hour from which the user recency features are measured.
    user_recency_ref: dt.datetime = dt.datetime(2014, 12, 18, 0, 0)
    screen_models: tuple[int, ...] = tuple(range(5))
    screen_floor: float = 2.0
    cascade_models: tuple[int, ...] = tuple(range(50))
    target_count: int = 38000
    grid: tuple[int, int, int] = (500, 2500, 500)  # i from lo to hi-1, t = i / scale
    single_model: int = 50
    single_floor: float = 1.3
    single_target: int = 33000
    single_grid: tuple[int, int, int] = (0, 1000, 100)

    def with_as_of(self, as_of: dt.date | str) -> "Settings":
        as_of = as_date(as_of)
        shift = as_of - self.as_of
        return replace(self, as_of=as_of, user_recency_ref=self.user_recency_ref + shift)
