"""Profile measures shared by every grain.

From the per-behaviour counts V, F, C, B (views, favourites, carts, buys) a
profile has 19 measures: the four counts, their six pair sums, the total, three
conversion ratios and five shares. Decayed counts use the hyperbolic weight
1 / (1 + k * age); to keep sums exact (ties in ranks, repeatable values) they
are summed as integers scaled by the least common multiple of the denominators.
"""

from __future__ import annotations

import math

# Measure names in column order, after the grain prefix.
PROFILE_MEASURES = (
    "view", "fav", "cart", "buy",
    "view_fav", "view_cart", "view_buy", "fav_cart", "fav_buy", "cart_buy",
    "total", "buy_per_view", "intent_per_view", "buy_per_intent",
    "view_share", "fav_share", "cart_share", "intent_share", "buy_share",
)

COUNT_MEASURES = ("view", "fav", "cart", "buy", "total")


def decay_scale(days: int, k: int) -> int:
    """Least common multiple of 1 + k * age for ages 1..days."""
    return math.lcm(*[1 + k * a for a in range(1, days + 1)])


def decay_weights(days: int, k: int) -> dict[int, int]:
    """Integer weight per age, equal to scale / (1 + k * age)."""
    scale = decay_scale(days, k)
    return {a: scale // (1 + k * a) for a in range(1, days + 1)}
