"""basketcast: next-day purchase prediction from a shopping behaviour log, on Spark.

The package turns a log of views, favourites, cart additions and purchases plus a
catalog of target items into candidate user-item pairs, grain-level features,
tree-ensemble scores and a result set of about a requested size. Every step is a
``DataFrame -> DataFrame`` transformation, so Catalyst plans the whole job.
"""

from basketcast.config import Settings

__all__ = ["Settings"]
