"""A hand-made log and catalog with the edge cases of every feature.

The rows are made up for the tests. The predicted day is 2014-12-19.
"""

import datetime as dt

LOG_ROWS = [
    # user, item, behaviour, geohash, category, hour, shard
    (1, 10, 1, None, 100, "2014-12-10 09", 0),   # inside 10 days, outside 5
    (1, 10, 1, None, 100, "2014-12-18 20", 0),   # last day; a view after the first buy
    (1, 10, 3, None, 100, "2014-12-18 21", 1),   # the only cart
    (1, 11, 4, None, 100, "2014-12-16 10", 1),   # a buy with no view of the item
    (1, 12, 1, None, 100, "2014-12-16 12", 2),   # catalog category, item outside the catalog; rank tie
    (1, 30, 1, None, 300, "2014-12-17 08", 2),   # category outside the catalog
    (2, 20, 4, None, 200, "2014-12-14 00", 3),   # first hour of the window; buy before view
    (2, 20, 1, None, 200, "2014-12-15 05", 3),   # negative view-to-buy gap
    (2, 11, 2, None, 100, "2014-12-13 23", 4),   # one hour before the window
    (3, 20, 3, None, 200, "2014-12-18 23", 4),   # user seen only on the last day
    # rows that validation removes
    (4, 10, 5, None, 100, "2014-12-18 10", 0),   # unknown behaviour code
    (4, 10, 1, None, None, "2014-12-18 10", 0),  # no category
    (4, 10, 1, None, 100, "2014-12-18 24", 0),   # hour 24
    (4, 10, 1, None, 100, "2014/12/18 10", 0),   # slashes
    (4, 10, 4, None, 100, "2014-12-19 08", 0),   # logged past the cut-off
]

CATALOG_ROWS = [
    (10, None, 100),
    (10, None, 100),   # item 10 listed twice
    (11, "x1", 100),
    (20, None, 200),
]

AS_OF = dt.date(2014, 12, 19)


def frames(spark):
    from basketcast import schema

    log = spark.createDataFrame(LOG_ROWS, schema.BEHAVIOR_LOG)
    catalog = spark.createDataFrame(CATALOG_ROWS, schema.TARGET_ITEMS)
    return log, catalog
