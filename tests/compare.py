"""Comparison of Spark results with DuckDB results, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("behavior_log", "target_items", "ensembles", "ensemble_nodes")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}") if digits else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records, digits: int) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def compare(spark_df, con, sql: str, digits: int = 12):
    """(equal, detail): column names and the row multisets must match."""
    rel = con.sql(sql)
    duck_cols = list(rel.columns)
    if list(spark_df.columns) != duck_cols:
        return False, f"columns differ: {spark_df.columns} vs {duck_cols}"
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    want = rows_of(rel.fetchall(), digits)
    if got == want:
        return True, f"{sum(got.values())} rows"
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, f"spark {sum(got.values())} vs duckdb {sum(want.values())}; extra {extra}; missing {missing}"
