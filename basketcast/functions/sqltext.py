"""Running SQL text over a DataFrame.

A wide projection or aggregate built column by column costs one call into the
JVM per column and operator. Written as one SQL statement over a temporary
view it is parsed and analysed in a single call; the view is dropped as soon
as the statement is analysed, since the result keeps the resolved plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def sql_over(df: DataFrame, statement: str) -> DataFrame:
    """Run ``statement`` with ``{src}`` naming ``df``."""
    spark = df.sparkSession
    name = f"basketcast_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(name)
    try:
        return spark.sql(statement.format(src=name))
    finally:
        spark.catalog.dropTempView(name)


def ratio_sql(a: str, b: str, zero: str = "NULL") -> str:
    """a / b; 1 when only b is 0; ``zero`` when both are 0."""
    return (f"CASE WHEN ({b}) <> 0 THEN CAST(({a}) AS DOUBLE) / CAST(({b}) AS DOUBLE) "
            f"WHEN ({a}) > 0 THEN 1.0D ELSE {zero} END")


def share_sql(a: str, total: str, zero: str = "NULL") -> str:
    return f"CASE WHEN ({total}) <> 0 THEN CAST(({a}) AS DOUBLE) / CAST(({total}) AS DOUBLE) ELSE {zero} END"


def profile_sql(v: str, f: str, c: str, b: str, scale: int | None = None, zero: str = "NULL") -> dict[str, str]:
    """The 19 profile measures as SQL over count expressions (scaled sums when ``scale``)."""
    sums = {
        "view": v, "fav": f, "cart": c, "buy": b,
        "view_fav": f"{v} + {f}", "view_cart": f"{v} + {c}", "view_buy": f"{v} + {b}",
        "fav_cart": f"{f} + {c}", "fav_buy": f"{f} + {b}", "cart_buy": f"{c} + {b}",
        "total": f"{v} + {f} + {c} + {b}",
    }
    t = sums["total"]
    if scale is None:
        out = {m: f"CAST({x} AS BIGINT)" for m, x in sums.items()}
    else:
        out = {m: f"CAST({x} AS DOUBLE) / {float(scale)}D" for m, x in sums.items()}
    out.update({
        "buy_per_view": ratio_sql(b, v, zero),
        "intent_per_view": ratio_sql(f"{f} + {c}", v, zero),
        "buy_per_intent": ratio_sql(b, f"{f} + {c}", zero),
        "view_share": share_sql(v, t, zero),
        "fav_share": share_sql(f, t, zero),
        "cart_share": share_sql(c, t, zero),
        "intent_share": share_sql(f"{f} + {c}", t, zero),
        "buy_share": share_sql(b, t, zero),
    })
    return out
