"""Neighbouring rows in a per-key sequence, without one window over a whole key.

`lag`/`lead` over `Window.partitionBy(key)` sorts every row of a key in one task, so a key
holding a third of the data becomes a third of the job in one task. Here the sequence is cut
into calendar days: neighbours inside a (key, day) come from a window over that day only, and
the neighbour across a day boundary comes from a second window over one summary row per
(key, day), which is bounded by the calendar however many rows the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _edges(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """First and last (order..., value) of each (key, day), as structs, one row per day."""
    row = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    return df.groupBy(*keys, "_day").agg(F.min(row).alias("_first"), F.max(row).alias("_last"))


def neighbour_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], day: Column,
                    value: str, out: str, previous: bool = True) -> DataFrame:
    """Add column `out`: `value` of the previous (or next) row of the same key under `order`.

    `order` must give a total order within a key (add a unique id as the last column) and
    `day` must not decrease along it (a calendar day of the leading order column). The first
    (or last) row of each key gets NULL.
    """
    d = df.withColumn("_day", day)
    within = Window.partitionBy(*keys, "_day").orderBy(*order)
    shift = F.lag if previous else F.lead
    # Shifting a constant is NULL only on the day's first (or last) row, even if `value` is NULL.
    d = (d.withColumn("_n", shift(value).over(within))
         .withColumn("_edge", shift(F.lit(1)).over(within).isNull()))

    days = Window.partitionBy(*keys).orderBy("_day")
    edges = _edges(d, keys, order, value)
    other = (F.lag(F.col("_last._v")).over(days) if previous
             else F.lead(F.col("_first._v")).over(days))
    across = edges.select(*keys, "_day", other.alias("_x"))
    cond = [d[k].eqNullSafe(across[k]) for k in keys] + [d["_day"] == across["_day"]]
    j = d.join(across, cond, "left").select(d["*"], across["_x"])
    filled = F.when(F.col("_edge"), F.col("_x")).otherwise(F.col("_n"))
    return j.withColumn(out, filled).drop("_day", "_n", "_edge", "_x")
