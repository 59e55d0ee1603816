"""Picking rows within groups: first per group, first with ties, priority ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def priority(col: Column, ordered: Sequence[str], default: int | None = None) -> Column:
    """Position (1-based) of `col` in `ordered`; `default` (len+1) for anything else."""
    other = len(ordered) + 1 if default is None else default
    expr = None
    for i, value in enumerate(ordered, start=1):
        expr = F.when(col == value, F.lit(i)) if expr is None else expr.when(col == value, F.lit(i))
    return F.lit(other) if expr is None else expr.otherwise(F.lit(other))


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each group under a total `order` (ROW_NUMBER = 1).

    Spark plans the filter on row_number as a WindowGroupLimit, which drops losing rows
    before the full window sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def first_with_ties(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep every row whose `order_col` equals its group's minimum (RANK = 1).

    One shuffle by the group keys and a partition-wide min; NULL keys form their own group.
    """
    w = Window.partitionBy(*keys)
    return (df.withColumn("_min", F.min(order_col).over(w))
            .filter(F.col(order_col) == F.col("_min")).drop("_min"))
