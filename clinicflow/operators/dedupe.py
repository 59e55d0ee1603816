"""Removing repeated rows and keeping the newest version of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop exact repeated rows of a table whose rows equal in `key` are identical.

    Hashing the key alone shuffles the same rows as a full-row DISTINCT but compares less,
    and partial aggregation removes most copies before the shuffle.
    """
    return df.dropDuplicates(list(key))


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per `key`: the row with the greatest `order` tuple.

    Done as max(struct) in a hash aggregation, so a hot key is reduced map-side before the
    shuffle instead of being sorted in one task, as a row_number window would be.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in key]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      F.struct(*rest).alias("_row"))
    return (df.groupBy(*key).agg(F.max(packed).alias("_best"))
            .select(*key, "_best._row.*"))
