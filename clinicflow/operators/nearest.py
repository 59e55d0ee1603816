"""Nearest-in-time and as-of lookups without a per-anchor join.

A lateral "ORDER BY |distance| LIMIT 1" per anchor costs anchors x readings per key. Here the
answer depends only on an anchor's key and day, so both sides are first reduced to days:
readings to one candidate per key and day (a map-side aggregation), anchors to their distinct
(key, day) pairs. The two day lists are unioned and sorted once per key; a running `last`
gives the closest candidate at or before each anchor day and a reverse running `first` the
closest after. A window partition therefore holds at most two rows per calendar day of one
key, however many readings or anchors that key owns, and the result joins back to the
anchors on (key, day), which spreads even a hot key over its days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _fields(reading_id: str, reading_date: str, payload: Sequence[str]) -> list[str]:
    return [reading_id, reading_date, *[c for c in payload if c not in (reading_id, reading_date)]]


def _day_candidates(readings: DataFrame, key: str, date: str, rid: str,
                    payload: Sequence[str], prefer_high_id: bool) -> DataFrame:
    """One candidate per (key, day) as struct `_r` (id, date, payload): the lowest (or highest)
    reading id of that day. The undated readings of a key form one (key, NULL) group."""
    agg = F.max if prefer_high_id else F.min
    cols = [F.col(c) for c in _fields(rid, date, payload)]
    return (readings.filter(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("_k"), F.col(date).alias("_d"))
            .agg(agg(F.struct(*cols)).alias("_r")))


def _anchor_days(days: DataFrame, key: str, date: str, candidates: DataFrame,
                 dated_only: bool) -> DataFrame:
    """Distinct (key, day) anchor rows shaped like the candidates, tagged `_kind` 1."""
    d = days.select(F.col(key).alias("_k"), F.col(date).alias("_d")).filter(F.col("_k").isNotNull())
    if dated_only:
        d = d.filter(F.col("_d").isNotNull())
    return d.distinct().select("_k", "_d", F.lit(1).alias("_kind"),
                               F.lit(None).cast(candidates.schema["_r"].dataType).alias("_r"))


def nearest_days(days: DataFrame, readings: DataFrame, *, key: str, date: str,
                 reading_key: str, reading_date: str, reading_id: str,
                 payload: Sequence[str], out: str = "r") -> DataFrame:
    """For each distinct (`key`, `date`) of `days`, the reading of that key nearest in days.

    Order of preference: smallest absolute distance in days, then the earlier date, then the
    lower reading id; undated readings come after every dated one. A NULL anchor date takes
    the key's earliest dated reading; a NULL key matches nothing. Returns columns `_k`, `_d`
    and the chosen reading as struct `out` (id, date, payload), NULL when the key has none.
    """
    cand = _day_candidates(readings, reading_key, reading_date, reading_id, payload, False)
    stream = _anchor_days(days, key, date, cand, dated_only=False).unionByName(
        cand.select("_k", "_d", F.lit(0).alias("_kind"),
                    F.when(F.col("_d").isNotNull(), F.col("_r")).alias("_r"),
                    F.when(F.col("_d").isNull(), F.col("_r")).alias("_u")),
        allowMissingColumns=True)
    # NULL days sort first, so an undated anchor's "after" is the key's earliest dated reading.
    w = Window.partitionBy("_k").orderBy("_d", "_kind")
    before = F.last("_r", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Read backwards, so that the frame only ever grows by one row.
    back = Window.partitionBy("_k").orderBy(F.col("_d").desc_nulls_last(), F.col("_kind").desc())
    after = F.last("_r", ignorenulls=True).over(
        back.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    undated = F.min("_u").over(w.rowsBetween(Window.unboundedPreceding,
                                             Window.unboundedFollowing))
    picked = (stream.select("_k", "_d", "_kind", before.alias("_b"), after.alias("_a"),
                            undated.alias("_u"))
              .filter(F.col("_kind") == 1))
    take_before = F.col("_a").isNull() | (F.col("_b").isNotNull() & (
        F.datediff("_d", F.col("_b")[reading_date])
        <= F.datediff(F.col("_a")[reading_date], "_d")))
    dated = F.when(take_before, F.col("_b")).otherwise(F.col("_a"))
    return picked.select("_k", "_d", F.coalesce(dated, F.col("_u")).alias(out))


def latest_days(days: DataFrame, readings: DataFrame, *, key: str, date: str,
                reading_key: str, reading_date: str, reading_id: str,
                payload: Sequence[str], out: str = "r") -> DataFrame:
    """For each distinct dated (`key`, `date`) of `days`, the reading of that key with the
    latest date on or before it (equal dates go to the higher reading id), as struct `out`."""
    cand = _day_candidates(readings.filter(F.col(reading_date).isNotNull()), reading_key,
                           reading_date, reading_id, payload, True)
    stream = _anchor_days(days, key, date, cand, dated_only=True).unionByName(
        cand.select("_k", "_d", F.lit(0).alias("_kind"), "_r"))
    w = (Window.partitionBy("_k").orderBy("_d", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (stream.select("_k", "_d", "_kind", F.last("_r", ignorenulls=True).over(w).alias(out))
            .filter(F.col("_kind") == 1).drop("_kind"))


def attach_days(anchors: DataFrame, found: DataFrame, anchor_key: str, anchor_date: str,
                ) -> DataFrame:
    """Left-join a per-(key, day) result of `nearest_days` or `latest_days` to the anchors."""
    cond: Column = ((anchors[anchor_key] == found["_k"])
                    & anchors[anchor_date].eqNullSafe(found["_d"]))
    return anchors.join(found, cond, "left").drop("_k", "_d")


def nearest_by_date(anchors: DataFrame, readings: DataFrame, *, anchor_key: str,
                    anchor_date: str, reading_key: str, reading_date: str, reading_id: str,
                    payload: Sequence[str], out: str = "r") -> DataFrame:
    """Attach to each anchor the reading of the same key nearest in days (see `nearest_days`)."""
    found = nearest_days(anchors, readings, key=anchor_key, date=anchor_date,
                         reading_key=reading_key, reading_date=reading_date,
                         reading_id=reading_id, payload=payload, out=out)
    return attach_days(anchors, found, anchor_key, anchor_date)


def latest_on_or_before(anchors: DataFrame, readings: DataFrame, *, anchor_key: str,
                        anchor_date: str, reading_key: str, reading_date: str,
                        reading_id: str, payload: Sequence[str], out: str = "r") -> DataFrame:
    """As-of lookup: the reading of the same key with the latest date on or before the anchor's.

    Equal dates go to the higher reading id. Anchors without such a reading get NULL `out`.
    """
    found = latest_days(anchors, readings, key=anchor_key, date=anchor_date,
                        reading_key=reading_key, reading_date=reading_date,
                        reading_id=reading_id, payload=payload, out=out)
    return attach_days(anchors, found, anchor_key, anchor_date)
