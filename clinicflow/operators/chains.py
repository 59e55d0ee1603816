"""Bounded renewal chains, folded per chain instead of expanded path by path.

A chain starts at a seed (an initial package) and steps through later events of the same
seed: an event e follows p when p.date < e.date <= p.window_end. Every path counts, so the set
of depths at which e is reachable is {1 if the seed reaches e} united with {d + 1 for each depth
d of every p that reaches e}. Events are sorted by date and the depth sets, held as bitmasks,
are carried forward with one `aggregate` over the sorted array: no path rows are generated, and
the work per seed is quadratic only in that seed's own events (at most one per day).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def depth_masks(events: Column, seed_date: Column, seed_window_end: Column,
                max_depth: int) -> Column:
    """Annotate date-sorted events (structs with `date` and `window_end`) with `mask`.

    Bit d of `mask` is set when some path of exactly d steps from the seed ends at the event.
    """
    keep = (1 << (max_depth + 1)) - 2  # bits 1..max_depth
    empty = F.array().cast("array<struct<date:date,window_end:date,mask:int>>")

    def step(acc: Column, e: Column) -> Column:
        from_seed = F.when((seed_date < e["date"]) & (e["date"] <= seed_window_end),
                           F.lit(2)).otherwise(F.lit(0))
        preds = F.filter(acc, lambda p: (p["date"] < e["date"]) & (e["date"] <= p["window_end"]))
        carried = F.aggregate(preds, F.lit(0), lambda m, p: m.bitwiseOR(F.shiftleft(p["mask"], 1)))
        mask = from_seed.bitwiseOR(carried).bitwiseAND(F.lit(keep))
        return F.concat(acc, F.array(F.struct(e["date"].alias("date"),
                                              e["window_end"].alias("window_end"),
                                              mask.alias("mask"))))

    return F.aggregate(events, empty, step)


def has_depth(mask: Column, depth: int) -> Column:
    return mask.bitwiseAND(F.lit(1 << depth)) != 0
