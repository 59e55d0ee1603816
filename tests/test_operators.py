"""Nearest-day and as-of lookups against a brute-force search over every anchor and reading.

The rows are generated for the test: small keys and day ranges so that ties, same-day
readings, undated readings and anchors, NULL keys and one key owning most rows all occur.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from clinicflow.operators.nearest import latest_on_or_before, nearest_by_date

BASE = dt.date(2025, 1, 1)


def _rows(seed: int):
    rnd = random.Random(seed)

    def key():
        r = rnd.random()
        return None if r < 0.05 else (1 if r < 0.5 else rnd.randint(2, 6))

    def day():
        return None if rnd.random() < 0.08 else BASE + dt.timedelta(days=rnd.randint(0, 40))

    anchors = [(i, key(), day()) for i in range(300)]
    readings = [(1000 + rnd.randint(0, 400), key(), day(), rnd.randint(40, 120))
                for _ in range(250)]
    # Readings are unique by id (drop repeated ids).
    seen, uniq = set(), []
    for r in readings:
        if r[0] not in seen:
            seen.add(r[0])
            uniq.append(r)
    return anchors, uniq


def _nearest(anchor, readings):
    _, k, d = anchor
    if k is None:
        return None
    mine = [r for r in readings if r[1] == k]
    dated = [r for r in mine if r[2] is not None]
    if dated:
        if d is None:
            return min(dated, key=lambda r: (r[2], r[0]))[0]
        return min(dated, key=lambda r: (abs((r[2] - d).days), r[2], r[0]))[0]
    undated = [r for r in mine if r[2] is None]
    return min(r[0] for r in undated) if undated else None


def _latest(anchor, readings):
    _, k, d = anchor
    if k is None or d is None:
        return None
    ok = [r for r in readings if r[1] == k and r[2] is not None and r[2] <= d]
    return max(ok, key=lambda r: (r[2], r[0]))[0] if ok else None


def _frames(spark, anchors, readings):
    a = spark.createDataFrame(anchors, "aid int, k int, d date")
    r = spark.createDataFrame(readings, "rid int, member int, day date, weight int")
    return a, r


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_nearest_matches_brute_force(spark, seed):
    anchors, readings = _rows(seed)
    a, r = _frames(spark, anchors, readings)
    got = nearest_by_date(a, r, anchor_key="k", anchor_date="d", reading_key="member",
                          reading_date="day", reading_id="rid", payload=["weight"])
    result = {row.aid: (row.r.rid if row.r else None) for row in got.collect()}
    assert len(result) == len(anchors) and got.count() == len(anchors)
    want = {x[0]: _nearest(x, readings) for x in anchors}
    assert result == want


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_latest_on_or_before_matches_brute_force(spark, seed):
    anchors, readings = _rows(seed)
    a, r = _frames(spark, anchors, readings)
    got = latest_on_or_before(a, r, anchor_key="k", anchor_date="d", reading_key="member",
                              reading_date="day", reading_id="rid", payload=["weight"])
    result = {row.aid: (row.r.rid if row.r else None) for row in got.collect()}
    assert got.count() == len(anchors)
    assert result == {x[0]: _latest(x, readings) for x in anchors}


def test_payload_travels_with_the_chosen_reading(spark):
    a = spark.createDataFrame([(1, 7, BASE)], "aid int, k int, d date")
    r = spark.createDataFrame([(10, 7, BASE - dt.timedelta(days=2), 80),
                               (11, 7, BASE + dt.timedelta(days=2), 81),
                               (12, 7, BASE + dt.timedelta(days=1), 82)],
                              "rid int, member int, day date, weight int")
    row = nearest_by_date(a, r, anchor_key="k", anchor_date="d", reading_key="member",
                          reading_date="day", reading_id="rid", payload=["weight"]).first()
    assert (row.r.rid, row.r.day, row.r.weight) == (12, BASE + dt.timedelta(days=1), 82)


def _neighbour_rows(seed: int):
    # Generated for the test: few keys (one owning most rows), several rows per day, NULL keys
    # and NULL values.
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        r = rnd.random()
        k = None if r < 0.05 else (1 if r < 0.6 else rnd.randint(2, 5))
        ts = dt.datetime(2025, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 6))
        v = None if rnd.random() < 0.1 else rnd.choice("abc")
        rows.append((k, ts, i, v))
    return rows


@pytest.mark.parametrize("previous", [True, False])
def test_neighbour_value_matches_sorted_scan(spark, previous):
    from pyspark.sql import functions as F

    from clinicflow.operators.sequence import neighbour_value

    rows = _neighbour_rows(7)
    df = spark.createDataFrame(rows, "k int, ts timestamp_ntz, id int, v string")
    got = neighbour_value(df, ["k"], ["ts", "id"], F.to_date("ts"), "v", "nb", previous)
    result = {r.id: r.nb for r in got.collect()}
    assert len(result) == len(rows) == got.count()
    want = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(seq):
            j = i - 1 if previous else i + 1
            want[r[2]] = seq[j][3] if 0 <= j < len(seq) else None
    assert result == want
