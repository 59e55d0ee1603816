"""Renewal jobs on hand-worked chains."""

from __future__ import annotations

import datetime as dt

import pytest

from clinicflow.plans import renewals as RN
from clinicflow.plans.renewals.jobs import chain_depths, flags_from


EFF = ("root_order_id long, client_id long, user_id long, branch_id long, order_date date, "
       "category string, class_started_at timestamp_ntz, class_finished_at timestamp_ntz, "
       "effective_start date")


def _eff(spark, rows):
    out = []
    for root, day, cat, class_day in rows:
        start = dt.datetime.combine(class_day, dt.time(9)) if class_day else None
        fin = start + dt.timedelta(days=60) if start else None
        eff = day if cat == "標準療程(初)" or not class_day else class_day
        out.append((root, 1, 7, 153, day, cat, start, fin, eff))
    return spark.createDataFrame(out, EFF)


def _depths(spark, rows):
    d = chain_depths(_eff(spark, rows))
    return {r.depth: r.order_date for r in d.collect()}


def test_every_path_counts_not_only_greedy(spark):
    D = dt.date
    rows = [(1, D(2025, 1, 20), "標準療程(初)", None),
            (2, D(2025, 1, 25), "標準療程(續)", D(2025, 1, 1)),
            (3, D(2025, 7, 10), "標準療程(續)", None),
            (4, D(2025, 8, 1), "標準療程(續-無線上)", None)]
    assert _depths(spark, rows) == {1: D(2025, 1, 25), 2: D(2025, 8, 1)}


@pytest.mark.parametrize("renewal,expected", [(dt.date(2025, 2, 28), {1}), (dt.date(2025, 3, 1), set())])
def test_window_is_six_calendar_months(spark, renewal, expected):
    rows = [(1, dt.date(2024, 8, 31), "標準療程(初)", None), (2, renewal, "標準療程(續)", None)]
    assert set(_depths(spark, rows)) == expected


def test_same_day_renewal_never_counts(spark):
    rows = [(1, dt.date(2025, 3, 3), "標準療程(初)", None), (2, dt.date(2025, 3, 3), "標準療程(續)", None)]
    f = flags_from(_eff(spark, rows)).collect()
    assert [r.renew_1 for r in f] == [0]


def test_flags_never_rise_with_depth(spark, sf001):
    for r in RN.renewal_flags(spark, sf001).collect():
        flags = [r[f"renew_{n}"] for n in range(1, 7)]
        assert flags == sorted(flags, reverse=True)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_chain_members_round_trip(spark, request, folder):
    """Dropping the member columns gives the depths back, and each member is an assigned renewal."""
    where = request.getfixturevalue(folder)
    members = RN.renewal_chain_members(spark, where).collect()
    key = ("initial_root_order_id", "initial_class_started_at", "initial_class_finished_at")
    depth_rows = sorted(tuple(r[c] for c in (*key, "depth", "order_date", "effective_start"))
                        for r in RN.renewal_chain_depths(spark, where).collect())
    assert sorted(tuple(r[c] for c in (*key, "depth", "order_date", "effective_start"))
                  for r in members) == depth_rows
    assigned = {tuple(r[c] for c in (*key, "client_id", "user_id", "order_date",
                                     "renewal_root_order_id"))
                for r in RN.renewal_assignment(spark, where).collect()}
    for r in members:
        assert tuple(r[c] for c in (*key, "client_id", "user_id", "order_date",
                                    "renewal_root_order_id")) in assigned
    if folder == "sf001":
        assert members
