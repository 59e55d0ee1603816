"""Funnel jobs against independent SQL, plus the approximate count against the exact one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clinicflow.plans import funnel as FN
from clinicflow.plans.sqlfiles import load_sql
from tests.compare import assert_same

CASES = [
    ("visit_no_show_rate", FN.visit_no_show_rate),
]


@pytest.mark.parametrize("name,fn", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, duck, name, fn):
    assert assert_same(fn(spark, sf001), duck, load_sql(name)) > 0


@pytest.mark.parametrize("name,fn", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name, fn):
    assert_same(fn(spark, odd), duck_odd, load_sql(name))


def test_approx_clients_close_to_exact(spark, sf001, duck):
    got = {(r.branch_id, r.month): (r.visits, r.approx_clients)
           for r in FN.approx_clients_by_branch_month(spark, sf001).collect()}
    exact = duck.sql("""
        SELECT branch_id, CAST(date_trunc('month', CAST(time + INTERVAL 8 HOUR AS DATE)) AS DATE) AS m,
               count(*) AS visits, count(DISTINCT client_id) AS clients
        FROM (SELECT DISTINCT * FROM visits) WHERE state = 2 AND client_id IS NOT NULL GROUP BY 1, 2
    """).fetchall()
    assert len(got) == len(exact)
    within = 0
    for b, m, visits, clients in exact:
        v, est = got[(b, m)]
        assert v == visits
        if clients < 100:
            assert est == clients
        within += abs(est - clients) <= 0.05 * clients
    assert within >= 0.95 * len(exact)


def test_unattributed_rows_keep_only_package_count(spark):
    from clinicflow.plans.funnel.jobs import _unattributed
    rows = [(153, None, "2025-10-01", 4, 1, 1, 2, 50), (153, None, "2025-11-01", 3, 1, 2, 0, 0),
            (153, "林志明醫師", "2025-10-01", 5, 1, 2, 2, 40)]
    df = spark.createDataFrame(rows, "branch_id long, doctor string, month string, "
                               "first_visits long, lab_clients long, consult_clients long, "
                               "package_clients long, package_rate long")
    got = [tuple(r) for r in _unattributed(df).collect()]
    assert got == [(153, "未經醫師轉單", "2025-10-01", 0, 0, 0, 2, 0)]


def test_band_match_edges_against_brute_force(spark):
    import datetime as dt

    from clinicflow.plans.funnel.jobs import match_in_band

    # Made-up visits around an order on 2025-03-10 for client 1 at branch 7: the band runs
    # from 2025-03-09 00:00 to 2025-03-11 00:00, both ends included.
    d = dt.date(2025, 3, 10)
    ts = dt.datetime
    visits = [
        (1, 1, 7, ts(2025, 3, 9, 0, 0, 0)),     # opening edge: matches
        (2, 1, 7, ts(2025, 3, 8, 23, 59, 59)),  # a second early: alone
        (3, 1, 7, ts(2025, 3, 11, 0, 0, 0)),    # closing edge: matches
        (4, 1, 7, ts(2025, 3, 11, 0, 0, 1)),    # a second late: alone
        (5, 1, 8, ts(2025, 3, 10, 12, 0, 0)),   # other branch: alone
        (6, None, 7, ts(2025, 3, 10, 12, 0, 0)),  # no client: alone
        (7, 2, 7, ts(2025, 3, 10, 9, 0, 0)),    # matches the second order
        (8, 1, 7, ts(2025, 3, 10, 18, 30, 0)),  # same day: matches both orders of client 1
    ]
    orders = [(100, 1, 7, d), (101, 1, 7, d - dt.timedelta(days=1)), (102, 2, 7, d),
              (103, 3, 7, d)]
    v = spark.createDataFrame(visits, "visit_id int, client_id int, branch_id int, "
                                      "local_time timestamp_ntz")
    o = spark.createDataFrame(orders, "parent_order_id int, client_id int, branch_id int, "
                                      "order_date date")
    got = sorted(((r.v_visit_id, r.o_parent_order_id)
                  for r in match_in_band(v, o).collect()), key=str)

    def in_band(vt, od):
        start = dt.datetime.combine(od, dt.time()) - dt.timedelta(days=1)
        return start <= vt <= start + dt.timedelta(days=2)

    pairs = [(vi, oi) for vi, vc, vb, vt in visits for oi, oc, ob, od in orders
             if vc is not None and vc == oc and vb == ob and in_band(vt, od)]
    want = pairs + [(vi, None) for vi, *_ in visits if vi not in {p[0] for p in pairs}]
    want += [(None, oi) for oi, *_ in orders if oi not in {p[1] for p in pairs}]
    assert got == sorted(want, key=str)
