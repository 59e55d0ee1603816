"""Billing jobs against independent SQL, plus hand-worked settlement cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from clinicflow.plans import billing as B
from clinicflow.plans.sqlfiles import load_sql
from clinicflow.sources.schemas import SCHEMAS
from tests.compare import assert_same

CASES = [
    ("bill_cash_flows", B.bill_cash_flows),
    ("bill_allowance_totals", B.bill_allowance_totals),
    ("bill_settlement_states", B.bill_settlement_states),
    ("bill_balances", B.bill_balances),
    ("settled_root_orders", B.settled_root_orders),
    ("paid_order_bills", B.paid_order_bills),
    ("payment_method_breakdown", B.payment_method_breakdown),
    ("daily_branch_takings", B.daily_branch_takings),
    ("outstanding_by_branch_month", B.outstanding_by_branch_month),
    ("settlement_anomalies", B.settlement_anomalies),
    ("late_transaction_audit", B.late_transaction_audit),
]


@pytest.mark.parametrize("name,fn", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, duck, name, fn):
    assert assert_same(fn(spark, sf001), duck, load_sql(name)) > 0


@pytest.mark.parametrize("name,fn", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name, fn):
    assert_same(fn(spark, odd), duck_odd, load_sql(name))


def _d(x):
    return Decimal(str(x)).quantize(Decimal("0.01"))


def test_settlement_cases(spark):
    ts = dt.datetime(2025, 1, 1, 9)
    # (bill id, total, returns, allowance amounts, detail amounts) -> expected state
    cases = [
        (1, 100, [100], [], [100, -100], "已結清(全退)"),
        (2, 100, [100], [], [100], "未結清(全退)"),
        (3, 100, [100], [], [-100], "異常(全退)"),
        (4, 100, [], [20], [80], "已結清(有折讓)"),
        (5, 100, [], [20], [100], "未結清(有折讓)"),
        (6, 100, [], [], [100], "已結清"),
        (7, 100, [], [], [120], "未結清"),
        (8, 0, [], [], [], "已結清(全退)"),
    ]
    bills = spark.createDataFrame(
        [(i, 1000 + i, _d(tot), _d(0), [_d(r) for r in rets],
          [(1, None, None, _d(a), None) for a in allow]) for i, tot, rets, allow, _, _ in cases],
        SCHEMAS["bills"])
    details = spark.createDataFrame(
        [(i * 10 + k, i, i, 0 if a > 0 else 1, ts, 1, "現金", _d(a), ts)
         for i, _, _, _, amounts, _ in cases for k, a in enumerate(amounts)],
        SCHEMAS["bill_transactions"])
    got = {r.bill_id: r.state for r in
           B.settlement_states_from(bills, B.jobs.cash_flows_from(details)).collect()}
    assert got == {i: state for i, *_, state in cases}


def test_stale_outstanding_edges(spark, tmp_path):
    as_of = "2026-01-01"
    old = dt.datetime(2025, 6, 1, 3)
    # (order id, created_at UTC, bill total, detail amounts); as_of minus 30 days is 2025-12-02.
    cases = [
        (1, dt.datetime(2025, 12, 1, 15, 59), 100, [50]),  # local 2025-12-01, 31 days: owed 50
        (2, dt.datetime(2025, 12, 1, 16, 0), 100, [50]),   # local 2025-12-02, 30 days: too young
        (3, old, 100, [100]),                               # paid in full
        (4, old, 100, [120]),                               # overpaid
        (5, old, 80, []),                                   # never paid: owed 80
        (6, old, 100, [100, -40]),                          # refunded 40: owed 40
        (7, old, 100, []),                                  # void: owes nothing
        (8, old, 100, []),                                  # returned in two halves: owes nothing
        (9, old, 100, [20]),                                # 30 and 10 returned: owed 40
    ]
    state, returns = {7: 900}, {8: [_d(50), _d(50)], 9: [_d(30), _d(10)]}
    orders = spark.createDataFrame(
        [(o, None, 1, 1, 7, created.date(), created, state.get(o, 1), None, None, _d(tot), _d(tot), None)
         for o, created, tot, _ in cases], SCHEMAS["clinic_orders"])
    bills = spark.createDataFrame(
        [(o, o, _d(tot), _d(0), returns.get(o, []), []) for o, _, tot, _ in cases], SCHEMAS["bills"])
    details = spark.createDataFrame(
        [(o * 10 + k, o, o, 0 if a > 0 else 1, old, 1, "現金", _d(a), old)
         for o, _, _, amounts in cases for k, a in enumerate(amounts)],
        SCHEMAS["bill_transactions"])
    for name, df in (("clinic_orders", orders), ("bills", bills), ("bill_transactions", details)):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {r.bill_id: (r.order_day, r.days_open, r.outstanding) for r in
           B.stale_outstanding_bills(spark, str(tmp_path), as_of=as_of).collect()}
    assert got == {1: (dt.date(2025, 12, 1), 31, _d(50)),
                   5: (dt.date(2025, 6, 1), 214, _d(80)),
                   6: (dt.date(2025, 6, 1), 214, _d(40)),
                   9: (dt.date(2025, 6, 1), 214, _d(40))}
