"""Billing jobs: cash flows, allowances, settlement states, balances and takings."""

from clinicflow.plans.billing.jobs import (
    bill_allowance_totals,
    bill_balances,
    bill_cash_flows,
    bill_settlement_states,
    client_cohort_value,
    commission_clawback,
    daily_branch_takings,
    late_transaction_audit,
    outstanding_by_branch_month,
    paid_order_bills,
    payment_method_breakdown,
    revenue_cash_reconciliation,
    settled_root_orders,
    settlement_anomalies,
    settlement_states_from,
    stale_outstanding_bills,
)

__all__ = [
    "bill_cash_flows", "bill_allowance_totals", "bill_settlement_states", "bill_balances",
    "settled_root_orders", "paid_order_bills", "payment_method_breakdown",
    "daily_branch_takings", "outstanding_by_branch_month", "settlement_anomalies",
    "late_transaction_audit", "stale_outstanding_bills", "settlement_states_from",
    "client_cohort_value", "revenue_cash_reconciliation", "commission_clawback",
]
