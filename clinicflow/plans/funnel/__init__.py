"""First-visit conversion funnel: eligible visits, order categories, visit/order
reconciliation, first follow-ups, outcomes, conversions, no-shows and the monthly report."""

from clinicflow.plans.funnel.jobs import (
    approx_clients_by_branch_month,
    child_order_categories,
    conversion_rates,
    eligible_visits,
    first_followup_days,
    first_visit_conversion,
    first_visit_no_shows,
    first_visit_outcomes,
    followup_conversions,
    funnel_order_categories,
    unattributed_package_sales,
    visit_no_show_rate,
    visit_order_reconciliation,
)

__all__ = [
    "eligible_visits", "child_order_categories", "funnel_order_categories",
    "visit_order_reconciliation", "first_followup_days", "first_visit_outcomes",
    "followup_conversions", "unattributed_package_sales", "conversion_rates",
    "first_visit_no_shows", "first_visit_conversion", "visit_no_show_rate",
    "approx_clients_by_branch_month",
]
