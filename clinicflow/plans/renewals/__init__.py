"""Treatment package jobs: category totals, package orders, effective starts, renewal
assignment, chain depths and members, flags and the renewal retention reports."""

from clinicflow.plans.renewals.jobs import (
    asof_weight_at_initial,
    order_category_totals,
    renewal_assignment,
    renewal_chain_depths,
    renewal_chain_members,
    renewal_flags,
    renewal_retention,
    renewal_retention_by_branch,
    treatment_effective_start,
    treatment_package_orders,
)

__all__ = [
    "order_category_totals", "treatment_package_orders", "treatment_effective_start",
    "renewal_assignment", "renewal_chain_depths", "renewal_chain_members", "renewal_flags", "renewal_retention",
    "renewal_retention_by_branch", "asof_weight_at_initial",
]
