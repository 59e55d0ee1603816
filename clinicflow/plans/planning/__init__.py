"""Planning jobs: how many visits each branch should expect."""

from clinicflow.plans.planning.jobs import attended_per_day, visit_demand_forecast

__all__ = ["attended_per_day", "visit_demand_forecast"]
