"""Body-composition and lab readings: typing, validation, lookups and summaries."""

from clinicflow.plans.readings.jobs import (
    approx_weight_quantiles,
    body_composition_readings,
    hba1c_results,
    measurement_quarantine,
    measurement_sample_by_provider,
    member_monthly_weight,
    nearest_reading_per_visit,
)

__all__ = [
    "body_composition_readings", "hba1c_results", "measurement_quarantine",
    "member_monthly_weight", "nearest_reading_per_visit", "approx_weight_quantiles",
    "measurement_sample_by_provider",
]
