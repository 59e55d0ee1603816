"""Jobs that follow clients over all kinds of care they had."""

from clinicflow.plans.care.jobs import activities, care_episodes

__all__ = ["activities", "care_episodes"]
