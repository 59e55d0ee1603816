"""Expected visits per branch and day, for planning doctors' shifts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.time import date_lit
from clinicflow.operators.dedupe import drop_copies
from clinicflow.plans import config as C
from clinicflow.sources.tables import Tables, job

WEEKDAYS = range(7)  # Monday is 0


@job
def attended_per_day(t: Tables, until: str | dt.date) -> DataFrame:
    """(branch_id, date, attended): attended visits per branch and day before `until`, copies counted once."""
    came = t.visits.filter((F.col("state") == C.STATE_ATTENDED) & (F.col("date") < date_lit(until))
                           & F.col("branch_id").isNotNull())
    return (drop_copies(came.select("id", "branch_id", "date"), ["id"])
            .groupBy("branch_id", "date").agg(F.count("*").alias("attended")))


@job
def visit_demand_forecast(t: Tables, start: str = C.FORECAST_START, horizon: int = C.FORECAST_DAYS,
                          level_days: int = C.FORECAST_LEVEL_DAYS, season_days: int = C.FORECAST_SEASON_DAYS,
                          prior: float = C.FORECAST_PRIOR) -> DataFrame:
    """Expected and actual attended visits per branch for each of `horizon` days from `start`.

    The forecast is the branch's daily average over the last `level_days` before `start` (fewer for a
    branch that opened since), times the share of the weekday in its last `season_days`. `prior` visits
    spread evenly over each weekday keep the shares of small branches close to even. Only visits before
    `start` enter it. A branch gets rows once it had an attended visit before `start`; one that had none
    within `level_days` is expected to have none. Visits without a branch are left out.

    Visits are counted per branch and day first, so a branch's group holds one row a day.
    """
    first, end = date_lit(start), dt.date.fromisoformat(str(start)) + dt.timedelta(days=horizon)
    past = F.col("date") < first
    seasonal = past & (F.col("date") >= F.date_sub(first, season_days))
    branches = attended_per_day(t, end).groupBy("branch_id").agg(
        F.min(F.when(past, F.col("date"))).alias("opened"),
        F.sum(F.when(past & (F.col("date") >= F.date_sub(first, level_days)), F.col("attended"))).alias("recent"),
        F.array(*(F.coalesce(F.sum(F.when(seasonal & (F.weekday("date") == d), F.col("attended"))), F.lit(0)) + prior
                  for d in WEEKDAYS)).alias("by_weekday"),
        F.map_from_entries(F.collect_list(F.when(~past, F.struct("date", "attended")))).alias("actual"),
    ).filter(F.col("opened").isNotNull())
    level = F.coalesce("recent", F.lit(0)) / F.least(F.datediff(first, "opened"), F.lit(level_days))
    share = F.col("by_weekday")[F.weekday("date")] / F.aggregate("by_weekday", F.lit(0.0), lambda a, b: a + b)
    days = branches.withColumn("date", F.explode(F.sequence(first, date_lit(end - dt.timedelta(days=1)))))
    return days.select("branch_id", "date", (level * share * len(WEEKDAYS)).alias("forecast"),
                       F.coalesce(F.try_element_at("actual", F.col("date")), F.lit(0)).alias("attended"))
