"""Care jobs: every activity of a client in one table, and the episodes that they form."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.time import local_date
from clinicflow.operators.dedupe import drop_copies
from clinicflow.plans import config as C
from clinicflow.sources.tables import Tables, job

KINDS = ("visits", "orders", "dispensings", "readings", "classes")


@job
def activities(t: Tables) -> DataFrame:
    """(client_id, day, kind) of attended visits, orders that aren't void, dispensings, readings
    and registered classes; those without client or day are left out."""
    orders = t.clinic_orders
    dispensed = t.dispensings.select("order_id", local_date("created_at").alias("day")).join(
        orders.select(F.col("id").alias("order_id"), "client_id"), "order_id")
    found = {
        "visits": drop_copies(t.visits.filter(F.col("state") == C.STATE_ATTENDED).select("id", "client_id", "date"), ["id"])
        .select("client_id", F.col("date").alias("day")),
        "orders": orders.filter(F.col("state") != C.VOID_ORDER_STATE).select("client_id", F.col("order_date").alias("day")),
        "dispensings": dispensed.select("client_id", "day"),
        "readings": drop_copies(t.measurements.select("id", "member_id", "date"), ["id"])
        .select(F.col("member_id").alias("client_id"), F.col("date").alias("day")),
        "classes": t.class_enrolments.filter(F.col("aasm_state") == "registered")
        .select("client_id", local_date("started_at").alias("day")),
    }
    every = reduce(DataFrame.union, (found[k].withColumn("kind", F.lit(k)) for k in KINDS))
    return every.filter(F.col("client_id").isNotNull() & F.col("day").isNotNull())


@job
def care_episodes(t: Tables, gap_months: int = 6) -> DataFrame:
    """Episodes of care per client: which days they span and what happened in them.

    An activity more than `gap_months` calendar months after the client's previous day begins a
    new episode. Activities are counted per client and day first, so a client's window holds one
    row a day, however much happened on it.
    """
    days = activities(t).groupBy("client_id", "day").agg(*(F.count_if(F.col("kind") == k).alias(k) for k in KINDS))
    in_order = Window.partitionBy("client_id").orderBy("day")
    begins = F.coalesce(F.col("day") > F.add_months(F.lag("day").over(in_order), gap_months), F.lit(True))
    numbered = days.withColumn("_begins", begins.cast("int")).withColumn(
        "episode", F.sum("_begins").over(in_order).cast("int"))
    return numbered.groupBy("client_id", "episode").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("active_days"),
        *(F.sum(k).alias(k) for k in KINDS))
