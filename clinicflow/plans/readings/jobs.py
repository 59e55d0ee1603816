"""Readings jobs: typed InBody metrics, HbA1c text, quarantine and per-member summaries."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.functions import json as J
from clinicflow.functions.numbers import is_plain_decimal
from clinicflow.functions.time import month_start
from clinicflow.operators.dedupe import drop_copies
from clinicflow.operators.nearest import nearest_by_date
from clinicflow.plans import config as C
from clinicflow.session import scratch_dir, shared
from clinicflow.sources.tables import Tables, job


@job
def body_composition_readings(t: Tables, provider: str = C.BODY_PROVIDER,
                              metrics: Sequence[str] = C.BODY_METRICS) -> DataFrame:
    """Typed body `metrics` of InBody readings; a metric survives only as a plain unsigned decimal.

    Provider must match exactly (case and spaces count). Each JSON document is parsed once, for
    the asked metrics only, and copies are dropped by id once the documents are gone.
    """
    m = t.measurements.select("id", "member_id", "provider", "date", "data")
    return drop_copies(body_metrics(m, provider, metrics).drop("provider"), ["id"])


def body_metrics(readings: DataFrame, provider: str = C.BODY_PROVIDER,
                 metrics: Sequence[str] = C.BODY_METRICS) -> DataFrame:
    """Row-wise part of the InBody typing: keep `provider` rows and add one typed column per
    metric in place of `data`. Works on batch and streaming readings alike."""
    doc = J.parse("data")
    keep = [c for c in readings.columns if c != "data"]
    return (readings.filter(F.col("provider") == provider)
            .select(*keep, *[J.plain_decimal_at(doc, f"$.{k}").alias(k) for k in metrics]))


@job
def hba1c_results(t: Tables, provider: str = C.LAB_PROVIDER,
                  marker: str = C.REVIEW_MARKER) -> DataFrame:
    """HbA1c as text: plain numbers kept, empty or missing become the review marker, anything
    else keeps its text with the marker appended."""
    m = t.measurements.filter(F.col("provider") == provider)
    raw = J.json_text("data", "$.hba1c")
    hba1c = (F.when(raw.isNull() | (raw == ""), F.lit(marker))
             .when(is_plain_decimal(raw), raw)
             .otherwise(F.concat(raw, F.lit(marker))))
    return m.select("id", "member_id", "date", hba1c.alias("hba1c")).distinct()


def reading_status(providers: tuple[str, ...]) -> Column:
    """The first check that a reading fails, else 'accepted'."""
    return (F.when(F.col("member_id").isNull(), F.lit("no_member"))
            .when(F.col("date").isNull(), F.lit("no_date"))
            .when(~F.coalesce(J.is_object("data"), F.lit(False)), F.lit("bad_json"))
            .when(F.coalesce(F.col("provider").isin(*providers), F.lit(False)), F.lit("accepted"))
            .otherwise(F.lit("unknown_provider")))


def sort_readings(t: Tables, path: str, providers: tuple[str, ...]) -> DataFrame:
    """Write accepted readings to `path`/readings and the others, with their reason, to
    `path`/quarantine; return the number of readings per status, read from what was written."""
    m = drop_copies(t.measurements.select("id", "member_id", "provider", "date", "data"), ["id"])
    m = shared(m.withColumn("status", reading_status(providers)))
    accepted = F.col("status") == "accepted"
    m.filter(accepted).drop("status").write.parquet(f"{path}/readings")
    m.filter(~accepted).withColumnRenamed("status", "reason").write.parquet(f"{path}/quarantine")
    return read_sorted_readings(t.spark, path).groupBy("status").agg(F.count("*").alias("readings"))


def read_sorted_readings(spark: SparkSession, path: str) -> DataFrame:
    """Id, member, provider, date and status of every reading that `sort_readings` wrote."""
    cols = ["id", "member_id", "provider", "date"]
    schema = "id long, member_id long, provider string, date date"
    kept = spark.read.schema(schema).parquet(f"{path}/readings").withColumn("status", F.lit("accepted"))
    held = spark.read.schema(f"{schema}, reason string").parquet(f"{path}/quarantine")
    return kept.unionByName(held.select(*cols, F.col("reason").alias("status")))


@job
def measurement_quarantine(t: Tables, providers: tuple[str, ...] = (C.BODY_PROVIDER, C.LAB_PROVIDER),
                           path: str | None = None) -> DataFrame:
    """Sort every distinct reading into the readings table or the quarantine folder under
    `path` (a new folder by default), log the counts and return each reading's status."""
    path = path or scratch_dir(t.spark, "quarantine")
    counts = {r.status: r.readings for r in sort_readings(t, path, providers).collect()}
    logging.getLogger(__name__).info("readings by status under %s: %s", path, counts)
    return read_sorted_readings(t.spark, path)


@job
def valid_weights(t: Tables) -> DataFrame:
    return (body_composition_readings(t, metrics=["weight"])
            .filter(F.col("member_id").isNotNull() & F.col("date").isNotNull()
                    & F.col("weight").isNotNull())
            .select("id", "member_id", "date", "weight"))


@job
def member_monthly_weight(t: Tables) -> DataFrame:
    """Readings count, min, max and last weight per member and calendar month.

    The last weight is a max(struct), so the readings of a member who has a large share of them
    are combined before the shuffle rather than ranked in a single task.
    """
    w = valid_weights(t).withColumn("month", month_start(F.col("date")))
    return (w.groupBy("member_id", "month")
            .agg(F.count("*").alias("readings"), F.min("weight").alias("min_weight"),
                 F.max("weight").alias("max_weight"),
                 F.max(F.struct("date", "id", "weight")).alias("_last"))
            .select("member_id", "month", "readings", "min_weight", "max_weight",
                    F.col("_last.weight").alias("last_weight")))


@job
def nearest_reading_per_visit(t: Tables) -> DataFrame:
    """For each attended visit, the client's InBody reading nearest in date, either side."""
    visits = drop_copies(t.visits.filter((F.col("state") == C.STATE_ATTENDED)
                                         & F.col("client_id").isNotNull())
                         .select("id", "client_id", "date"), ["id"])
    readings = (body_composition_readings(t, metrics=["weight", "bmi"])
                .filter(F.col("member_id").isNotNull() & F.col("date").isNotNull())
                .select("id", "member_id", "date", "weight", "bmi"))
    joined = nearest_by_date(visits, readings, anchor_key="client_id", anchor_date="date",
                             reading_key="member_id", reading_date="date",
                             reading_id="id", payload=["weight", "bmi"])
    return joined.select(
        F.col("id").alias("visit_id"), "client_id", F.col("date").alias("visit_date"),
        F.col("r.id").alias("reading_id"), F.col("r.date").alias("reading_date"),
        F.abs(F.datediff(F.col("r.date"), F.col("date"))).cast("int").alias("days_apart"),
        F.col("r.weight").alias("weight"), F.col("r.bmi").alias("bmi"))


@job
def approx_weight_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of valid weights per reading month.

    `percentile_approx` keeps a bounded sketch per group and merges partial sketches, so
    no month's weights are ever gathered in one place. Relative rank error is 1/accuracy.
    """
    w = (body_composition_readings(t, metrics=["weight"])
         .filter(F.col("date").isNotNull() & F.col("weight").isNotNull())
         .select(month_start(F.col("date")).alias("month"),
                 F.col("weight").cast("double").alias("weight")))
    q = F.percentile_approx("weight", [0.1, 0.5, 0.9], accuracy)
    return (w.groupBy("month").agg(F.count("*").alias("readings"), q.alias("_q"))
            .select("month", "readings", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


@job
def measurement_sample_by_provider(t: Tables, fraction: float = 0.01,
                                   seed: int = 20240101) -> DataFrame:
    """Reproducible sample of about `fraction` of distinct readings within each provider.

    Membership is a hash of (seed, id), so the same reading is picked on every run whatever
    the partitioning, and each provider is sampled at the same rate.
    """
    m = drop_copies(t.measurements.select("id", "member_id", "provider", "date", "data",
                                          "created_at"), ["id"])
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1_000_000))
    return m.filter(bucket < F.lit(int(round(fraction * 1_000_000))))
