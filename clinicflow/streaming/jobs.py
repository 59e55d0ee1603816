"""Structured Streaming jobs over payment details, readings, visits and dispensings.

Each job streams cleaned events into a Parquet table with Spark's file sink, and a plain grouped
job over that table gives the current rows: settlement states, latest weights, takings or
attendance. `start_*` starts the stream; `*_now` computes the current rows, and `publish_current`
writes them for readers. A job of (spark, location) does all of it once over the table under
`location`, with fresh folders under the checkpoint root.

Restart safety comes from Spark: the checkpoint records which files each micro-batch read and
the state after it, and the sink's commit log makes every append exactly-once. Current rows depend
on the appended events alone, so computing them again after a failure gives the same table.
Repeated details and visits are removed by streaming state keyed on their ids, not by watermarks:
late rows are accepted whatever their lag, so state cannot be aged out. Use the RocksDB state store
(the session helper sets it) so that state lives on local disk and in the checkpoint rather than in
executor memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql import types as T

from clinicflow.functions.text import matches
from clinicflow.functions.time import local_date, local_time
from clinicflow.operators.dedupe import drop_copies
from clinicflow.plans import config as C
from clinicflow.plans.billing.jobs import (
    MONEY,
    distinct_details,
    settlement_states_from,
    summed_flows,
    zero,
)
from clinicflow.plans.readings.jobs import body_metrics
from clinicflow.session import scratch_dir
from clinicflow.sources import storage
from clinicflow.sources.schemas import SCHEMAS
from clinicflow.sources.tables import Tables
from clinicflow.streaming.sources import read_stream


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class StreamRun:
    """Where a streaming job reads and writes.

    `source` is the folder holding the streamed table (as `<name>.parquet`); static tables
    come from `tables`. `output` and `checkpoint` must stay the same across restarts.
    """

    source: str
    tables: str
    output: str
    checkpoint: str
    max_files_per_trigger: int | None = None
    available_now: bool = True
    processing_time: str | None = None


def _trigger(writer, run: StreamRun):
    if run.available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=run.processing_time or "1 minute")


def _fresh_run(spark: SparkSession, location: str, name: str) -> StreamRun:
    root = scratch_dir(spark, name)
    return StreamRun(source=location, tables=location, output=f"{root}/table",
                     checkpoint=f"{root}/checkpoint")


def _finish(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _start_append(rows: DataFrame, run: StreamRun, *partitions: str) -> StreamingQuery:
    """Start a query that appends `rows` to the Parquet table at `run.output`, each exactly once."""
    w = (rows.writeStream.format("parquet").outputMode("append").partitionBy(*partitions)
         .option("path", run.output).option("checkpointLocation", run.checkpoint))
    return _trigger(w, run).start()


def publish_current(rows: DataFrame, path: str) -> DataFrame:
    """Write current rows to a new folder under `path`, make it the one that readers get, and read it."""
    folder = f"rows-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(f"{path}/{folder}")
    storage.publish(rows.sparkSession, path, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(storage.published(rows.sparkSession, path))


def _stream_once(spark: SparkSession, location: str, name: str, start, now) -> DataFrame:
    """Stream a whole table with `start`, then publish and return the rows that `now` gives."""
    run = _fresh_run(spark, location, name)
    _finish(start(spark, run))
    return publish_current(now(spark, run), f"{run.output}-current")


# Ingest of payment details -------------------------------------------------------------

INGEST_COLUMNS = ("detail_id", "payment_id", "bill_id", "transaction_type", "paid_at",
                  "method_id", "method", "amount", "created_at", "local_paid_date")


def ingest_rows(details: DataFrame) -> DataFrame:
    """Distinct payment details with their local payment day (repeats dropped by detail_id)."""
    return (distinct_details(details).withColumn("local_paid_date", local_date("paid_at"))
            .select(*INGEST_COLUMNS))


def start_detail_ingest(spark: SparkSession, run: StreamRun) -> StreamingQuery:
    """Append each distinct detail once to a Parquet table partitioned by local payment month
    (months rather than days keep a micro-batch of late details from writing a file per day)."""
    s = read_stream(spark, run.source, "bill_transactions", run.max_files_per_trigger)
    rows = ingest_rows(s).withColumn("paid_month", F.trunc("local_paid_date", "month"))
    return _start_append(rows, run, "paid_month")


def read_detail_table(spark: SparkSession, path: str) -> DataFrame:
    schema = ingest_rows(spark.createDataFrame([], SCHEMAS["bill_transactions"])).schema
    return spark.read.schema(schema).parquet(path).select(*INGEST_COLUMNS)


def bill_transaction_stream_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Stream the payment details under `location` into a detail table; return the table."""
    run = _fresh_run(spark, location, "detail_ingest")
    _finish(start_detail_ingest(spark, run))
    return read_detail_table(spark, run.output)


# Settlement state per bill ---------------------------------------------------------------

def settlement_states_now(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Settlement state of every bill from the details that `start_detail_ingest` has written.

    Bills without details count as wholly unpaid. The written details hold no repeats, so they are
    summed per bill before anything is shuffled.
    """
    details = read_detail_table(spark, run.output)
    return settlement_states_from(Tables(spark, run.tables).bills, summed_flows(details))


def settlement_state_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the payment details under `location`; return every bill's current state."""
    return _stream_once(spark, location, "settlement_states", start_detail_ingest, settlement_states_now)


# Latest reading per member -------------------------------------------------------------

WEIGHT_SCHEMA = _schema(("id", T.LongType()), ("member_id", T.LongType()), ("date", T.DateType()),
                        ("created_at", T.TimestampNTZType()), ("weight", T.DecimalType(18, 6)))


def start_weights(spark: SparkSession, run: StreamRun) -> StreamingQuery:
    """Append every valid InBody weight with a member and a date. The stream keeps no state: a
    reading that arrives twice is written twice, which changes no latest reading."""
    s = read_stream(spark, run.source, "measurements", run.max_files_per_trigger)
    known = s.filter(F.col("member_id").isNotNull() & F.col("date").isNotNull())
    weights = body_metrics(known.select("id", "member_id", "provider", "date", "created_at", "data"),
                           metrics=("weight",))
    return _start_append(weights.filter(F.col("weight").isNotNull()).select(*WEIGHT_SCHEMA.fieldNames()), run)


def latest_readings_now(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Latest weight per member: latest date, then created_at, then id, whatever the order of arrival."""
    weights = spark.read.schema(WEIGHT_SCHEMA).parquet(run.output)
    best = F.max(F.struct("date", "created_at", "id", "weight")).alias("_best")
    return weights.groupBy("member_id").agg(best).select(
        "member_id", F.col("_best.id").alias("reading_id"), "_best.date", "_best.weight", "_best.created_at")


def latest_reading_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the readings under `location`; return each member's latest valid weight."""
    return _stream_once(spark, location, "latest_readings", start_weights, latest_readings_now)


# Daily takings with late details dropped ---------------------------------------------------

def daily_takings_now(spark: SparkSession, run: StreamRun, hours: int = C.LATE_HOURS) -> DataFrame:
    """Net on-time receipts and late counts per branch and local day, from the details that
    `start_detail_ingest` has written.

    A detail is on time when it was recorded within `hours` of its payment, judged on the
    row itself. Details are summed per bill and day before they meet the bills' branches;
    details of unknown bills drop out.
    """
    t = Tables(spark, run.tables)
    on_time = F.col("created_at") <= F.timestamp_add("HOUR", F.lit(hours), F.col("paid_at"))
    days = (read_detail_table(spark, run.output)
            .filter(F.col("transaction_type").isin(*C.CASH_TRANSACTION_TYPES))
            .groupBy("bill_id", F.col("local_paid_date").alias("local_date"))
            .agg(F.sum(F.when(on_time, F.col("amount"))).alias("net"),
                 F.count(F.when(on_time, 1)).alias("on_time"), F.count(F.when(~on_time, 1)).alias("late")))
    bills = t.bills.select(F.col("id").alias("bill_id"), "order_id")
    orders = t.clinic_orders.select(F.col("id").alias("order_id"), "branch_id")
    return (days.join(bills, "bill_id").join(orders, "order_id", "left").groupBy("branch_id", "local_date")
            .agg(F.coalesce(F.sum("net"), zero()).cast(MONEY).alias("net_amount"),
                 F.sum("on_time").alias("on_time"), F.sum("late").alias("late_dropped")))


def daily_takings_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the payment details under `location`; return net on-time takings per day."""
    return _stream_once(spark, location, "daily_takings", start_detail_ingest, daily_takings_now)


# Hourly attendance -------------------------------------------------------------------------

VISIT_SCHEMA = _schema(("id", T.LongType()), ("branch_id", T.LongType()), ("hour_start", T.TimestampNTZType()),
                       ("state", T.IntegerType()))


def start_visits(spark: SparkSession, run: StreamRun) -> StreamingQuery:
    """Append each visit once (rows equal in id are copies) with its local hour."""
    s = read_stream(spark, run.source, "visits", run.max_files_per_trigger)
    hour = F.date_trunc("hour", local_time("time")).cast("timestamp_ntz")
    visits = drop_copies(s.select("id", "branch_id", hour.alias("hour_start"), "state"), ["id"])
    return _start_append(visits, run)


def hourly_attendance_now(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Bookings (booked or attended), attendances and cancellations per branch and local hour."""
    state = F.col("state")
    return (spark.read.schema(VISIT_SCHEMA).parquet(run.output).groupBy("branch_id", "hour_start")
            .agg(F.count(F.when(state.isin(C.STATE_BOOKED, C.STATE_ATTENDED), 1)).alias("booked"),
                 F.count(F.when(state == C.STATE_ATTENDED, 1)).alias("attended"),
                 F.count(F.when(state == C.STATE_CANCELLED, 1)).alias("cancelled")))


def hourly_attendance_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the visits under `location`; return bookings and attendances per local hour."""
    return _stream_once(spark, location, "hourly_attendance", start_visits, hourly_attendance_now)


# Cohort entry: each member once --------------------------------------------------------------

COHORT_ENTRY_SCHEMA = _schema(("client_id", T.LongType()), ("first_outgoing_id", T.LongType()),
                              ("first_dispensed_at", T.TimestampNTZType()),
                              ("chinese_name", T.StringType()))
_SEEN_SCHEMA = _schema(("seen", T.BooleanType()))


def cohort_rows(dispensings: DataFrame, t: Tables, pattern: str = C.COHORT_PATTERN) -> DataFrame:
    """Cohort-brand dispensings with the client of their source order (static join)."""
    d = (dispensings.filter(matches(F.col("chinese_name"), pattern))
         .select("outgoing_id", "created_at", "chinese_name", "order_id"))
    orders = (t.clinic_orders.filter(F.col("client_id").isNotNull())
              .select(F.col("id").alias("order_id"), "client_id"))
    return d.join(orders, "order_id").drop("order_id")


def _emit_once(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState):
    """First arrival of a client: emit its earliest dispensing of this micro-batch, once."""
    if state.exists:
        for _ in batches:
            pass
        return
    best = None
    for pdf in batches:
        if pdf.empty:
            continue
        top = pdf.sort_values(["created_at", "outgoing_id"], kind="mergesort").iloc[0]
        if best is None or (top["created_at"], top["outgoing_id"]) < (best["created_at"],
                                                                     best["outgoing_id"]):
            best = top
    if best is None:
        return
    state.update((True,))
    yield pd.DataFrame({"client_id": [key[0]], "first_outgoing_id": [best["outgoing_id"]],
                        "first_dispensed_at": [best["created_at"]],
                        "chinese_name": [best["chinese_name"]]})


def start_cohort_entry(spark: SparkSession, run: StreamRun) -> StreamingQuery:
    """Append one row per client when its first cohort dispensing arrives.

    Per-client state remembers who has been emitted; the file sink and the checkpoint make
    each emission exactly-once across restarts. Only cohort dispensings reach the Python
    state function, and it keeps a running minimum over Arrow batches, so a client with many
    dispensings is never held in memory at once.
    """
    t = Tables(spark, run.tables)
    rows = cohort_rows(read_stream(spark, run.source, "dispensings",
                                   run.max_files_per_trigger), t)
    out = (rows.groupBy("client_id")
           .applyInPandasWithState(_emit_once, COHORT_ENTRY_SCHEMA, _SEEN_SCHEMA, "append",
                                   GroupStateTimeout.NoTimeout))
    return _start_append(out, run)


def cohort_entry_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the dispensings under `location`; return each cohort member's entry row."""
    run = _fresh_run(spark, location, "cohort_entry")
    _finish(start_cohort_entry(spark, run))
    return spark.read.schema(COHORT_ENTRY_SCHEMA).parquet(run.output)
