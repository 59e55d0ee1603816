"""The first-visit conversion funnel over bookings and parent orders.

All cut-offs derive from an explicit `as_of` date, never the clock, so a report can be rerun
for any day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions import json as J
from clinicflow.functions.names import DOCTOR_TITLE, PLACEHOLDER_TOKEN, name_funnel
from clinicflow.functions.numbers import percent_truncated
from clinicflow.functions.text import last_token, matches, titled_name
from clinicflow.functions.time import date_lit, local_date, local_time, month_start, months_before
from clinicflow.operators.dedupe import drop_copies
from clinicflow.operators.ranking import priority
from clinicflow.plans import config as C
from clinicflow.session import shared
from clinicflow.sources.tables import Tables, job

RECONCILED = ("client_id", "state", "client_label", "doctor", "user_id", "service_name", "day",
              "month", "visit_purpose", "category", "branch_id")


def _nulls_last(cols: Sequence[str]) -> list[Column]:
    """Struct fields that order ascending with NULLs last, column by column."""
    out = []
    for c in cols:
        out += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(f"_v_{c}")]
    return out


@job
def eligible_visits(t: Tables, as_of: str = C.AS_OF, months: int = C.FUNNEL_MONTHS,
                    title_exclude: str = C.FUNNEL_TITLE_EXCLUDE,
                    state: int = C.STATE_ATTENDED) -> DataFrame:
    """Recent attended visits without placeholder or excluded titles."""
    v = t.visits.filter((F.col("state") == state)
                        & (F.col("date") >= months_before(as_of, months))
                        & ~matches(F.col("title"), title_exclude))
    v = drop_copies(v.select("id", "client_id", "branch_id", "state", "title", "provider_name",
                             "service_name", "time", "created_at", "data"), ["id"])
    return v.select(F.col("id").alias("visit_id"), "client_id", "branch_id", "state", "title",
                    "provider_name", "service_name", "time", local_time("time").alias("local_time"),
                    "created_at", J.json_text("data", "$.visit_purpose").alias("visit_purpose"))


def _recent_cutoff(as_of: str, months: int) -> Column:
    return months_before(as_of, months).cast("timestamp_ntz")


@job
def child_order_categories(t: Tables, as_of: str = C.AS_OF,
                           months: int = C.FUNNEL_MONTHS) -> DataFrame:
    """Accounting categories of child-order items, rolled up to recent parent orders."""
    children = (t.clinic_orders.filter(F.col("parent_id").isNotNull())
                .select(F.col("id").alias("order_id"), F.col("parent_id").alias("parent_order_id"),
                        F.col("user_id").alias("child_user_id")))
    products = (t.products.filter(~F.col("name").contains(C.GROWTH_PRODUCT))
                .select(F.col("id").alias("product_id"),
                        F.when(F.col("category_group") == C.CATEGORY_GROUP,
                               F.col("category_name")).alias("category")))
    lines = t.order_lines.select("order_id", "product_id")
    rolled = (lines.join(children, "order_id").join(products, "product_id")
              .select("parent_order_id", "child_user_id", "category").distinct())
    parents = (t.clinic_orders.filter(F.col("created_at") >= _recent_cutoff(as_of, months))
               .select(F.col("id").alias("parent_order_id"), "client_id", "user_id", "branch_id",
                       F.to_date("created_at").alias("order_date")))
    return rolled.join(parents, "parent_order_id").select(
        "parent_order_id", "client_id", "user_id", "branch_id", "order_date", "child_user_id",
        "category")


@job
def funnel_order_categories(t: Tables, as_of: str = C.AS_OF, months: int = C.FUNNEL_MONTHS,
                            token: str = PLACEHOLDER_TOKEN) -> DataFrame:
    """Main accounting category of each recent parent order by the funnel's priority, with the
    doctor's display name. A min(struct) per order replaces a ranking window."""
    c = child_order_categories(t, as_of, months)
    key = F.struct(priority(F.col("category"), C.FUNNEL_PRIORITY).alias("p"),
                   F.col("category").isNull().alias("n"), F.col("category").alias("c"))
    best = c.groupBy("parent_order_id", "client_id", "user_id", "branch_id", "order_date").agg(
        F.min(key).alias("_k"))
    staff = t.staff.select(F.col("id").alias("user_id"),
                           name_funnel(F.col("nick_name"), F.col("last_name"),
                                       F.col("first_name"), token).alias("doctor_name"))
    return best.join(staff, "user_id", "left").select(
        "parent_order_id", "client_id", "user_id", "branch_id", "order_date",
        F.col("_k.c").alias("category"), "doctor_name")


def match_in_band(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Full reconciliation of visits (`visit_id`, `client_id`, `branch_id`, `local_time`, ...)
    with orders (`parent_order_id`, `client_id`, `branch_id`, `order_date`, ...): every pair of
    the same client and branch whose visit falls between the midnight before the order's day
    and the midnight after it, plus each unmatched visit and order once. Visits are distinct in
    `visit_id` and orders as whole rows. Columns come back prefixed `v_` and `o_`, NULL on the side
    that is missing.
    """
    # An order's band touches visit days order_date - 1 .. order_date + 1. Offering each order on
    # these three days turns the band into an equi-join on (client, branch, day) plus the test.
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    vv = visits.select(*[F.col(c).alias(f"v_{c}") for c in visits.columns])
    oo = (orders.select(*[F.col(c).alias(f"o_{c}") for c in orders.columns])
          .withColumn("_offset", F.explode(offsets)))
    midnight = F.col("o_order_date").cast("timestamp_ntz")
    matching = ((F.col("v_client_id") == F.col("o_client_id")) & (F.col("v_branch_id") == F.col("o_branch_id"))
                & (F.to_date("v_local_time") == F.date_add("o_order_date", F.col("_offset")))
                & F.col("v_local_time").between(F.timestamp_add("DAY", F.lit(-1), midnight),
                                                F.timestamp_add("DAY", F.lit(1), midnight)))
    pairs = vv.join(oo, matching, "full").drop("_offset")
    # An order that no visit reached is left over on all three days; keep it once.
    return (pairs.groupBy(*pairs.columns).agg(F.count("*").alias("_days"))
            .filter(F.col("v_visit_id").isNotNull() | (F.col("_days") == 3)).drop("_days"))


@job
def visit_order_reconciliation(t: Tables, as_of: str = C.AS_OF, months: int = C.FUNNEL_MONTHS,
                               excluded_clients: Sequence[int] = ()) -> DataFrame:
    """Recent visits fully reconciled with recent parent orders by client, branch and a band
    from the previous day's midnight to the next day's midnight, unmatched rows kept.

    A visit in an order's band falls on the order's day, the day before, or the next day's
    midnight, so each order is offered on those three days and matched by an equi-join on
    (client, branch, day) with the band as a residual test. A client with a huge share of
    visits and orders is thus spread over its days instead of being compared pair by pair in
    one task. One full join reads both sides once and keeps what has no partner.
    """
    j = match_in_band(eligible_visits(t, as_of, months), funnel_order_categories(t, as_of, months))
    day = F.coalesce(F.to_date("v_local_time"), F.col("o_order_date"))
    doctor = F.when(F.col("v_provider_name").contains(DOCTOR_TITLE),
                    titled_name(F.col("v_provider_name"))).otherwise(F.col("o_doctor_name"))
    out = j.select(F.coalesce("v_client_id", "o_client_id").alias("client_id"),
                   F.col("v_state").alias("state"),
                   last_token(F.col("v_title")).alias("client_label"), doctor.alias("doctor"),
                   F.col("o_user_id").alias("user_id"), F.col("v_service_name").alias("service_name"),
                   day.alias("day"), month_start(day).alias("month"),
                   F.col("v_visit_purpose").alias("visit_purpose"),
                   F.col("o_category").alias("category"),
                   F.coalesce("v_branch_id", "o_branch_id").alias("branch_id"))
    out = out.filter(F.col("client_id").isNotNull())
    if excluded_clients:
        out = out.filter(~F.col("client_id").isin(*excluded_clients))
    return out.distinct()


def is_followup(service: Column) -> Column:
    return service.contains(C.FOLLOW_UP) & ~matches(service, C.NON_FOLLOWUP)


@job
def first_followup_days(t: Tables, as_of: str = C.AS_OF, months: int = C.FUNNEL_MONTHS,
                        excluded_branches: Sequence[int] = C.FUNNEL_EXCLUDED_BRANCHES,
                        excluded_clients: Sequence[int] = ()) -> DataFrame:
    """One encounter per client and day at allowed branches, with the client's first follow-up
    day on or after their first day at an allowed branch.

    The reconciled rows are reduced once to one row per client and day (the day's kept
    encounter and whether it had a follow-up); the first allowed day and the first follow-up
    day are then per-client minimums over those day rows. A client's window holds at most one
    row per day, however many encounters the client has.
    """
    r = visit_order_reconciliation(t, as_of, months, excluded_clients)
    allowed = F.coalesce(~F.col("branch_id").isin(*excluded_branches), F.lit(False))
    followup = F.coalesce(is_followup(F.col("service_name")), F.lit(False))
    rest = [c for c in RECONCILED if c not in ("client_id", "day")]
    key = F.struct(F.col("user_id").isNull().alias("_nu"), F.col("user_id").alias("_u"),
                   priority(F.col("category"), C.FUNNEL_PRIORITY).alias("_p"),
                   *_nulls_last(rest), F.struct(*rest).alias("_row"))
    days = r.groupBy("client_id", "day").agg(F.min(F.when(allowed, key)).alias("_k"),
                                             F.max(followup).alias("_f"))
    client = Window.partitionBy("client_id")
    days = days.withColumn("_start", F.min(F.when(F.col("_k").isNotNull(), F.col("day")))
                           .over(client))
    days = days.withColumn("day1", F.min(F.when(F.col("_f") & (F.col("day") >= F.col("_start")),
                                                F.col("day"))).over(client))
    return (days.filter(F.col("_k").isNotNull())
            .select("client_id", "day", "_k._row.*", "day1").select(*RECONCILED, "day1"))


def _shared_followup_days(t: Tables, as_of: str, excluded_clients: Sequence[int]) -> DataFrame:
    """`first_followup_days`, written once for the report branches that each read it."""
    return shared(first_followup_days(t, as_of, excluded_clients=excluded_clients))


def _first_visit_window(as_of: str) -> Column:
    return ((F.col("state") == C.STATE_ATTENDED)
            & (F.col("day1").isNull() | (F.col("day1") > F.col("day")))
            & (F.col("month") >= months_before(as_of, C.FUNNEL_MONTHS)))


def _outcomes(ff: DataFrame, as_of: str) -> DataFrame:
    base = ff.filter(_first_visit_window(as_of))
    first = base.filter(~F.col("service_name").contains(C.FOLLOW_UP)
                        & ~F.col("service_name").contains(C.REPORT))
    excluded = (base.filter(F.col("category").contains(C.INITIAL_PACKAGE)
                            & F.col("service_name").contains(C.FIRST_VISIT)
                            & ~F.col("service_name").contains(C.REPORT))
                .select("client_id").distinct().withColumn("_e", F.lit(True)))
    flagged = first.join(excluded, "client_id", "left")
    per_client = flagged.groupBy("branch_id", "doctor", "month", "client_id").agg(
        F.max(F.coalesce(F.col("category").contains(C.INITIAL_PACKAGE), F.lit(False))
              .cast("int")).alias("_pkg"),
        F.max((F.coalesce(F.col("category").contains(C.LAB), F.lit(False))
               & F.col("_e").isNull()).cast("int")).alias("_lab"))
    g = per_client.groupBy("branch_id", "doctor", "month").agg(
        F.count("*").alias("first_visits"), F.sum("_lab").cast("bigint").alias("lab_clients"),
        F.sum("_pkg").cast("bigint").alias("package_clients"))
    return g.select("branch_id", "doctor", "month", "first_visits", "lab_clients",
                    (F.col("first_visits") - F.col("lab_clients") - F.col("package_clients"))
                    .alias("consult_clients"), "package_clients",
                    percent_truncated(F.col("package_clients"), F.col("first_visits"))
                    .alias("package_rate"))


@job
def first_visit_outcomes(t: Tables, as_of: str = C.AS_OF,
                         excluded_clients: Sequence[int] = ()) -> DataFrame:
    """First-visit clients per branch, doctor and month: package buyers, lab-first clients and
    consultation-only clients. Distinct counts are reduced to per-client flags first."""
    return _outcomes(_shared_followup_days(t, as_of, excluded_clients), as_of)


def _conversions(ff: DataFrame, days: int = C.FOLLOWUP_WINDOW_DAYS) -> DataFrame:
    """Credit follow-up package purchases to the first visit's branch, doctor and month.

    The purchase condition involves only the purchase row, so it becomes a semi-join on
    (client, branch, doctor) instead of pairing every first visit with every purchase.
    """
    keys = ["client_id", "branch_id", "doctor"]
    buys = (ff.filter((F.col("category") == C.INITIAL_PACKAGE)
                      & ~F.col("service_name").contains(C.FIRST_VISIT)
                      & F.col("day").between(F.col("day1"), F.date_add("day1", days))
                      & F.col("doctor").isNotNull())
            .select(*keys).distinct())
    firsts = ff.filter(F.col("service_name").contains(C.FIRST_VISIT)
                       & (F.col("category").isNull() | (F.col("category") != C.INITIAL_PACKAGE))
                       & F.col("doctor").isNotNull())
    s = firsts.join(buys, keys, "left_semi")
    per_client = s.groupBy("branch_id", "doctor", "month", "client_id").agg(
        F.max(F.coalesce(F.col("category") == C.LAB, F.lit(False)).cast("int")).alias("_lab"))
    return per_client.groupBy("branch_id", "doctor", "month").agg(
        F.count("*").alias("followup_buyers"),
        F.sum("_lab").cast("bigint").alias("after_lab_buyers"))


@job
def followup_conversions(t: Tables, as_of: str = C.AS_OF,
                         excluded_clients: Sequence[int] = ()) -> DataFrame:
    """Clients buying an initial package within 30 days of their first follow-up."""
    return _conversions(_shared_followup_days(t, as_of, excluded_clients))


def _unattributed(outcomes: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    return (outcomes.filter(F.col("doctor").isNull() & (F.col("package_clients") > 0))
            .select("branch_id", F.lit(C.UNATTRIBUTED_DOCTOR).alias("doctor"), "month",
                    zero.alias("first_visits"), zero.alias("lab_clients"),
                    zero.alias("consult_clients"), "package_clients", zero.alias("package_rate")))


@job
def unattributed_package_sales(t: Tables, as_of: str = C.AS_OF,
                               excluded_clients: Sequence[int] = ()) -> DataFrame:
    """Package sales without a doctor, relabelled as not referred by a doctor."""
    return _unattributed(first_visit_outcomes(t, as_of, excluded_clients))


def _rates(t: Tables, ff: DataFrame, as_of: str) -> DataFrame:
    outcomes = _outcomes(ff, as_of)
    rows = outcomes.filter(F.col("doctor").isNotNull()).unionByName(_unattributed(outcomes))
    conv = _conversions(ff)
    j = rows.join(conv, ["branch_id", "doctor", "month"], "left")
    f = F.coalesce(F.col("followup_buyers"), F.lit(0)).cast("bigint")
    a = F.coalesce(F.col("after_lab_buyers"), F.lit(0)).cast("bigint")
    branches = t.branches.select(F.col("id").alias("branch_id"), F.col("name").alias("branch_name"))
    j = j.join(branches, "branch_id", "left")
    return j.select("branch_name", "branch_id", "doctor", "month", "first_visits", "lab_clients",
                    "consult_clients", "package_clients", "package_rate",
                    f.alias("followup_buyers"), a.alias("after_lab_buyers"),
                    percent_truncated(f, F.col("lab_clients")).alias("after_lab_rate"),
                    percent_truncated(f - a, F.col("consult_clients")).alias("after_consult_rate"),
                    percent_truncated(f + F.col("package_clients"), F.col("first_visits"))
                    .alias("overall_rate"))


@job
def conversion_rates(t: Tables, as_of: str = C.AS_OF,
                     excluded_clients: Sequence[int] = ()) -> DataFrame:
    """After-lab, after-consultation and overall package conversion per branch, doctor, month."""
    return _rates(t, _shared_followup_days(t, as_of, excluded_clients), as_of)


@job
def first_visit_no_shows(t: Tables, as_of: str = C.AS_OF,
                         title_exclude: str = C.NO_SHOW_TITLE_EXCLUDE) -> DataFrame:
    """Distinct clients with a past first-visit booking never checked in, per branch, doctor
    and (UTC) month of the booking."""
    v = t.visits.filter((F.col("state") == C.STATE_BOOKED)
                        & F.col("service_name").contains(C.FIRST_VISIT)
                        & (F.col("time") <= date_lit(as_of).cast("timestamp_ntz"))
                        & ~matches(F.col("title"), title_exclude))
    v = v.select("branch_id", titled_name(F.col("provider_name")).alias("doctor"),
                 month_start(F.to_date("time")).alias("month"), "client_id")
    return v.groupBy("branch_id", "doctor", "month").agg(
        F.countDistinct("client_id").alias("no_shows"))


@job
def first_visit_conversion(t: Tables, as_of: str = C.AS_OF,
                           excluded_clients: Sequence[int] = (), sort: bool = True) -> DataFrame:
    """Monthly first-visit conversion report per branch and doctor over the trailing five
    months: visits, package purchases, four rates and no-shows."""
    rates = conversion_rates(t, as_of, excluded_clients)
    ns = first_visit_no_shows(t, as_of)
    j = rates.join(ns, ["branch_id", "doctor", "month"], "left")
    out = j.select(*[c for c in rates.columns],
                   F.coalesce(F.col("no_shows"), F.lit(0)).cast("bigint").alias("no_shows"))
    if sort:
        out = out.orderBy("branch_id", "doctor", "month")
    return out


@job
def visit_no_show_rate(t: Tables, as_of: str = C.AS_OF) -> DataFrame:
    """Share of past first-visit bookings left unattended, per branch and local month."""
    v = drop_copies(t.visits.filter(F.col("service_name").contains(C.FIRST_VISIT)
                                    & F.col("state").isin(C.STATE_BOOKED, C.STATE_ATTENDED)
                                    & (F.col("time") <= date_lit(as_of).cast("timestamp_ntz"))
                                    & ~F.col("title").contains(C.SLOT_HOLD))
                    .select("id", "branch_id", "state", "time"), ["id"])
    g = v.groupBy("branch_id", month_start(local_date("time")).alias("month")).agg(
        F.count("*").alias("bookings"),
        F.count(F.when(F.col("state") == C.STATE_BOOKED, 1)).alias("no_shows"))
    return g.withColumn("no_show_rate", (F.col("no_shows") / F.col("bookings")).cast("double"))


@job
def approx_clients_by_branch_month(t: Tables, lg_k: int = 14) -> DataFrame:
    """Approximate distinct attended clients per branch and local month.

    Uses a mergeable HLL sketch (2^lg_k registers) per group: partial sketches are combined
    after the shuffle, and small groups stay in the sketch's exact list mode.
    """
    v = drop_copies(t.visits.filter((F.col("state") == C.STATE_ATTENDED)
                                    & F.col("client_id").isNotNull())
                    .select("id", "branch_id", "client_id", "time"), ["id"])
    g = v.groupBy("branch_id", month_start(local_date("time")).alias("month")).agg(
        F.count("*").alias("visits"), F.hll_sketch_agg("client_id", lg_k).alias("_s"))
    return g.select("branch_id", "month", "visits",
                    F.hll_sketch_estimate("_s").cast("double").alias("approx_clients"))
