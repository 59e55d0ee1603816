"""Treatment packages and their renewal chains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.names import name_renewal
from clinicflow.functions.numbers import percent_rounded
from clinicflow.functions.time import date_lit
from clinicflow.operators.chains import depth_masks, has_depth
from clinicflow.operators.nearest import latest_on_or_before
from clinicflow.operators.ranking import priority
from clinicflow.plans import config as C
from clinicflow.plans.billing.jobs import settled_root_orders
from clinicflow.plans.readings.jobs import valid_weights
from clinicflow.session import shared
from clinicflow.sources.tables import Tables, job

INITIAL_KEY = ("initial_root_order_id", "initial_class_started_at", "initial_class_finished_at")


def accounting_category(products: DataFrame) -> DataFrame:
    """Product id with its accounting category (NULL when the product has none)."""
    return products.select(F.col("id").alias("product_id"), F.when(
        F.col("category_group") == C.CATEGORY_GROUP, F.col("category_name")).alias("category"))


@job
def order_category_totals(t: Tables) -> DataFrame:
    """Item subtotals per accounting category over each settled root order and its children."""
    roots = settled_root_orders(t).withColumnRenamed("order_id", "root_order_id")
    orders = t.clinic_orders.select(F.col("id").alias("order_id"),
                                    F.coalesce("parent_id", "id").alias("root_order_id"))
    lines = t.order_lines.select("order_id", "product_id", "subtotal")
    j = (lines.join(orders, "order_id")
         .join(roots, "root_order_id", "left_semi")
         .join(accounting_category(t.products), "product_id"))
    sums = j.groupBy("root_order_id", "category").agg(
        F.sum("subtotal").cast("decimal(18,2)").alias("amount"))
    root_rows = t.clinic_orders.select(F.col("id").alias("root_order_id"), "client_id",
                                       "user_id", "branch_id", "order_date")
    return sums.join(root_rows, "root_order_id").select(
        "root_order_id", "category", "client_id", "user_id", "branch_id", "order_date", "amount")


@job
def treatment_package_orders(t: Tables, since: str = C.RENEWAL_SINCE,
                             excluded_branches: Sequence[int] = C.RENEWAL_EXCLUDED_BRANCHES
                             ) -> DataFrame:
    """Settled root orders whose main category is an initial or renewal package.

    The main category is the best-ranked of the three package categories; a root without any
    of them is dropped, so a min(struct) aggregation replaces a ranking window.
    """
    totals = order_category_totals(t).filter(
        (F.col("order_date") >= date_lit(since))
        & ~F.col("branch_id").isin(*excluded_branches)
        & F.col("category").isin(*C.RENEWAL_PRIORITY))
    best = totals.groupBy("root_order_id", "client_id", "user_id", "branch_id", "order_date").agg(
        F.min(F.struct(priority(F.col("category"), C.RENEWAL_PRIORITY).alias("p"),
                       "category", "amount")).alias("_b"))
    return best.select("root_order_id", "client_id", "user_id", "branch_id", "order_date",
                       F.col("_b.category").alias("category"), F.col("_b.amount").alias("amount"))


def registered_classes(enrolments: DataFrame) -> DataFrame:
    """Distinct (client, class start, class finish) of registered, finished classes."""
    return (enrolments.filter((F.col("aasm_state") == "registered")
                              & F.col("client_id").isNotNull()
                              & F.col("finished_at").isNotNull())
            .select("client_id", "started_at", "finished_at").distinct())


@job
def treatment_effective_start(t: Tables, since: str = C.RENEWAL_SINCE,
                              excluded_branches: Sequence[int] = C.RENEWAL_EXCLUDED_BRANCHES
                              ) -> DataFrame:
    """Effective start of each package: a registered class starting within a month of the
    order (renewals only), else the order date. Several matching classes copy the package."""
    p = treatment_package_orders(t, since, excluded_branches)
    cls = registered_classes(t.class_enrolments).select(
        F.col("client_id").alias("_c"), F.col("started_at").alias("class_started_at"),
        F.col("finished_at").alias("class_finished_at"))
    start_day = F.to_date("class_started_at")
    # The month either side of a class start spans at most three calendar months, so each class
    # is offered on those months and joined on (client, month): a client with many packages
    # and classes is spread over months instead of compared pair by pair in one task.
    start_month = F.trunc(start_day, "month")
    cls = cls.withColumn("_m", F.explode(F.array(F.add_months(start_month, -1), start_month,
                                                 F.add_months(start_month, 1))))
    p = p.withColumn("_pm", F.trunc("order_date", "month"))
    j = p.join(cls, (p["client_id"] == cls["_c"]) & (p["_pm"] == cls["_m"])
               & p["order_date"].between(F.add_months(start_day, -1), F.add_months(start_day, 1)),
               "left").drop("_c", "_m", "_pm")
    eff = F.when(F.col("category") == C.INITIAL_PACKAGE, F.col("order_date")).otherwise(
        F.coalesce(start_day, F.col("order_date")))
    return j.select("root_order_id", "client_id", "user_id", "branch_id", "order_date",
                    "category", "class_started_at", "class_finished_at",
                    eff.alias("effective_start"))


def _shared_starts(t: Tables, since: str, excluded_branches: Sequence[int]) -> DataFrame:
    """`treatment_effective_start`, written once: initials, renewals and the chain fold each
    read it, and would otherwise repeat the settlement and category work for every read."""
    return shared(treatment_effective_start(t, since, excluded_branches))


def _initials(eff: DataFrame) -> DataFrame:
    return eff.filter(F.col("category") == C.INITIAL_PACKAGE).select(
        F.col("root_order_id").alias("initial_root_order_id"),
        F.col("class_started_at").alias("initial_class_started_at"),
        F.col("class_finished_at").alias("initial_class_finished_at"),
        "client_id", "user_id", "branch_id", "order_date", "effective_start")


def assign_renewals(eff: DataFrame) -> DataFrame:
    """Attach each renewal day to the latest initial of the same client and doctor on or
    before it, as an as-of pass over one sort per (client, doctor) instead of a pair join.
    Both sides are reduced to one row per day first, so the sort is bounded by the calendar."""
    initials = _initials(eff).filter(F.col("user_id").isNotNull())
    renewals = eff.filter(F.col("category").isin(C.RENEWAL_PACKAGE, C.RENEWAL_OFFLINE)
                          & F.col("user_id").isNotNull())
    day = renewals.groupBy("client_id", "user_id", "order_date").agg(
        F.min(F.struct("effective_start", "root_order_id")).alias("_r"))
    # Preference among initials: later date, higher root id, later class start (NULL first).
    rank = F.struct(F.col("order_date").alias("d"), F.col("initial_root_order_id").alias("o"),
                    F.col("initial_class_started_at").isNull().alias("n"),
                    F.col("initial_class_started_at").alias("s"),
                    F.col("initial_class_finished_at").alias("f"))
    # Only a day's best initial can win the running max, so one per (client, doctor, day).
    best_initials = initials.groupBy("client_id", "user_id", "order_date").agg(
        F.max(rank).alias("_i"))
    stream = (best_initials.select("client_id", "user_id", "order_date", F.lit(0).alias("_kind"),
                                   "_i", F.lit(None).alias("_r"))
              .unionByName(day.select("client_id", "user_id", "order_date",
                                      F.lit(1).alias("_kind"),
                                      F.lit(None).cast(initials.select(rank).schema[0].dataType)
                                      .alias("_i"), "_r")))
    w = (Window.partitionBy("client_id", "user_id").orderBy("order_date", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    att = (stream.select("client_id", "user_id", "order_date", "_kind", "_r",
                         F.max("_i").over(w).alias("_best"))
           .filter((F.col("_kind") == 1) & F.col("_best").isNotNull()))
    return att.select("client_id", "user_id", "order_date",
                      F.col("_r.root_order_id").alias("renewal_root_order_id"),
                      F.col("_r.effective_start").alias("effective_start"),
                      F.col("_best.o").alias("initial_root_order_id"),
                      F.col("_best.s").alias("initial_class_started_at"),
                      F.col("_best.f").alias("initial_class_finished_at"))


@job
def renewal_assignment(t: Tables, since: str = C.RENEWAL_SINCE,
                       excluded_branches: Sequence[int] = C.RENEWAL_EXCLUDED_BRANCHES
                       ) -> DataFrame:
    """Each renewal day with the initial package it renews."""
    return assign_renewals(_shared_starts(t, since, excluded_branches))


def chain_depths(eff: DataFrame, max_depth: int = C.RENEWAL_MAX_DEPTH,
                 months: int = C.RENEWAL_WINDOW_MONTHS) -> DataFrame:
    """Earliest renewal reachable at each depth per initial (see `operators.chains`).

    Renewals are grouped per initial; an initial has at most one renewal per day, so each
    group is bounded by the calendar span of the data.
    """
    initials = _initials(eff)
    assigned = assign_renewals(eff)
    events = assigned.groupBy(*INITIAL_KEY).agg(F.array_sort(F.collect_list(F.struct(
        F.col("order_date").alias("date"),
        F.add_months("effective_start", months).alias("window_end"),
        F.col("effective_start").alias("eff")))).alias("events"))
    seeds = initials.select(*INITIAL_KEY, F.col("order_date").alias("_sd"),
                            F.add_months("effective_start", months).alias("_se"))
    cond = [seeds[k].eqNullSafe(events[k]) for k in INITIAL_KEY]
    j = seeds.join(events, cond).select(*[seeds[k] for k in INITIAL_KEY], "_sd", "_se", "events")
    marked = j.select(*INITIAL_KEY, "events",
                      depth_masks(F.col("events"), F.col("_sd"), F.col("_se"), max_depth)
                      .alias("marked"))
    zipped = F.arrays_zip(F.col("events"), F.col("marked"))
    def reaches(n: int):
        return lambda x: has_depth(x["marked"]["mask"], n)

    per_depth = F.array(*[F.struct(F.lit(n).alias("depth"),
                                   F.try_element_at(F.filter(zipped, reaches(n)), F.lit(1)).alias("e"))
                          for n in range(1, max_depth + 1)])
    rows = marked.select(*INITIAL_KEY, F.explode(per_depth).alias("_p"))
    return (rows.filter(F.col("_p.e").isNotNull())
            .select(*INITIAL_KEY, F.col("_p.depth").cast("int").alias("depth"),
                    F.col("_p.e.events.date").alias("order_date"),
                    F.col("_p.e.events.eff").alias("effective_start")))


@job
def renewal_chain_depths(t: Tables, since: str = C.RENEWAL_SINCE,
                         excluded_branches: Sequence[int] = C.RENEWAL_EXCLUDED_BRANCHES,
                         max_depth: int = C.RENEWAL_MAX_DEPTH,
                         months: int = C.RENEWAL_WINDOW_MONTHS) -> DataFrame:
    """For each initial package, the earliest renewal reachable at each chain depth."""
    return chain_depths(_shared_starts(t, since, excluded_branches), max_depth, months)



@job
def renewal_chain_members(t: Tables, since: str = C.RENEWAL_SINCE,
                          excluded_branches: Sequence[int] = C.RENEWAL_EXCLUDED_BRANCHES,
                          max_depth: int = C.RENEWAL_MAX_DEPTH,
                          months: int = C.RENEWAL_WINDOW_MONTHS) -> DataFrame:
    """The renewal order that ends the earliest chain at each depth, per initial package.

    Lets the retention counts be audited order by order. An initial has at most one renewal
    per client, doctor and day, so each (initial, depth, day) names exactly one renewal order.
    """
    eff = _shared_starts(t, since, excluded_branches)
    depths = chain_depths(eff, max_depth, months)
    assigned = assign_renewals(eff).select(*INITIAL_KEY, "client_id", "user_id", "order_date",
                                           "renewal_root_order_id")
    cond = ([depths[k].eqNullSafe(assigned[k]) for k in INITIAL_KEY]
            + [depths["order_date"] == assigned["order_date"]])
    return depths.join(assigned, cond).select(
        *[depths[k] for k in INITIAL_KEY], "client_id", "user_id", "depth",
        depths["order_date"], "renewal_root_order_id", depths["effective_start"])

def flags_from(eff: DataFrame, max_depth: int = C.RENEWAL_MAX_DEPTH,
               months: int = C.RENEWAL_WINDOW_MONTHS) -> DataFrame:
    initials = _initials(eff).select(*INITIAL_KEY, "client_id", "user_id", "branch_id")
    depths = chain_depths(eff, max_depth, months).groupBy(*INITIAL_KEY).agg(
        F.max("depth").alias("_max"))
    cond = [initials[k].eqNullSafe(depths[k]) for k in INITIAL_KEY]
    j = initials.join(depths, cond, "left").select(
        *[initials[k] for k in INITIAL_KEY], "client_id", "user_id", "branch_id", "_max")
    return j.select(*INITIAL_KEY, "client_id", "user_id", "branch_id",
                    *[F.when(F.coalesce(F.col("_max"), F.lit(0)) >= n, 1).otherwise(0)
                      .cast("int").alias(f"renew_{n}") for n in range(1, max_depth + 1)])


@job
def renewal_flags(t: Tables, since: str = C.RENEWAL_SINCE,
                  excluded_branches: Sequence[int] = C.RENEWAL_EXCLUDED_BRANCHES,
                  max_depth: int = C.RENEWAL_MAX_DEPTH,
                  months: int = C.RENEWAL_WINDOW_MONTHS) -> DataFrame:
    """Six 0/1 flags per initial package (every copy): does a chain of each depth exist?

    A path of n steps has prefixes of every shorter length, so flag n is (deepest >= n).
    """
    return flags_from(_shared_starts(t, since, excluded_branches), max_depth, months)


def stage_retention(flags: DataFrame, by: Column, name: str,
                    max_depth: int = C.RENEWAL_MAX_DEPTH) -> DataFrame:
    """Initials and renewals per stage with each stage as a rounded share of the previous."""
    g = flags.groupBy(by.alias(name)).agg(
        F.count("*").alias("initials"),
        *[F.sum(f"renew_{n}").cast("bigint").alias(f"renewals_{n}")
          for n in range(1, max_depth + 1)])
    cols = [name, "initials"]
    prev = "initials"
    for n in range(1, max_depth + 1):
        cols += [f"renewals_{n}",
                 percent_rounded(F.col(f"renewals_{n}"), F.col(prev)).alias(f"rate_{n}")]
        prev = f"renewals_{n}"
    return g.select(*cols)


@job
def renewal_retention(t: Tables, aliases: Sequence[tuple[str, str, str]] = (),
                      since: str = C.RENEWAL_SINCE,
                      excluded_branches: Sequence[int] = C.RENEWAL_EXCLUDED_BRANCHES,
                      sort: bool = True) -> DataFrame:
    """Per doctor display name: initial packages, renewals at each depth and stage rates.

    `aliases` are (staff column, LIKE pattern, display name) overrides, none by default.
    Namesakes merge, as the report groups by the displayed name.
    """
    flags = renewal_flags(t, since, excluded_branches)
    staff = t.staff
    doctor = name_renewal({c: F.col(c) for c in staff.columns}, F.col("real_name"), aliases)
    named = flags.join(staff.select(F.col("id").alias("user_id"), doctor.alias("doctor")),
                       "user_id")
    out = stage_retention(named, F.col("doctor"), "doctor")
    if sort:
        out = out.orderBy(F.col("rate_1").desc(), F.col("rate_2").desc(), F.col("rate_3").desc(),
                          F.col("doctor").asc())
    return out


@job
def renewal_retention_by_branch(t: Tables, since: str = C.RENEWAL_SINCE,
                                excluded_branches: Sequence[int] = C.RENEWAL_EXCLUDED_BRANCHES
                                ) -> DataFrame:
    """Initial packages, renewals and stage rates per branch of the initial."""
    return stage_retention(renewal_flags(t, since, excluded_branches), F.col("branch_id"),
                           "branch_id")


@job
def asof_weight_at_initial(t: Tables, since: str = C.RENEWAL_SINCE,
                           excluded_branches: Sequence[int] = C.RENEWAL_EXCLUDED_BRANCHES
                           ) -> DataFrame:
    """Baseline weight of each initial package: the client's latest valid weight on or before
    the package's order date (equal dates go to the higher reading id)."""
    p = (treatment_package_orders(t, since, excluded_branches)
         .filter(F.col("category") == C.INITIAL_PACKAGE)
         .select("root_order_id", "client_id", "order_date"))
    j = latest_on_or_before(p, valid_weights(t), anchor_key="client_id", anchor_date="order_date",
                            reading_key="member_id",
                            reading_date="date", reading_id="id", payload=["weight"])
    return j.select("root_order_id", "client_id", "order_date", F.col("r.id").alias("reading_id"),
                    F.col("r.date").alias("reading_date"), F.col("r.weight").alias("weight"))
