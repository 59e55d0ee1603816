"""Billing jobs over bills (with their returns and allowances) and payment details.

Payment details are aggregated per bill before any join, so each join sees one row per bill
instead of one per detail.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.time import date_lit, local_date, local_time, month_start, ntz, utc_bound
from clinicflow.operators.dedupe import drop_copies
from clinicflow.plans import config as C
from clinicflow.sources.tables import Tables, job

MONEY = "decimal(18,2)"


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def distinct_details(details: DataFrame) -> DataFrame:
    """Payment details without exact repeats (rows equal in detail_id are copies)."""
    return drop_copies(details, ["detail_id"])


def cash_flows_from(details: DataFrame) -> DataFrame:
    """`summed_flows` of details that may hold repeated rows."""
    return summed_flows(distinct_details(
        details.select("detail_id", "bill_id", "transaction_type", "amount")
        .filter(F.col("transaction_type").isin(*C.CASH_TRANSACTION_TYPES))))


def summed_flows(details: DataFrame) -> DataFrame:
    """Received (positive amounts) and refunded (minus negative amounts) per bill, from the
    receipts and refunds among distinct details. The amount's sign decides, not the type."""
    return (details.filter(F.col("transaction_type").isin(*C.CASH_TRANSACTION_TYPES)).groupBy("bill_id")
            .agg(_money(F.sum(F.greatest("amount", zero()))).alias("received"),
                 _money(-F.sum(F.least("amount", zero()))).alias("refunded")))


@job
def bill_cash_flows(t: Tables) -> DataFrame:
    """Money received and refunded per bill that exists."""
    flows = cash_flows_from(t.bill_transactions)
    return flows.join(t.bills.select(F.col("id").alias("bill_id")), "bill_id", "left_semi")


def allowance_total(allowances: Column) -> Column:
    """Sum of the allowance elements' amounts, ignoring NULL amounts; NULL when none is set."""
    present = F.filter(allowances, lambda a: a["amount"].isNotNull())
    return F.when(F.size(present) > 0, F.aggregate(
        present, F.lit(0).cast("decimal(28,2)"),
        lambda acc, a: (acc + a["amount"]).cast("decimal(28,2)")).cast(MONEY))


@job
def bill_allowance_totals(t: Tables) -> DataFrame:
    """Total partial refunds (allowances) per bill with at least one allowance element."""
    return (t.bills.filter(F.size("allowances") > 0)
            .select(F.col("id").alias("bill_id"), "order_id",
                    allowance_total(F.col("allowances")).alias("allowance")))


def settlement_state(total: Column, allowance: Column, ret: Column, received: Column,
                     refunded: Column) -> Column:
    """Settlement state; the first matching case wins and equality is exact on decimals."""
    net = received - refunded
    return (F.when(ret == total,
                   F.when(net == 0, F.lit(C.SETTLED_FULL_RETURN))
                   .when(net > 0, F.lit(C.UNSETTLED_FULL_RETURN))
                   .otherwise(F.lit(C.ABNORMAL_FULL_RETURN)))
            .when(allowance > 0,
                  F.when(net == total - allowance, F.lit(C.SETTLED_ALLOWANCE))
                  .otherwise(F.lit(C.UNSETTLED_ALLOWANCE)))
            .when(net == total, F.lit(C.SETTLED))
            .otherwise(F.lit(C.UNSETTLED)))


def settlement_states_from(bills: DataFrame, flows: DataFrame, keep_all: bool = True) -> DataFrame:
    """Settlement rows of `bills` given per-bill cash `flows` (bill_id, received, refunded).

    One row per bill and element of its returns list (a bill without returns gives one row
    with return 0). Bills without any flow are kept when `keep_all`, else dropped.
    """
    b = bills.select(F.col("id").alias("bill_id"), "order_id", "total_amount",
                     F.coalesce(allowance_total(F.col("allowances")), zero()).alias("allowance"),
                     F.explode_outer("returns").alias("_ret"))
    b = b.withColumn("return_amount", F.coalesce(F.col("_ret"), zero())).drop("_ret")
    j = b.join(flows, "bill_id", "left" if keep_all else "inner")
    received = F.coalesce(F.col("received"), zero())
    refunded = F.coalesce(F.col("refunded"), zero())
    return j.select("bill_id", "order_id", "total_amount", "allowance", "return_amount",
                    received.alias("received"), refunded.alias("refunded"),
                    settlement_state(F.col("total_amount"), F.col("allowance"),
                                     F.col("return_amount"), received, refunded).alias("state"))


@job
def bill_settlement_states(t: Tables) -> DataFrame:
    """Settlement state of every bill (and each of its full returns)."""
    return settlement_states_from(t.bills, cash_flows_from(t.bill_transactions))


@job
def bill_balances(t: Tables) -> DataFrame:
    """Expected and outstanding amounts of bills that have receipt or refund details."""
    s = settlement_states_from(t.bills, cash_flows_from(t.bill_transactions), keep_all=False)
    expected = F.col("total_amount") - F.col("allowance") - F.col("return_amount")
    return s.select("bill_id", "order_id", _money(expected).alias("expected"), "received",
                    "refunded",
                    _money(expected - F.col("received") + F.col("refunded")).alias("outstanding"))


@job
def settled_root_orders(t: Tables) -> DataFrame:
    """Root orders with at least one positive bill that is settled (with or without allowance)."""
    s = bill_settlement_states(t)
    return (s.filter(F.col("state").isin(C.SETTLED, C.SETTLED_ALLOWANCE)
                     & (F.col("total_amount") > 0))
            .select("order_id").distinct())


@job
def paid_order_bills(t: Tables, since: str = C.ORDER_DETAIL_SINCE) -> DataFrame:
    """Non-void orders created since `since` (UTC) with each of their paid bills."""
    o = t.clinic_orders.filter((F.col("created_at") >= ntz(since))
                               & (F.col("state") != C.VOID_ORDER_STATE))
    b = t.bills.filter(F.col("paid_amount") > 0).select(F.col("id").alias("bill_id"),
                                                        F.col("order_id").alias("_boid"))
    j = o.join(b, o["id"] == b["_boid"])
    return j.select(F.col("id").alias("order_id"), "bill_id", "client_id", "user_id",
                    "branch_id", "order_date", "created_at",
                    local_date("created_at").alias("local_day"))


METHOD_COLUMNS = tuple(c for c, _ in C.PAYMENT_METHODS)


def _breakdown(t: Tables) -> DataFrame:
    d = distinct_details(t.bill_transactions.filter(
        F.col("transaction_type").isin(*C.CASH_TRANSACTION_TYPES)))
    lt = local_time("paid_at")
    return d.select("detail_id", "bill_id", F.to_date(lt).alias("local_date"),
                    lt.alias("local_time"), "amount", "method",
                    *[F.when(F.col("method") == name, F.col("amount")).otherwise(zero()).alias(col)
                      for col, name in C.PAYMENT_METHODS])


@job
def payment_method_breakdown(t: Tables) -> DataFrame:
    """Each receipt or refund detail spread over seven zero-filled payment-method columns."""
    return _breakdown(t).drop("method")


@job
def daily_branch_takings(t: Tables) -> DataFrame:
    """Daily net takings per branch and payment method, for cash-desk reconciliation."""
    p = _breakdown(t)
    bills = t.bills.select(F.col("id").alias("bill_id"), F.col("order_id").alias("_oid"))
    orders = t.clinic_orders.select(F.col("id").alias("_oid"), "branch_id")
    j = p.join(bills, "bill_id").join(orders, "_oid", "left")
    other = F.when(~F.coalesce(F.col("method").isin(*[n for _, n in C.PAYMENT_METHODS]),
                               F.lit(False)), F.col("amount")).otherwise(zero())
    return (j.groupBy("branch_id", "local_date")
            .agg(F.count("*").alias("transactions"), _money(F.sum("amount")).alias("net_amount"),
                 *[_money(F.sum(c)).alias(c) for c in METHOD_COLUMNS],
                 _money(F.sum(other)).alias("other_methods")))


@job
def outstanding_by_branch_month(t: Tables) -> DataFrame:
    """Outstanding bill balances per branch and local month of order creation."""
    bal = bill_balances(t)
    orders = t.clinic_orders.select(F.col("id").alias("order_id"), "branch_id",
                                    month_start(local_date("created_at")).alias("month"))
    j = bal.join(orders, "order_id")
    return (j.groupBy("branch_id", "month")
            .agg(F.count("*").alias("bill_rows"),
                 F.count(F.when(F.col("outstanding") != 0, 1)).alias("open_rows"),
                 _money(F.sum("outstanding")).alias("outstanding")))


@job
def stale_outstanding_bills(t: Tables, as_of: str = C.AS_OF,
                            days: int = C.STALE_AFTER_DAYS) -> DataFrame:
    """Balances still owed more than `days` days after their order's local creation day.

    For collections follow-up: one row per bill whose outstanding amount is positive after all
    its returns, including bills with no payment detail at all; void orders owe nothing. The age cut
    is also applied to the raw `created_at`, so only old orders leave the Parquet scan.
    """
    cutoff = dt.date.fromisoformat(as_of) - dt.timedelta(days=days)
    void = F.coalesce(F.col("state") == C.VOID_ORDER_STATE, F.lit(False))
    orders = (t.clinic_orders.filter((F.col("created_at") < utc_bound(cutoff)) & ~void)
              .select(F.col("id").alias("order_id"), "branch_id",
                      local_date("created_at").alias("order_day")))
    flows = cash_flows_from(t.bill_transactions)
    returned = F.aggregate(F.coalesce("returns", F.array()), zero(),
                           lambda total, x: (total + F.coalesce(x, zero())).cast("decimal(18,2)"))
    expected = (F.col("total_amount") - F.coalesce(allowance_total(F.col("allowances")), zero())
                - returned)
    owed = (t.bills.select(F.col("id").alias("bill_id"), "order_id", _money(expected).alias("expected"))
            .join(flows, "bill_id", "left")
            .select("bill_id", "order_id", "expected",
                    F.coalesce("received", zero()).alias("received"),
                    F.coalesce("refunded", zero()).alias("refunded"))
            .withColumn("outstanding", _money(F.col("expected") - F.col("received") + F.col("refunded")))
            .filter(F.col("outstanding") > 0))
    return (owed.join(orders, "order_id")
            .select("bill_id", "order_id", "branch_id", "order_day",
                    F.datediff(date_lit(as_of), F.col("order_day")).alias("days_open"),
                    "expected", "received", "refunded", "outstanding"))


@job
def settlement_anomalies(t: Tables) -> DataFrame:
    """Bills needing review: abnormal full returns, refunds above receipts, or a stored paid
    amount that disagrees with the payment details."""
    b = t.bills.join(cash_flows_from(t.bill_transactions).withColumnRenamed("bill_id", "id"), "id", "left")
    received, refunded = F.coalesce("received", zero()), F.coalesce("refunded", zero())
    allowance = F.coalesce(allowance_total(F.col("allowances")), zero())
    # A bill without full returns counts as having returned 0.
    returns = F.when(F.size("returns") > 0, F.col("returns")).otherwise(F.array(zero()))
    abnormal = F.exists(returns, lambda r: settlement_state(
        F.col("total_amount"), allowance, F.coalesce(r, zero()), received, refunded) == C.ABNORMAL_FULL_RETURN)
    reasons = F.array_compact(F.array(
        F.when(abnormal, F.lit("abnormal_full_return")),
        F.when(refunded > received, F.lit("refund_exceeds_receipts")),
        F.when(F.col("paid_amount") != received - refunded, F.lit("paid_amount_mismatch"))))
    return b.select(F.col("id").alias("bill_id"), "order_id", F.explode(reasons).alias("reason"))


@job
def late_transaction_audit(t: Tables, hours: int = C.LATE_HOURS) -> DataFrame:
    """Payment details that arrived more than `hours` after they were paid."""
    late = t.bill_transactions.filter(
        F.col("created_at") > F.timestamp_add("HOUR", F.lit(hours), F.col("paid_at")))
    return distinct_details(late.select("detail_id", "bill_id", "paid_at", "created_at")).select("detail_id", "bill_id", "paid_at", "created_at",
                       F.timestamp_diff("HOUR", F.col("paid_at"), F.col("created_at"))
                       .cast("bigint").alias("lag_hours"))


@job
def client_cohort_value(t: Tables) -> DataFrame:
    """Clients by the local month of their first payment: how many pay in later months, and their worth so far.

    One row per cohort and month with any receipt or refund. Amounts before a client's first payment,
    and those of clients who never paid, are left out, as are details without client or payment time.
    Details are summed per client and month first, so a client's window holds one row a month.
    """
    details = distinct_details(t.bill_transactions.select("detail_id", "bill_id", "transaction_type", "paid_at", "amount")
                               .filter(F.col("transaction_type").isin(*C.CASH_TRANSACTION_TYPES)))
    per_bill = details.groupBy("bill_id", month_start(local_date("paid_at")).alias("month")).agg(
        F.sum("amount").alias("net"), F.coalesce(F.max(F.col("amount") > 0), F.lit(False)).alias("paid"))
    owners = (t.bills.select(F.col("id").alias("bill_id"), "order_id")
              .join(t.clinic_orders.select(F.col("id").alias("order_id"), "client_id"), "order_id")
              .filter(F.col("client_id").isNotNull()))
    months = (per_bill.filter(F.col("month").isNotNull()).join(owners, "bill_id")
              .groupBy("client_id", "month").agg(F.sum("net").alias("net"), F.max("paid").alias("paid")))
    joined = F.min(F.when(F.col("paid"), F.col("month"))).over(Window.partitionBy("client_id"))
    since = F.months_between("month", "cohort").cast("int")
    cells = (months.withColumn("cohort", joined).filter(F.col("month") >= F.col("cohort"))
             .groupBy("cohort", since.alias("month_number"))
             .agg(F.count_if("paid").alias("paying_clients"), F.coalesce(F.sum("net"), F.lit(0)).alias("net")))
    so_far = Window.partitionBy("cohort").orderBy("month_number").rowsBetween(Window.unboundedPreceding, 0)
    return cells.select("cohort", "month_number", F.first("paying_clients").over(so_far).alias("cohort_clients"),
                        "paying_clients", _money(F.col("net")).alias("net_amount"),
                        _money(F.sum("net").over(so_far)).alias("value_to_date"))


def credited_lines(t: Tables) -> DataFrame:
    """Top-level order lines with payments: order_id, user_id (the seller) and the amount `credited`."""
    paid = F.aggregate("payments", F.lit(0).cast("decimal(28,2)"),
                       lambda total, p: (total + F.coalesce(p["amount"], zero())).cast("decimal(28,2)"))
    return (t.order_lines.filter(F.col("parent_id").isNull() & (F.size("payments") > 0))
            .select("order_id", "user_id", paid.alias("credited")))


@job
def revenue_cash_reconciliation(t: Tables) -> DataFrame:
    """Revenue credited to sellers beside money actually kept, per root order.

    Credited are the payments recorded on top-level order lines, kept are receipts less refunds of the
    order's bills; void orders count. An order missing from `clinic_orders` is its own root, without a
    branch. Both sides are summed per order before they meet, so each join sees one row per order.
    """
    credited = credited_lines(t).groupBy("order_id").agg(F.sum("credited").alias("credited"))
    details = distinct_details(t.bill_transactions.select("detail_id", "bill_id", "transaction_type", "amount")
                               .filter(F.col("transaction_type").isin(*C.CASH_TRANSACTION_TYPES)))
    kept = (details.groupBy("bill_id").agg(F.sum("amount").alias("kept"))
            .join(t.bills.select(F.col("id").alias("bill_id"), "order_id"), "bill_id")
            .groupBy("order_id").agg(F.sum("kept").alias("kept")))
    orders = t.clinic_orders.select(F.col("id").alias("order_id"), "parent_id")
    roots = (credited.unionByName(kept, allowMissingColumns=True).join(orders, "order_id", "left")
             .groupBy(F.coalesce("parent_id", "order_id").alias("root_order_id"))
             .agg(*(_money(F.coalesce(F.sum(c), F.lit(0))).alias(c) for c in ("credited", "kept"))))
    branches = t.clinic_orders.select(F.col("id").alias("root_order_id"), "branch_id")
    return roots.join(branches, "root_order_id", "left").select(
        "root_order_id", "branch_id", "credited", "kept", _money(F.col("credited") - F.col("kept")).alias("difference"))


@job
def commission_clawback(t: Tables) -> DataFrame:
    """Each root order's refunds per local month, shared to the cent among the sellers credited for the order.

    Shares follow the credited amounts, rounded down; the cents left over go one each to the largest
    cut-off fractions, then to the lower seller id, an unknown seller last. Where nobody was credited, one
    row without a seller carries the whole refund, so the shares add up to all refunds.
    """
    orders = t.clinic_orders.select(F.col("id").alias("order_id"), "parent_id")
    root = F.coalesce("parent_id", "order_id").alias("root_order_id")
    sellers = (credited_lines(t).groupBy("order_id", "user_id").agg(F.sum("credited").alias("credited"))
               .join(orders, "order_id", "left").groupBy(root, F.col("user_id").alias("seller_id"))
               .agg(_money(F.sum("credited")).alias("credited")).filter(F.col("credited") > 0))
    refunds = distinct_details(
        t.bill_transactions.filter(F.col("transaction_type").isin(*C.CASH_TRANSACTION_TYPES) & (F.col("amount") < 0))
        .select("detail_id", "bill_id", "paid_at", "amount"))
    refunds = (refunds.groupBy("bill_id", month_start(local_date("paid_at")).alias("month"))
               .agg(F.sum("amount").alias("amount"))
               .join(t.bills.select(F.col("id").alias("bill_id"), "order_id"), "bill_id")
               .join(orders, "order_id", "left").groupBy(root, "month").agg(_money(-F.sum("amount")).alias("refund")))

    def cents(amount: str) -> Column:
        return (F.col(amount) * 100).cast("decimal(18,0)")

    month = Window.partitionBy("root_order_id", "month")
    parts = (refunds.join(sellers, "root_order_id", "left")
             .withColumn("total", F.sum(cents("credited")).over(month).cast("decimal(19,0)"))
             .withColumn("product", cents("refund") * cents("credited"))
             .withColumn("cut_off", F.col("product") % F.col("total"))
             .withColumn("whole", F.coalesce(((F.col("product") - F.col("cut_off")) / F.col("total")).cast("decimal(18,0)"),
                                             cents("refund"))))
    left_over = cents("refund") - F.sum("whole").over(month)
    place = F.row_number().over(month.orderBy(F.desc("cut_off"), F.asc_nulls_last("seller_id")))
    share = F.col("whole") + F.when(place <= left_over, 1).otherwise(0)
    return parts.select("root_order_id", "month", "seller_id", F.coalesce("credited", zero()).alias("credited"),
                        _money(share / 100).alias("share"))
