"""Erasing members on request, from every table that is linked to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.session import scratch_dir, shared
from clinicflow.sources.tables import Tables, table_path

# The column by which each table's rows go, and whose ids it holds.
ERASED_BY = {
    "members": ("id", "member"), "visits": ("client_id", "member"), "clinic_orders": ("id", "order"),
    "order_lines": ("order_id", "order"), "bills": ("order_id", "order"), "bill_transactions": ("bill_id", "bill"),
    "dispensings": ("order_id", "order"), "measurements": ("member_id", "member"),
    "class_enrolments": ("client_id", "member"),
}
# Orders also refer to members and to other orders.
OTHER_LINKS = (("clinic_orders", "client_id", "member"), ("clinic_orders", "parent_id", "order"), ("bills", "id", "bill"))


class ErasureError(RuntimeError):
    """Written rows still refer to something erased."""


def linked_orders(orders: DataFrame, members: DataFrame) -> DataFrame:
    """(id) of the members' orders and of all orders below them, whoever's those are."""
    found = new = shared(orders.join(members, orders["client_id"] == members["id"], "left_semi").select("id").distinct())
    while not new.isEmpty():
        above = new.select(F.col("id").alias("parent_id"))
        new = shared(orders.join(above, "parent_id", "left_semi").select("id").distinct().join(found, "id", "left_anti"))
        found = shared(found.union(new))
    return found


def erase_members(t: Tables, requests: DataFrame, path: str | None = None) -> DataFrame:
    """Write every linked table without the members of `requests` (id) to `path`, and count what went.

    `path` must be new (by default it is a scratch folder) and then holds the tables in the layout
    that `Tables` reads, with all their stored columns; `t` itself stays as it is. Returns
    table_name, erased and kept, one row a table. Ids that repeat, are null or are found nowhere
    change nothing. ErasureError tells that a written row still refers to an erased one.
    """
    path = path or scratch_dir(t.spark, "erasure")
    members = shared(requests.select("id").where("id is not null").distinct())
    orders = linked_orders(t.clinic_orders.select("id", "parent_id", "client_id"), members)
    erased = {"member": members, "order": orders,
              "bill": shared(t.bills.select("id", "order_id").join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
                             .select("id").distinct())}

    def rows(location: str, name: str, column: str, kind: str, how: str) -> DataFrame:
        table = t.spark.read.parquet(table_path(location, name))  # as stored, with any further columns
        return table.join(erased[kind].select(F.col("id").alias("_erased")), table[column] == F.col("_erased"), how)

    counts = []
    for name, (column, kind) in ERASED_BY.items():
        rows(t.location, name, column, kind, "left_anti").write.parquet(table_path(path, name))
        before, kept = (t.spark.read.parquet(table_path(p, name)).count() for p in (t.location, path))
        counts.append((name, before - kept, kept))
    for name, column, kind in [*((n, *by) for n, by in ERASED_BY.items()), *OTHER_LINKS]:
        if not rows(path, name, column, kind, "left_semi").isEmpty():
            raise ErasureError(f"{name}.{column} under {path} still refers to an erased {kind}")
    return t.spark.createDataFrame(counts, "table_name string, erased long, kept long")
