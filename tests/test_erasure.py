"""Erasing members: links of any depth, a second run, and rows that still refer to erased ones."""

import datetime as dt

import pytest

from clinicflow.plans import members
from clinicflow.plans.members import erasure
from clinicflow.sources.schemas import SCHEMAS
from clinicflow.sources.tables import Tables, table_path
from tests.small import small_tables


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("clinic"))
    at = dt.datetime(2025, 1, 1)
    orders = [(1, None, 5), (2, 1, 6), (3, 2, None), (4, None, 6), (5, 99, 6)]  # 2 and 3 hang under 1
    t = small_tables(
        spark, members=[{"id": 5, "updated_at": at}, {"id": 5, "updated_at": at, "name": "x"}, {"id": 6, "updated_at": at}],
        visits=[{"id": 1, "client_id": 5}, {"id": 2, "client_id": 6}, {"id": 2, "client_id": 6}, {"id": 3}],
        clinic_orders=[{"id": i, "parent_id": p, "client_id": c} for i, p, c in orders],
        order_lines=[{"id": i, "order_id": i} for i in range(1, 6)], bills=[{"id": 10 + i, "order_id": i} for i in range(1, 5)],
        bill_transactions=[{"detail_id": i, "bill_id": 10 + i} for i in range(1, 5)],
        dispensings=[{"outgoing_id": 1, "order_id": 3}, {"outgoing_id": 2}], measurements=[{"id": 1, "member_id": 5}, {"id": 2}])
    for name in SCHEMAS:
        t[name].write.parquet(table_path(folder, name))
    return Tables(spark, folder)


def test_erasure_follows_links_and_ends(spark, stored, tmp_path):
    requests = spark.createDataFrame([(5,), (5,), (None,), (1234,)], "id long")
    path = str(tmp_path / "kept")
    got = {r.table_name: (r.erased, r.kept) for r in members.erase_members(stored, requests, path).collect()}
    assert got == {"members": (2, 1), "visits": (1, 3), "clinic_orders": (3, 2), "order_lines": (3, 2), "bills": (3, 1),
                   "bill_transactions": (3, 1), "dispensings": (1, 1), "measurements": (1, 1), "class_enrolments": (0, 0)}
    again = members.erase_members(Tables(spark, path), requests).collect()
    assert [(r.erased, r.kept) for r in again] == [(0, kept) for _, kept in got.values()]


def test_a_row_left_behind_is_noticed(spark, stored, monkeypatch):
    requests = spark.createDataFrame([(5,)], "id long")
    monkeypatch.setattr(erasure, "linked_orders", lambda orders, found: orders.where("id = 1").select("id"))
    with pytest.raises(members.ErasureError, match="parent_id"):
        members.erase_members(stored, requests)
