"""Member, visit, class, staff and audit jobs against independent SQL; merge properties."""

from __future__ import annotations

import tempfile

import pytest
from clinicflow.plans import readings as R
from clinicflow.sources.schemas import SCHEMAS


def _cols(name, df):
    # The snapshot is read back from its partitioned folder, which lists columns in file order.
    return df


def _tables(spark, tmp_path, **rows):
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_readings_are_sorted_into_folders(spark, sf001, tmp_path):
    path = str(tmp_path / "sorted")
    status = R.measurement_quarantine(spark, sf001, path=path)
    by_status = {r["status"]: r["count"] for r in status.groupBy("status").count().collect()}
    accepted, held = (spark.read.parquet(f"{path}/{d}") for d in ("readings", "quarantine"))
    assert accepted.count() == by_status.pop("accepted") and "data" in accepted.columns
    assert {r["reason"]: r["count"] for r in held.groupBy("reason").count().collect()} == by_status
