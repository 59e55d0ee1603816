"""Streaming jobs: stopped and resumed over files arriving in steps, with repeated rows, the
final tables must equal independent SQL over the whole table."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from clinicflow import streaming as S
from clinicflow.plans.sqlfiles import load_sql
from clinicflow.streaming import jobs as SJ
from tests.compare import assert_same
from tests.conftest import data_root, duck_for


@pytest.fixture(params=["sf0.01", "odd"])
def source(request):
    folder = str(data_root() / request.param)
    return folder, duck_for(folder)


class Landing:
    """A folder where a table arrives as numbered files, oldest first."""

    def __init__(self, root: Path, name: str):
        self.dir = root / f"{name}.parquet"
        self.dir.mkdir(parents=True)
        self.count = 0

    def add(self, table: pa.Table) -> None:
        path = self.dir / f"part-{self.count:05d}.parquet"
        pq.write_table(table, path)
        stamp = 1_700_000_000 + self.count * 60
        os.utime(path, (stamp, stamp))
        self.count += 1


def _chunks(folder: str, name: str, parts: int, order: str) -> list[pa.Table]:
    t = pq.read_table(f"{folder}/{name}.parquet")
    t = t.sort_by([(order, "ascending")])
    size = -(-t.num_rows // parts)
    return [t.slice(i * size, size) for i in range(parts)]


def _run_in_steps(spark, tmp_path, folder, name, order, start, parts=4):
    """Stream the first half of the files, stop, then the rest plus repeats; resume."""
    chunks = _chunks(folder, name, parts, order)
    landing = Landing(tmp_path / "landing", name)
    run = S.StreamRun(source=str(tmp_path / "landing"), tables=folder,
                      output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ck"),
                      max_files_per_trigger=1)
    half = parts // 2
    for c in chunks[:half]:
        landing.add(c)
    start(spark, run).awaitTermination()
    for c in chunks[half:]:
        landing.add(c)
    # Repeated rows arriving again in a later file.
    landing.add(chunks[0].slice(0, max(1, chunks[0].num_rows // 3)))
    q = start(spark, run)
    q.awaitTermination()
    assert q.exception() is None
    return run


def test_detail_ingest_resumes_without_loss_or_repeats(spark, tmp_path, source):
    folder, duck = source
    run = _run_in_steps(spark, tmp_path, folder, "bill_transactions", "created_at",
                        S.start_detail_ingest)
    got = SJ.read_detail_table(spark, run.output)
    assert_same(got, duck, load_sql("bill_transaction_stream_ingest"))


def test_latest_readings_resume(spark, tmp_path, source):
    folder, duck = source
    # Ordered by id rather than date, so many readings arrive after later-dated ones.
    run = _run_in_steps(spark, tmp_path, folder, "measurements", "id", S.start_weights)
    assert_same(S.latest_readings_now(spark, run), duck, load_sql("latest_reading_stream"))


def test_hourly_attendance_resume(spark, tmp_path, source):
    folder, duck = source
    run = _run_in_steps(spark, tmp_path, folder, "visits", "created_at", S.start_visits)
    assert_same(S.hourly_attendance_now(spark, run), duck, load_sql("hourly_attendance_stream"))


def test_readers_get_the_rows_published_last(spark, tmp_path):
    path = str(tmp_path / "current")
    first = S.publish_current(spark.range(3).toDF("id"), path)
    second = S.publish_current(spark.range(5).toDF("id"), path)
    assert (first.count(), second.count()) == (3, 5)  # whoever has opened the first keeps it


def test_a_table_without_rows_gives_no_current_rows(spark, tmp_path, sf001):
    landing = Landing(tmp_path / "landing", "visits")
    landing.add(pq.read_table(f"{sf001}/visits.parquet").slice(0, 0))
    run = S.StreamRun(source=str(tmp_path / "landing"), tables=sf001,
                      output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ck"))
    S.start_visits(spark, run).awaitTermination()
    assert S.hourly_attendance_now(spark, run).count() == 0


def test_cohort_entry_resume(spark, tmp_path, source):
    folder, duck = source
    run = _run_in_steps(spark, tmp_path, folder, "dispensings", "created_at",
                        S.start_cohort_entry)
    got = spark.read.schema(SJ.COHORT_ENTRY_SCHEMA).parquet(run.output)
    assert got.groupBy("client_id").count().filter("count > 1").count() == 0
    assert_same(got, duck, load_sql("cohort_entry_stream"))


def test_cohort_member_emitted_once_when_earlier_dispensing_arrives_late(spark, tmp_path, sf001):
    # The cohort dispensings arrive newest first, one file each, so every client's earliest
    # dispensing comes after one already emitted; no client may be emitted a second time.
    t = pq.read_table(f"{sf001}/dispensings.parquet")
    t = t.filter(pc.match_substring_regex(t["chinese_name"], "週纖達|猛健樂"))
    t = t.sort_by([("created_at", "descending")])
    landing = Landing(tmp_path / "landing", "dispensings")
    size = -(-t.num_rows // 3)
    for i in range(3):
        landing.add(t.slice(i * size, size))
    run = S.StreamRun(source=str(tmp_path / "landing"), tables=sf001,
                      output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ck"),
                      max_files_per_trigger=1)
    S.start_cohort_entry(spark, run).awaitTermination()
    got = spark.read.schema(SJ.COHORT_ENTRY_SCHEMA).parquet(run.output)
    assert got.count() == got.select("client_id").distinct().count() > 0
