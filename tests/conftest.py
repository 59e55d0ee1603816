"""Shared fixtures: a local Spark session, the small table folders and a DuckDB connection."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from clinicflow.session import build_session
from clinicflow.sources.schemas import TABLE_NAMES


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="clinicflow-tests",
                      conf={"spark.sql.shuffle.partitions": "8",
                            "spark.driver.memory": "4g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    return duck_for(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_for(odd)
