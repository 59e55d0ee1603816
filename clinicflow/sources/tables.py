"""Reading the clinic tables.

`Tables` is a lazy, cached view of one folder of Parquet tables: each table is read once with
its declared schema, so Catalyst prunes columns and pushes filters into the scan of every job
that uses it. A table may be stored as `<name>.parquet` (one file) or as a folder of that name.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from clinicflow.sources.schemas import SCHEMAS


class MissingColumnsError(ValueError):
    """A source table lacks columns that its declared schema requires."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read table `name` (case ignored) under `location` with its declared schema."""
    key = name.lower()
    if key not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[key]).parquet(table_path(location, key))


def check_columns(spark: SparkSession, location: str, names: Iterable[str]) -> None:
    """Fail when a stored table lacks a declared column.

    Reading with a declared schema silently fills absent columns with NULL, so a batch run
    checks the stored schema first. Only Parquet footers are read.
    """
    problems = []
    for name in names:
        stored = {f.name.lower() for f in spark.read.parquet(table_path(location, name)).schema}
        missing = [f.name for f in SCHEMAS[name] if f.name.lower() not in stored]
        if missing:
            problems.append(f"{name}: {', '.join(missing)}")
    if problems:
        raise MissingColumnsError("source tables lack declared columns: " + "; ".join(problems))


class Tables:
    """Lazily read, declared-schema DataFrames for the clinic tables in one folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name.lower() not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        key = name.lower()
        if key not in self._cache:
            self._cache[key] = read_table(self.spark, self.location, key)
        return self._cache[key]

    def check(self, names: Iterable[str] | None = None) -> None:
        check_columns(self.spark, self.location, names or SCHEMAS)


def job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a job that takes `Tables` also be called as `job(spark, location, ...)`."""

    @functools.wraps(fn)
    def run(source, *args, **kwargs):
        if isinstance(source, SparkSession):
            if args:
                location, args = args[0], args[1:]
            else:
                location = kwargs.pop("location")
            source = Tables(source, location)
        return fn(source, *args, **kwargs)

    return run
