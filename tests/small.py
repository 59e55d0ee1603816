"""Small clinic tables built from the rows that a test names; all other columns and tables are empty."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from clinicflow.sources.schemas import SCHEMAS
from clinicflow.sources.tables import Tables


def typed(value, kind: T.DataType):
    if value is None:
        return None
    if isinstance(kind, T.DecimalType):
        return Decimal(str(value))
    if isinstance(kind, T.ArrayType):
        return [typed(v, kind.elementType) for v in value]
    if isinstance(kind, T.StructType):
        return tuple(typed(value.get(f.name), f.dataType) for f in kind)
    return value


def small_tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    t = Tables(spark, "in-memory")
    for name, schema in SCHEMAS.items():
        t._cache[name] = spark.createDataFrame([typed(r, schema) for r in rows.get(name, [])], schema)
    return t
