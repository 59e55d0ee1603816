"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    return [tuple(norm(x) for x in r) for r in rel.fetchall()], [d[0] for d in rel.description]


def assert_same(df, con, sql, check_names=True):
    got = rows_of_spark(df)
    want, names = rows_of_duck(con, sql)
    if check_names:
        assert df.columns == names, (df.columns, names)
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        extra = list((cg - cw).elements())[:5]
        missing = list((cw - cg).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; only in Spark: {extra}; "
                             f"only in SQL: {missing}")
    return len(got)
