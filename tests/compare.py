"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, con, sql: str, digits: int = 9, show: int = 5) -> int:
    """Assert equal column names and equal multisets of normalised rows."""
    cur = con.execute(sql)
    duck_cols = [d[0] for d in cur.description]
    duck_rows = cur.fetchall()
    assert list(df.columns) == duck_cols, (df.columns, duck_cols)
    left = Counter(tuple(_norm(v, digits) for v in r) for r in rows_of_spark(df))
    right = Counter(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    if left != right:
        only_l = list((left - right).elements())[:show]
        only_r = list((right - left).elements())[:show]
        raise AssertionError(
            f"spark {sum(left.values())} rows, sql {sum(right.values())} rows\n"
            f"only in spark: {only_l}\nonly in sql: {only_r}")
    return sum(left.values())
