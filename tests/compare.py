"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math
from collections import Counter


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql):
    left = Counter(spark_rows(df))
    right = Counter(duck_rows(con, sql))
    only_left = left - right
    only_right = right - left
    assert not only_left and not only_right, (
        f"spark has {sum(left.values())} rows, duckdb {sum(right.values())}; "
        f"only in spark (first 5): {list(only_left)[:5]}; "
        f"only in duckdb (first 5): {list(only_right)[:5]}")
