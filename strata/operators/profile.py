"""Profiles of a delivery log: per-key counts, repeats, top keys, freshness.

All are grouped aggregates with a partial (map-side) step, so a hot key or a
huge file is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deliveries_per_key(df: DataFrame, key: str, file_col: str = "_file_name",
                       time_col: str = "_loaded_at") -> DataFrame:
    """Per key (NULL keys form one row): rows, distinct files, first and last load."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(F.col(file_col)).alias("files"),
        F.min(time_col).alias("first_loaded_at"),
        F.max(time_col).alias("last_loaded_at"))


def repeated_records(df: DataFrame, columns: Sequence[str], load_cols: Sequence[str]) -> DataFrame:
    """Records identical on ``columns`` (NULL equals NULL) that occur more than
    once, with the number of copies and of distinct loads among them."""
    return (df.groupBy(*columns)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(*[F.col(c) for c in load_cols]).alias("loads"))
            .where(F.col("copies") > 1))


def top_keys(df: DataFrame, key: str, k: int, count_name: str = "n") -> DataFrame:
    """The ``k`` most frequent non-NULL keys, by count descending then key
    ascending (byte order), ranked 1..k. Only the top ``k`` rows of each
    partition travel to the final sort."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      key, count_name)


def fresh_rows(df: DataFrame, time_col: str, as_of: Column, window_minutes: int) -> DataFrame:
    """Rows loaded strictly after ``as_of`` minus the window (later rows count
    too), and whether there are any."""
    since = as_of - F.expr(f"INTERVAL {int(window_minutes)} MINUTES")
    return (df.agg(F.count_if(F.col(time_col) > since).alias("fresh_rows"))
            .withColumn("is_fresh", F.col("fresh_rows") > 0))


def keys_in_several_groups(df: DataFrame, key: str, group: str, min_groups: int = 2) -> DataFrame:
    """Keys that occur under at least ``min_groups`` distinct non-NULL ``group``
    values, with that count and the key's row count."""
    return (df.groupBy(key)
            .agg(F.count_distinct(F.col(group)).alias("groups"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("groups") >= min_groups))
