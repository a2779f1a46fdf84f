"""Lenient typing of text columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lenient_cast(df: DataFrame, parsers: Mapping[str, Callable[[str], Column]]) -> DataFrame:
    """Replace each named text column by its parsed value. Parsers return NULL
    for unreadable text, so no row is dropped and nothing raises; column order
    is kept."""
    return df.select(*[parsers[c](c).alias(c) if c in parsers else F.col(c) for c in df.columns])


def unreadable(df: DataFrame, parsers: Mapping[str, Callable[[str], Column]],
               keep: list[str]) -> DataFrame:
    """One row per input row and parsed column whose text is present but could
    not be read: the ``keep`` columns, ``column_name`` and ``raw_value``."""
    names = list(parsers)
    flagged = df.select(*keep, *[F.when(F.col(c).isNotNull() & parsers[c](c).isNull(), F.col(c))
                                 .alias(c) for c in names])
    pairs = ", ".join(f"'{c}', `{c}`" for c in names)
    return (flagged.selectExpr(*[f"`{k}`" for k in keep],
                               f"stack({len(names)}, {pairs}) AS (column_name, raw_value)")
            .where(F.col("raw_value").isNotNull()))
