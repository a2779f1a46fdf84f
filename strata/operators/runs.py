"""Unbroken runs of observations at which a condition holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unbroken_runs(observed: DataFrame, key: str, at: str, conditions: Sequence[str]) -> DataFrame:
    """One row per run: ``key``, ``condition``, ``opened_at`` (its first observation), ``closed_at``
    (the first one after it, NULL if the run still goes on) and ``observations``.

    ``observed`` holds one row per key and time ``at``, with a column that is never NULL for each
    condition. The observations of a run have the same number of misses before them, so one
    sort per key finds the runs of all conditions.
    """
    order = Window.partitionBy(key).orderBy(at)
    misses = observed.select(key, at, *conditions, F.lead(at).over(order).alias("next"),
                             *(F.count_if(~F.col(c)).over(order).alias(f"misses_{c}") for c in conditions))
    states = F.array(*(F.struct(F.lit(c).alias("condition"), F.col(c).alias("holds"),
                                F.col(f"misses_{c}").alias("misses")) for c in conditions))
    return (misses.select(key, at, "next", F.explode(states).alias("state"))
            .where("state.holds").groupBy(key, "state.condition", "state.misses")
            .agg(F.min(at).alias("opened_at"), F.max_by("next", at).alias("closed_at"), F.count("*").alias("observations"))
            .select(key, "condition", "opened_at", "closed_at", "observations"))
