"""Groups of ids that are linked, directly or through others, at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: columns ``node`` and ``root``.

    ``links`` has two id columns ``a`` and ``b``; direction, repeated links and
    links of a node to itself do not matter. Large-star and small-star steps
    alternate until nothing changes: the first hangs the larger neighbours of a
    node below the smallest one, the second does so with the smaller ones. The
    number of rounds grows with the logarithm of the longest chain, and no
    step gathers a component in one place. The roots nearest to each node are written
    before they are joined to its links, which lets adaptive execution split
    the links of a node that has very many.
    """
    pairs = stored(_ordered(links), "links")
    state = _fingerprint(pairs)
    while True:
        both = pairs.union(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = stored(both.groupBy("high").agg(F.min("low").alias("near"))
                         .select("high", F.least("high", "near").alias("near")), "nearest")
        hung = stored(_ordered(both.join(nearest, "high").where("low > high")
                               .select(F.col("low").alias("a"), F.col("near").alias("b"))), "links")
        nearest = stored(hung.groupBy("high").agg(F.min("low").alias("near")), "nearest")
        pairs = stored(_ordered(hung.join(nearest, "high").select(F.col("low").alias("a"), F.col("near").alias("b"))
                                .union(nearest.select("high", "near"))), "links")
        before, state = state, _fingerprint(pairs)
        if state == before:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                pairs.select("low", "low").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    return (links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
            .distinct())


def _fingerprint(pairs: DataFrame) -> tuple:
    mixed = F.xxhash64("high", "low").cast("decimal(38,0)")
    return tuple(pairs.agg(F.count("*"), F.sum(mixed)).first())


def linked_groups(values: DataFrame) -> DataFrame:
    """Ids that share values, directly or through others: ``id``, ``group_id`` (its smallest id)
    and ``group_size``. Ids that share nothing are left out.

    ``values`` has columns ``id`` and ``value``; rows with a NULL link nothing. Each id is linked
    to the smallest one with the same value, so a value that very many ids carry gives as
    many links as ids, not a link for every two of them.
    """
    members = stored(values.where("id IS NOT NULL AND value IS NOT NULL").select("id", "value").distinct(), "members")
    smallest = members.groupBy("value").agg(F.min("id").alias("smallest"), F.count("*").alias("n")).where("n > 1")
    links = members.join(stored(smallest.drop("n"), "shared-values"), "value").select(
        F.col("id").alias("a"), F.col("smallest").alias("b"))
    groups = stored(connected_components(links).toDF("id", "group_id"), "groups")
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").select("id", "group_id", "group_size")
