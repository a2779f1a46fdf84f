"""The city mart kept current by what each day's deliveries change.

A player counts in the mart through its newest delivery. When a day brings a newer one,
the player leaves the group it was in and enters another, or changes the sums of its group.
Only these changes are added to the mart; players without a delivery are not looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import as_of_literal, calendar_day_diff
from strata.operators.dedup import latest_per_key
from strata.plans import players
from strata.session import stored
from strata.sources.bucket_table import BucketTable
from strata.sources.layers import list_versions, publish_version

GROUP = ["city", "currency_code"]
# How a player counts: its group, and what it adds to the sums there.
STANDING = [*GROUP, "is_member", "verified", "tenure_days"]
CHANGES = ["players_in", "players_out", "verified_change", "tenure_days_change", "known_tenure_change"]


def daily_standings(deliveries: DataFrame, as_of) -> DataFrame:
    """How each player counts after each day with a delivery of it: one row per ``player`` and ``load_date``.

    The newest delivery of the day decides; rows that tie on load time and file are compared by
    their delivered texts, so a replay decides alike. All NULL ids are one player.
    """
    newest = latest_per_key(deliveries.select(*players.RAW_COLUMNS, F.to_date("_loaded_at").alias("load_date")),
                            ["id", "load_date"], ["_loaded_at", "_file_name"])
    columns = players.staging_expressions(as_of)
    return players.build_bronze(newest).select(
        F.coalesce(F.concat(F.lit("="), "id"), F.lit("")).alias("player"), "load_date", "city",
        columns["currency_code"].alias("currency_code"), players.in_dimension(columns).alias("is_member"),
        F.coalesce("verified", F.lit(False)).alias("verified"),
        calendar_day_diff("created_date", as_of_literal(as_of)).alias("tenure_days"))


def mart_changes(standings: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Changes of the mart per ``load_date`` and group, without rows in which nothing changes.

    ``before`` holds the earlier standing of each player. A player that stays in its group is
    neither in nor out, but its verified flag and tenure may change.
    """
    rows = standings.withColumn("is_new", F.lit(True))
    if before is not None:
        rows = rows.unionByName(before.join(standings.select("player").distinct(), "player", "left_semi")
                                .withColumn("is_new", F.lit(False)))
    now = F.struct(*STANDING)
    steps = rows.select("load_date", "is_new", now.alias("now"),
                        F.lag(now).over(Window.partitionBy("player").orderBy("load_date")).alias("was"))
    member = lambda side: F.coalesce(F.col(f"{side}.is_member"), F.lit(False))
    stays = (member("now") & member("was") & F.col("now.city").eqNullSafe(F.col("was.city"))
             & (F.col("now.currency_code") == F.col("was.currency_code")))
    sides = F.array(*(F.when(member(side), F.struct(F.lit(sign).alias("sign"), F.col(side).alias("at")))
                      for side, sign in (("now", 1), ("was", -1))))
    moves = steps.where("is_new").select("load_date", (~stays).alias("moves"), F.explode(sides).alias("side")).where("side IS NOT NULL")
    sign, at = F.col("side.sign"), "side.at"
    return (moves.groupBy("load_date", *(F.col(f"{at}.{c}").alias(c) for c in GROUP))
            .agg(F.count_if(F.col("moves") & (sign == 1)).alias("players_in"),
                 F.count_if(F.col("moves") & (sign == -1)).alias("players_out"),
                 F.sum(sign * F.col(f"{at}.verified").cast("int")).alias("verified_change"),
                 F.sum(sign * F.coalesce(f"{at}.tenure_days", F.lit(0))).alias("tenure_days_change"),
                 F.sum(sign * F.col(f"{at}.tenure_days").isNotNull().cast("int")).alias("known_tenure_change"))
            .where(" OR ".join(f"{c} <> 0" for c in CHANGES)))


class CurrentMart:
    """The mart under ``path``: players' standings in buckets, the changes of each run, and the totals.

    A run reads the standings of delivered players only. It writes its changes and the new totals
    under the name of its last day and then the new standings, which makes it count. A
    run that stopped before that starts from the same standings and totals and writes the same again.
    """

    def __init__(self, spark: SparkSession, path: str, as_of):
        self.spark, self.path, self.as_of = spark, path.rstrip("/"), as_of
        self.standings = BucketTable(spark, f"{self.path}/standings", "player")

    def _totals(self) -> DataFrame | None:
        done = f"v-{self.standings.version()}"
        return self.spark.read.parquet(f"{self.path}/totals/{done}") if done in list_versions(self.spark, f"{self.path}/totals") else None

    def apply(self, deliveries: DataFrame) -> DataFrame:
        """Bring the mart up to date with the days after the last one applied; returns their changes. Days must be complete."""
        done = self.standings.version()
        new = deliveries if done is None else deliveries.where(F.to_date("_loaded_at") > F.lit(done).cast("date"))
        today = stored(daily_standings(new, self.as_of), "standings")
        last = today.agg(F.max("load_date").cast("string")).first()[0]
        changes = mart_changes(today, self.standings.read())
        if last is None:
            return changes
        changes = self.spark.read.parquet(publish_version(changes, f"{self.path}/changes", last))
        totals = changes.select(*GROUP, (F.col("players_in") - F.col("players_out")).alias("players"), *CHANGES[2:])
        before = self._totals()
        totals = totals if before is None else before.unionByName(totals)
        totals = totals.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in ["players", *CHANGES[2:]])).where("players > 0")
        publish_version(totals, f"{self.path}/totals", last)
        self.standings.upsert(latest_per_key(today, ["player"], ["load_date"]), last)
        return changes

    def read(self) -> DataFrame | None:
        """The mart after the last run, as ``players.city_mart`` gives it; None before the first."""
        totals = self._totals()
        return totals and totals.select(
            *GROUP, "players", F.col("verified_change").alias("verified_players"),
            F.try_divide("tenure_days_change", "known_tenure_change").alias("avg_tenure_days"))
