"""Jobs for the type-2 player status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import RUN_TIME, bronze, player_layers, staging, target
from strata.jobs.layers import BRONZE_SQL, STAGING_CTE
from strata.operators import scd2
from strata.plans import players
from strata.plans.player_checks import load_rules, run_player_checks
from strata.session import stored
from strata.sources.layers import materialize_table
from strata.sources.tables import read_table

KEY = "player_id"
TRACKED = players.TRACKED_COLUMNS
TS = "_loaded_at"
# Moment of the point-in-time lookup and period of the change feed.
LOOKUP_MOMENT = "2026-04-01 00:00:00"
FEED_PERIOD = ("2026-04-01 00:00:00", "2026-07-01 00:00:00")

# First and last moment at which cohorts are counted; each is the end of the month before.
COHORT_MOMENTS = ("2024-02-01", "2027-01-01")


def status_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "status_history")


def snapshot(history: DataFrame, staged: DataFrame) -> DataFrame:
    """The history after one snapshot of the staged players."""
    return scd2.scd2_snapshot(history, staged.select(KEY, *TRACKED, TS), KEY, TRACKED, TS)


def snapshot_player_status(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    """Close each player's open version when its staged delivery is newer, open
    a new one. The whole new history is returned; it replaces the stored one only
    when no error-level check of ``check_rules`` fails."""
    layers = player_layers(stored(staging(spark, root, as_of), "staging"), as_of)
    new_history = snapshot(status_history(spark, root), layers.staging)
    report = run_player_checks(load_rules(read_table(spark, root, "check_rules")), layers.staging,
                               layers.dimension, layers.exceptions, layers.mart)
    if report.where("status = 'fail'").isEmpty():
        return materialize_table(new_history, target(spark, "silver", "player_status_snapshot"))
    return new_history


def _loads(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per (player, load time): the greatest file name wins."""
    rows = players.to_state_rows(bronze(spark, root)).select(KEY, *TRACKED, TS, "_file_name")
    return scd2.one_row_per_load(rows, KEY, TS, ["_file_name"]).drop("_file_name")


def replay_snapshot_batches(spark: SparkSession, root: str) -> DataFrame:
    """The history a snapshot after every load, in load order, would build from
    an empty start: one version per player and distinct load time."""
    return scd2.history_from_loads(_loads(spark, root), KEY, TRACKED, TS)


def status_change_history(spark: SparkSession, root: str) -> DataFrame:
    """A compact history: a version only when a tracked value changes."""
    return scd2.history_of_changes(_loads(spark, root), KEY, TRACKED, TS)


def status_as_of(spark: SparkSession, root: str, moment: str = LOOKUP_MOMENT) -> DataFrame:
    """Each player's recorded status at a past moment."""
    return scd2.versions_at(status_history(spark, root), moment).select(
        KEY, "version_id", *TRACKED, "valid_from")


def check_snapshot_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Gaps, overlaps, inverted intervals and keys with several open versions."""
    return scd2.interval_problems(status_history(spark, root), KEY)


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Regulatory status transitions between consecutive versions."""
    return scd2.transition_counts(status_history(spark, root), KEY, "regulatory_status")


def status_changes_in_period(spark: SparkSession, root: str,
                             period: tuple[str, str] = FEED_PERIOD) -> DataFrame:
    """Versions opened in a period, each with the values it replaced."""
    start, end = (F.lit(p).cast("timestamp_ntz") for p in period)
    versions = scd2.with_previous(status_history(spark, root), KEY, TRACKED)
    return (versions.where(F.col("has_previous") & (F.col("valid_from") >= start)
                           & (F.col("valid_from") < end))
            .select(KEY, "version_id", "valid_from", *TRACKED,
                    *[f"prev_{c}" for c in TRACKED]))


def repair_status_history(spark: SparkSession, root: str) -> DataFrame:
    """The history without gaps, overlaps and second open versions, as crashed or doubled runs
    leave them. It replaces the stored one in full once it is written."""
    return materialize_table(scd2.repaired(status_history(spark, root), KEY), target(spark, "silver", "player_status_snapshot"))


def registration_cohorts(spark: SparkSession, root: str, moments: tuple[str, str] = COHORT_MOMENTS) -> DataFrame:
    """For each month of registration, how many players are known at every month's end and how many of
    them have an open account. Players without a registration time form a cohort of their own."""
    known = scd2.versions_at_month_starts(status_history(spark, root), KEY, *moments, ["regulatory_status"])
    registered = (read_table(spark, root, "player_state").where(F.col(KEY).isNotNull()).groupBy(KEY)
                  .agg(F.date_trunc("month", F.min("created_date")).cast("date").alias("cohort_month")))
    return (known.join(registered, KEY, "left").groupBy("cohort_month", F.add_months("moment", -1).alias("month"))
            .agg(F.count("*").alias("players"),
                 F.count_if(F.coalesce(F.col("regulatory_status") == "ABIERTO", F.lit(False))).alias("open_players"))
            .withColumn("open_share", F.col("open_players") / F.col("players")))


# --- DuckDB statements of the same results --------------------------------

_VERSION = ("md5(player_id || '|' || strftime(_loaded_at, '%Y-%m-%d %H:%M:%S.%f'))")

SNAPSHOT_PLAYER_STATUS_SQL = STAGING_CTE + (
    ", cur AS (SELECT player_id, alias, regulatory_status, verified, city, _loaded_at "
    "FROM staging WHERE player_id IS NOT NULL), "
    "op AS (SELECT player_id, max(valid_from) AS open_from FROM status_history "
    "WHERE valid_to IS NULL GROUP BY player_id), "
    "adv AS (SELECT cur.* FROM cur LEFT JOIN op USING (player_id) "
    "WHERE op.open_from IS NULL OR cur._loaded_at > op.open_from) "
    "SELECT h.player_id, h.alias, h.regulatory_status, h.verified, h.city, h._loaded_at, "
    "h.version_id, h.updated_at, h.valid_from, "
    "CASE WHEN h.valid_to IS NULL AND adv._loaded_at IS NOT NULL THEN adv._loaded_at "
    "ELSE h.valid_to END AS valid_to FROM status_history h LEFT JOIN adv USING (player_id) "
    f"UNION ALL SELECT player_id, alias, regulatory_status, verified, city, _loaded_at, "
    f"{_VERSION}, _loaded_at, _loaded_at, NULL::TIMESTAMP FROM adv")

_LOADS = (
    f"WITH bronze AS ({BRONZE_SQL}), loads AS (SELECT id AS player_id, alias, regulatory_status, "
    "verified, city, _loaded_at FROM (SELECT *, row_number() OVER (PARTITION BY id, _loaded_at "
    "ORDER BY _file_name DESC, alias DESC NULLS LAST, regulatory_status DESC NULLS LAST, "
    "verified DESC NULLS LAST, city DESC NULLS LAST) AS rn "
    "FROM bronze WHERE id IS NOT NULL) WHERE rn = 1) ")

REPLAY_SNAPSHOT_BATCHES_SQL = _LOADS + (
    f"SELECT player_id, alias, regulatory_status, verified, city, _loaded_at, {_VERSION} "
    "AS version_id, _loaded_at AS updated_at, _loaded_at AS valid_from, "
    "lead(_loaded_at) OVER (PARTITION BY player_id ORDER BY _loaded_at) AS valid_to FROM loads")

STATUS_CHANGE_HISTORY_SQL = _LOADS + (
    ", marked AS (SELECT *, lag(_loaded_at) OVER w IS NULL "
    "OR alias IS DISTINCT FROM lag(alias) OVER w "
    "OR regulatory_status IS DISTINCT FROM lag(regulatory_status) OVER w "
    "OR verified IS DISTINCT FROM lag(verified) OVER w "
    "OR city IS DISTINCT FROM lag(city) OVER w AS opens FROM loads "
    "WINDOW w AS (PARTITION BY player_id ORDER BY _loaded_at)) "
    f"SELECT player_id, alias, regulatory_status, verified, city, _loaded_at, {_VERSION} "
    "AS version_id, _loaded_at AS updated_at, _loaded_at AS valid_from, "
    "lead(_loaded_at) OVER (PARTITION BY player_id ORDER BY _loaded_at) AS valid_to "
    "FROM marked WHERE opens")

STATUS_AS_OF_SQL = (
    "SELECT player_id, version_id, alias, regulatory_status, verified, city, valid_from "
    "FROM status_history WHERE valid_from <= TIMESTAMP '2026-04-01 00:00:00' AND "
    "(valid_to IS NULL OR TIMESTAMP '2026-04-01 00:00:00' < valid_to)")

CHECK_SNAPSHOT_INTERVALS_SQL = (
    "WITH h AS (SELECT *, lead(valid_from) OVER (PARTITION BY player_id ORDER BY valid_from, "
    "version_id) AS nxt, count(*) FILTER (WHERE valid_to IS NULL) OVER (PARTITION BY player_id) "
    "AS opens FROM status_history) "
    "SELECT player_id, version_id, 'two_open' AS problem FROM h WHERE valid_to IS NULL "
    "AND opens > 1 UNION ALL "
    "SELECT player_id, version_id, 'bad_interval' FROM h WHERE valid_to <= valid_from UNION ALL "
    "SELECT player_id, version_id, 'gap' FROM h WHERE valid_to < nxt UNION ALL "
    "SELECT player_id, version_id, 'overlap' FROM h WHERE valid_to > nxt")

_WITH_PREV = (
    "WITH h AS (SELECT *, lag(version_id) OVER w IS NOT NULL AS has_prev, "
    "lag(alias) OVER w AS prev_alias, lag(regulatory_status) OVER w AS prev_regulatory_status, "
    "lag(verified) OVER w AS prev_verified, lag(city) OVER w AS prev_city FROM status_history "
    "WINDOW w AS (PARTITION BY player_id ORDER BY valid_from, version_id)) ")

STATUS_TRANSITION_COUNTS_SQL = _WITH_PREV + (
    "SELECT prev_regulatory_status AS from_status, regulatory_status AS to_status, "
    "count(*)::BIGINT AS transitions, count(DISTINCT player_id)::BIGINT AS players "
    "FROM h WHERE has_prev GROUP BY ALL")

STATUS_CHANGES_IN_PERIOD_SQL = _WITH_PREV + (
    "SELECT player_id, version_id, valid_from, alias, regulatory_status, verified, city, "
    "prev_alias, prev_regulatory_status, prev_verified, prev_city FROM h WHERE has_prev "
    "AND valid_from >= TIMESTAMP '2026-04-01 00:00:00' "
    "AND valid_from < TIMESTAMP '2026-07-01 00:00:00'")

REPAIR_STATUS_HISTORY_SQL = (
    "SELECT * REPLACE (lead(valid_from) OVER (PARTITION BY player_id ORDER BY valid_from) AS valid_to) FROM ("
    "SELECT * FROM status_history QUALIFY row_number() OVER (PARTITION BY player_id, valid_from "
    "ORDER BY version_id DESC) = 1)")

REGISTRATION_COHORTS_SQL = (
    "WITH months AS (SELECT m::DATE AS month, m + INTERVAL 1 MONTH AS t FROM "
    "range(TIMESTAMP '2024-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) r(m)), "
    "known AS (SELECT month, player_id, regulatory_status FROM months JOIN status_history "
    "ON valid_from <= t AND (valid_to IS NULL OR t < valid_to) QUALIFY row_number() OVER ("
    "PARTITION BY month, player_id ORDER BY valid_from DESC, version_id DESC) = 1), "
    "registered AS (SELECT player_id, date_trunc('month', min(created_date))::DATE AS cohort_month "
    "FROM player_state GROUP BY player_id) "
    "SELECT cohort_month, month, count(*) AS players, "
    "count(*) FILTER (WHERE regulatory_status = 'ABIERTO') AS open_players, open_players / players AS open_share "
    "FROM known LEFT JOIN registered USING (player_id) GROUP BY cohort_month, month")
