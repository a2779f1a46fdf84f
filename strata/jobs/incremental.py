"""Jobs for the upserted player table: bookmark, change set, upsert, refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import as_of_literal
from strata.jobs.common import EMPTY_MARK, bronze, raw, target
from strata.jobs.layers import BRONZE_SQL, NEWEST_FIRST_SQL
from strata.operators import incremental
from strata.operators.dedup import latest_per_key
from strata.plans import players
from strata.session import fresh_dir
from strata.sources.bucket_table import BucketTable
from strata.sources.layers import materialize_table
from strata.sources.tables import read_table


# Delivered columns compared by the change report (load metadata excluded).
COMPARED_COLUMNS = [c for c in players.STATE_COLUMNS
                    if c not in ("player_id", "_file_name", "_loaded_at")]


def player_state(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "player_state")


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """The newest load time in the upserted table: the next run's bookmark."""
    return incremental.high_water_mark(player_state(spark, root), "_loaded_at", EMPTY_MARK)


def current_mark(state: DataFrame):
    return incremental.mark_value(state, "_loaded_at", EMPTY_MARK)


def rows_since_mark(spark: SparkSession, root: str) -> DataFrame:
    """Raw deliveries loaded strictly after the bookmark: an incremental run's
    change set."""
    mark = current_mark(player_state(spark, root))
    return incremental.rows_since(raw(spark, root), "_loaded_at", mark)


def upserted_players(state: DataFrame, typed: DataFrame) -> DataFrame:
    """``state`` with the newest delivery after its bookmark merged in per player."""
    mark = current_mark(state)
    delivered = players.to_state_rows(typed)
    return incremental.upsert_newest(state, delivered, ["player_id"], players.NEWEST_FIRST, mark)


def upsert_incremental_players(spark: SparkSession, root: str) -> DataFrame:
    """Merge newly loaded deliveries into the upserted player table and publish
    the result as a new version (the previous one stays current until the new
    one commits, so a failed run leaves it readable); returns the published
    table."""
    merged = upserted_players(player_state(spark, root), bronze(spark, root))
    return materialize_table(merged, target(spark, "silver", "player_data_incremental"))


def full_refresh_incremental_players(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the upserted table from the whole raw table (first run or forced
    refresh), overwriting the target."""
    rebuilt = players.to_state_rows(players.latest_deliveries(bronze(spark, root)))
    return materialize_table(rebuilt, target(spark, "silver", "player_data_incremental"))


def late_rows_missed_by_mark(spark: SparkSession, root: str) -> DataFrame:
    """Players whose newest delivery a full rebuild reflects but the incremental
    run skips because it was loaded at or before the bookmark.

    Raw rows are first reduced to one count per (id, load time) with a
    map-side partial aggregate, so a hot id is combined before the join."""
    state = player_state(spark, root)
    mark = current_mark(state)
    loads = (raw(spark, root).where(F.col("id").isNotNull())
             .groupBy(F.col("id").alias("player_id"), "_loaded_at")
             .agg(F.count(F.lit(1)).alias("n")))
    stored = (state.where(F.col("player_id").isNotNull()).groupBy("player_id")
              .agg(F.max("_loaded_at").alias("state_loaded_at")))
    per_player = (loads.join(stored, "player_id", "left").groupBy("player_id")
                  .agg(F.max("_loaded_at").alias("newest_skipped_at"),
                       F.max("state_loaded_at").alias("state_loaded_at"),
                       F.sum(F.when(F.col("state_loaded_at").isNull()
                                    | (F.col("_loaded_at") > F.col("state_loaded_at")),
                                    F.col("n")).otherwise(F.lit(0))).cast("bigint")
                       .alias("skipped_rows")))
    return per_player.where(
        (F.col("newest_skipped_at") <= as_of_literal(mark))
        & (F.col("state_loaded_at").isNull()
           | (F.col("state_loaded_at") < F.col("newest_skipped_at"))))


def upsert_change_report(spark: SparkSession, root: str) -> DataFrame:
    """What the next incremental run will do to each player it touches:
    ``insert`` (no stored row; NULL keys never match) or ``update``, and which
    delivered columns change (NULL equals NULL), before anything is written."""
    state = player_state(spark, root)
    mark = current_mark(state)
    delivered = players.to_state_rows(bronze(spark, root))
    changes = latest_per_key(incremental.rows_since(delivered, "_loaded_at", mark),
                             ["player_id"], players.NEWEST_FIRST)
    stored = latest_per_key(state, ["player_id"], players.NEWEST_FIRST)
    return incremental.change_report(stored, changes, "player_id", COMPARED_COLUMNS)


def upsert_player_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Merge each day's deliveries into the upserted player table, kept in buckets of players, and
    report what each day did to every bucket it touched."""
    state = player_state(spark, root)
    table = BucketTable(spark, f"{fresh_dir(spark, 'player-buckets')}/player_data_incremental", "player_id")
    table.seed(state)
    delivered = incremental.rows_since(players.to_state_rows(bronze(spark, root)), "_loaded_at", current_mark(state))
    return table.upsert_batches(delivered.withColumn("load_date", F.to_date("_loaded_at")), "load_date", players.NEWEST_FIRST)


# --- DuckDB statements of the same results --------------------------------

_MARK = ("(SELECT coalesce(max(_loaded_at), TIMESTAMP '1900-01-01 00:00:00') "
         "FROM player_state)")

HIGH_WATER_MARK_SQL = f"SELECT {_MARK} AS high_water_mark"

ROWS_SINCE_MARK_SQL = f"SELECT * FROM player_data WHERE _loaded_at > {_MARK}"

_STATE_COLS = ", ".join("id AS player_id" if c == "id" else c
                        for c in ["db", "id"] + [c for c in players.RAW_COLUMNS
                                                 if c not in ("db", "id")])
_NEWEST = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "
    f"{NEWEST_FIRST_SQL}) AS rn FROM bronze "
    "{where}) WHERE rn = 1")

FULL_REFRESH_INCREMENTAL_PLAYERS_SQL = (
    f"WITH bronze AS ({BRONZE_SQL}) SELECT {_STATE_COLS} FROM ("
    + _NEWEST.format(where="") + ")")

UPSERT_INCREMENTAL_PLAYERS_SQL = (
    f"WITH bronze AS ({BRONZE_SQL}), changes AS (SELECT {_STATE_COLS} FROM ("
    + _NEWEST.format(where=f"WHERE _loaded_at > {_MARK}") + ")) "
    "SELECT * FROM player_state s WHERE s.player_id IS NULL OR s.player_id NOT IN "
    "(SELECT player_id FROM changes WHERE player_id IS NOT NULL) "
    "UNION ALL SELECT * FROM changes")

LATE_ROWS_MISSED_BY_MARK_SQL = (
    "WITH raw_ids AS (SELECT id AS player_id, max(_loaded_at) AS n FROM player_data "
    "WHERE id IS NOT NULL GROUP BY id), "
    "st AS (SELECT player_id, max(_loaded_at) AS s FROM player_state "
    "WHERE player_id IS NOT NULL GROUP BY player_id) "
    "SELECT r.player_id, r.n AS newest_skipped_at, st.s AS state_loaded_at, "
    "(SELECT count(*) FROM player_data p WHERE p.id = r.player_id AND "
    "(st.s IS NULL OR p._loaded_at > st.s))::BIGINT AS skipped_rows "
    f"FROM raw_ids r LEFT JOIN st USING (player_id) WHERE r.n <= {_MARK} "
    "AND (st.s IS NULL OR st.s < r.n)")

_CHANGED = ", ".join(f"CASE WHEN c.{col} IS DISTINCT FROM s.{col} THEN '{col}' END"
                     for col in COMPARED_COLUMNS)

UPSERT_CHANGE_REPORT_SQL = (
    f"WITH bronze AS ({BRONZE_SQL}), changes AS (SELECT {_STATE_COLS} FROM ("
    + _NEWEST.format(where=f"WHERE _loaded_at > {_MARK}") + ")), "
    "st AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY "
    f"{NEWEST_FIRST_SQL}) AS rn FROM player_state WHERE player_id IS NOT NULL) WHERE rn = 1) "
    "SELECT c.player_id, CASE WHEN s.player_id IS NULL THEN 'insert' ELSE 'update' END AS action, "
    f"CASE WHEN s.player_id IS NULL THEN []::VARCHAR[] ELSE list_filter([{_CHANGED}], lambda x: x IS NOT NULL) "
    "END AS changed_columns FROM changes c LEFT JOIN st s ON c.player_id = s.player_id")
