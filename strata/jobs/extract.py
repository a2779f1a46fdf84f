"""Extract jobs: the daily window, the bookmark variant, the backfill, the
scope report and the landing-format round trip.

Each job reads the account table through a DataFrame whose filters Catalyst
pushes into the scan, lands its batch under the session's checkpoint folder,
and returns the batch as read back from the landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import as_of_literal
from strata.jobs.common import EMPTY_MARK, RUN_TIME, raw
from strata.jobs.layers import BRONZE_SQL
from strata.plans import players
from strata.session import fresh_dir, stored
from strata.sources import csv_format, extract
from strata.sources.tables import read_table

# The tenant and currencies in scope of the extract (exact text).
COMPANY = "OLI"
CURRENCIES = ["PEN", "USD"]
# Length of the daily extract window, in hours.
WINDOW_HOURS = 24
# The backfilled month: daily windows [D, D + 24 h) for D in [start, end).
BACKFILL = ("2026-12-01 00:00:00", "2027-01-01 00:00:00")

LANDING_TYPES = {"created_date": "timestamp_ntz"}


def accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "users")


def landing_rows(source: DataFrame) -> DataFrame:
    """Source accounts as landing columns (renamed, company dropped)."""
    return extract.project_rename(source, players.LANDING_COLUMNS)


def read_back(spark: SparkSession, path: str | None, like: DataFrame) -> DataFrame:
    """A landed batch read back as text, with the typed landing columns cast back."""
    if path is None:
        return like.limit(0)
    text = csv_format.read_csv(spark, path, players.LANDING_COLUMNS)
    return text.select(*[F.col(c).try_cast(LANDING_TYPES[c]).alias(c) if c in LANDING_TYPES
                         else F.col(c) for c in players.LANDING_COLUMNS])


def daily_extract(source: DataFrame, run_time: str = RUN_TIME) -> DataFrame:
    """In-scope accounts registered in ``[run_time - 24 h, run_time)``."""
    return landing_rows(source.where(extract.scope_filter(COMPANY, CURRENCIES)
                                     & extract.time_window("created_date", run_time,
                                                           WINDOW_HOURS)))


def land_extract(spark: SparkSession, rows: DataFrame, landing_root: str,
                 run_time: str = RUN_TIME) -> tuple[str | None, int]:
    return extract.export_if_nonempty(rows, landing_root, run_time)


def extract_player_window(spark: SparkSession, root: str, run_time: str = RUN_TIME) -> DataFrame:
    """Land the day's in-scope registrations as one CSV batch (none when empty)."""
    rows = daily_extract(accounts(spark, root), run_time)
    path, _ = land_extract(spark, rows, fresh_dir(spark, "landing"), run_time)
    return read_back(spark, path, rows)


def extract_since_bookmark(spark: SparkSession, root: str, run_time: str = RUN_TIME) -> DataFrame:
    """Land in-scope accounts registered after the newest registration already
    in the upserted table (and before the run time); record the new bookmark
    only after the batch is written."""
    state = read_table(spark, root, "player_state")
    mark = state.agg(F.coalesce(F.max("created_date"),
                                F.lit(EMPTY_MARK).cast("timestamp_ntz"))).first()[0]
    upper = F.lit(run_time).cast("timestamp_ntz")
    source = accounts(spark, root)
    rows = landing_rows(source.where(extract.scope_filter(COMPANY, CURRENCIES)
                                     & (F.col("created_date") > as_of_literal(mark))
                                     & (F.col("created_date") < upper)))
    landing = fresh_dir(spark, "landing")
    path, count = land_extract(spark, rows, landing, run_time)
    if path is not None:
        newest = read_back(spark, path, rows).agg(F.max("created_date")).first()[0]
        extract.record_bookmark(spark, f"{landing}/_bookmarks/{extract.BATCH_PREFIX}", newest)
    return read_back(spark, path, rows)


def backfill_extract_windows(spark: SparkSession, root: str,
                             month: tuple[str, str] = BACKFILL) -> DataFrame:
    """Catch up missed days: the daily extract for every day of the month, one
    batch per non-empty day named from that day's run time, in one scan."""
    start, end = (F.lit(m).cast("timestamp_ntz") for m in month)
    source = accounts(spark, root).where(extract.scope_filter(COMPANY, CURRENCIES)
                                         & (F.col("created_date") >= start)
                                         & (F.col("created_date") < end))
    rows = landing_rows(source).withColumn(
        "window_start", F.to_date("created_date").cast("timestamp_ntz"))
    run_times = rows.withColumn("run_time", F.col("window_start") + F.expr("INTERVAL 1 DAY"))
    extract.export_batches_by(run_times.drop("window_start"), fresh_dir(spark, "landing"),
                              "run_time")
    return rows


def _typed_record(rows: DataFrame) -> DataFrame:
    """Landing rows with a ``record``, the digest of all their values, typed as in bronze."""
    typed = {f"_typed_{c}": parse(F.col(c).cast("string")) for c, parse in players.TYPE_PARSERS.items()}
    record = extract.record_digest([F.col(f"_typed_{c}" if c in players.TYPE_PARSERS else c) for c in players.LANDING_COLUMNS])
    return rows.withColumns(typed).withColumn("record", record).drop(*typed)


def changed_accounts(source: DataFrame, delivered: DataFrame) -> DataFrame:
    """In-scope accounts, whenever registered, that were never delivered or changed since."""
    current = landing_rows(source.where(extract.scope_filter(COMPANY, CURRENCIES)))
    return extract.changed_records(_typed_record(current), _typed_record(delivered), ["id", "db"],
                                   players.LOAD_COLUMNS[::-1]).drop("record")


def extract_changed_accounts(spark: SparkSession, root: str, run_time: str = RUN_TIME) -> DataFrame:
    """Land the accounts that the raw table lacks or holds in an older state as one CSV batch (none
    when empty). The daily extract sees an account only on the day of its registration."""
    rows = stored(changed_accounts(accounts(spark, root), raw(spark, root)), "changed-accounts")
    land_extract(spark, rows.drop("change"), fresh_dir(spark, "landing"), run_time)
    return rows


def extract_scope_rejects(spark: SparkSession, root: str, run_time: str = RUN_TIME) -> DataFrame:
    """Accounts registered in the window that the scope filter drops, and
    whether only dirty currency text lost them."""
    in_window = accounts(spark, root).where(
        extract.time_window("created_date", run_time, WINDOW_HOURS))
    company_ok = F.coalesce(F.col("company") == COMPANY, F.lit(False))
    currency_ok = F.coalesce(F.col("currency").isin(CURRENCIES), F.lit(False))
    reason = F.when(~company_ok, F.lit("company")).when(~currency_ok, F.lit("currency"))
    cleaned = F.upper(F.trim(F.col("currency")))
    near = (reason == "currency") & F.coalesce(cleaned.isin(CURRENCIES), F.lit(False))
    return (in_window.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(F.col("user").alias("id"), "db", "company", "currency", "reason",
                    near.alias("near_miss")))


def export_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw deliveries' landing columns as a CSV batch and read them
    back with the same format settings."""
    rows = raw(spark, root).select(*players.LANDING_COLUMNS)
    path = f"{fresh_dir(spark, 'roundtrip')}/batch"
    csv_format.write_csv(rows, path)
    return csv_format.read_csv(spark, path, players.LANDING_COLUMNS)


# --- DuckDB statements of the same results --------------------------------

_LANDING_SELECT = ", ".join(
    {"id": '"user" AS id', "birth_date": "birthday AS birth_date", "phone": "mobile AS phone",
     "source_tag": "affiliate_tag AS source_tag"}.get(c, c) for c in players.LANDING_COLUMNS)
_SCOPE = "company = 'OLI' AND currency IN ('PEN', 'USD')"

EXTRACT_PLAYER_WINDOW_SQL = (
    f"SELECT {_LANDING_SELECT} FROM users WHERE {_SCOPE} "
    "AND created_date >= TIMESTAMP '2026-12-31 00:00:00' "
    "AND created_date < TIMESTAMP '2027-01-01 00:00:00'")

EXTRACT_SINCE_BOOKMARK_SQL = (
    f"SELECT {_LANDING_SELECT} FROM users WHERE {_SCOPE} "
    "AND created_date > (SELECT coalesce(max(created_date), TIMESTAMP '1900-01-01 00:00:00') "
    "FROM player_state) AND created_date < TIMESTAMP '2027-01-01 00:00:00'")

BACKFILL_EXTRACT_WINDOWS_SQL = (
    f"SELECT {_LANDING_SELECT}, date_trunc('day', created_date)::TIMESTAMP AS window_start "
    f"FROM users WHERE {_SCOPE} AND created_date >= TIMESTAMP '2026-12-01 00:00:00' "
    "AND created_date < TIMESTAMP '2027-01-01 00:00:00'")

EXTRACT_SCOPE_REJECTS_SQL = (
    'SELECT "user" AS id, db, company, currency, reason, '
    "(reason = 'currency' AND upper(trim(currency, ' ')) IN ('PEN', 'USD')) "
    "IS TRUE AS near_miss FROM (SELECT *, CASE WHEN company IS DISTINCT FROM 'OLI' THEN 'company' "
    "WHEN currency IS NULL OR currency NOT IN ('PEN', 'USD') THEN 'currency' END AS reason "
    "FROM users WHERE created_date >= TIMESTAMP '2026-12-31 00:00:00' "
    "AND created_date < TIMESTAMP '2027-01-01 00:00:00') WHERE reason IS NOT NULL")

EXPORT_CSV_ROUNDTRIP_SQL = f"SELECT {', '.join(players.LANDING_COLUMNS)} FROM player_data"

_SAME = " AND ".join(f"d.{c} IS NOT DISTINCT FROM t.{c}" for c in players.LANDING_COLUMNS)
_TYPED_ACCOUNTS = BRONZE_SQL.replace(", _file_name, _loaded_at", "").replace(
    "FROM player_data", "FROM (SELECT * REPLACE (created_date::VARCHAR AS created_date) FROM accounts)")

EXTRACT_CHANGED_ACCOUNTS_SQL = (
    f"WITH accounts AS (SELECT {_LANDING_SELECT} FROM users WHERE {_SCOPE}), typed AS ({_TYPED_ACCOUNTS}), "
    f"delivered AS (SELECT * FROM ({BRONZE_SQL}) QUALIFY rank() OVER "
    "(PARTITION BY id, db ORDER BY _loaded_at DESC, _file_name DESC) = 1), "
    "changes AS (SELECT t.id, t.db, CASE WHEN NOT EXISTS (SELECT 1 FROM delivered d WHERE d.id = t.id AND d.db = t.db) "
    f"THEN 'new' WHEN NOT EXISTS (SELECT 1 FROM delivered d WHERE {_SAME}) THEN 'changed' END AS change FROM typed t) "
    "SELECT a.*, change FROM accounts a JOIN changes c ON a.id = c.id AND a.db = c.db WHERE change IS NOT NULL")
