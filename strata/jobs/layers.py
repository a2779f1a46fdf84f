"""Jobs that build the player layers: bronze, staging and the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.common import RUN_TIME, bronze, player_layers, raw, staging, target
from strata.plans import players
from strata.plans.mart_changes import CurrentMart
from strata.plans.raw_compaction import distinct_records
from strata.session import fresh_dir
from strata.sources.layers import materialize_table


def build_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Bronze, replaced in full: raw deliveries with birth date, registration
    time and verified flag typed; unreadable text becomes NULL."""
    return materialize_table(bronze(spark, root), target(spark, "bronze", "bronze_player_data"))


def stage_players(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    """The staging view that the gold, incremental and snapshot jobs read: one row per
    player with codes and flags, evaluated on every read."""
    return staging(spark, root, as_of)


def build_player_dimension(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    """The player dimension, replaced in full."""
    dim = player_layers(staging(spark, root, as_of), as_of).dimension
    return materialize_table(dim, target(spark, "gold", "dim_players"))


def build_compliance_exceptions(spark: SparkSession, root: str,
                                as_of: str = RUN_TIME) -> DataFrame:
    """The compliance exceptions, replaced in full."""
    exc = player_layers(staging(spark, root, as_of), as_of).exceptions
    return materialize_table(exc, target(spark, "gold", "player_compliance_exceptions"))


def build_city_mart(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    """The city mart, replaced in full; returned in mart order."""
    mart = players.city_mart(players.mart_members(bronze(spark, root), as_of))
    return players.in_mart_order(materialize_table(mart, target(spark, "gold", "mart_players_por_ciudad")))


def city_mart(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    """The city mart as a plan, without writing it."""
    return players.in_mart_order(players.city_mart(players.mart_members(bronze(spark, root), as_of)))


def latest_row_per_player(spark: SparkSession, root: str) -> DataFrame:
    """Each id's newest raw delivery, untyped (exact id text; NULL ids form one group)."""
    return players.latest_deliveries(raw(spark, root))


def compact_raw_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The raw table without the repeated records of overlapping extracts and reloaded files. Every
    layer built from it stays the same."""
    return materialize_table(distinct_records(raw(spark, root)), target(spark, "raw", "player_data"))


def incremental_mart_deltas(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    """Bring a new city mart up to date from the changes of every day, and return those changes."""
    mart = CurrentMart(spark, fresh_dir(spark, "city-mart"), as_of)
    return mart.apply(raw(spark, root)).drop("known_tenure_change")


# --- DuckDB statements of the same results --------------------------------

_TS_RE = (r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2})(\.\d{1,9})?)?"
          r"(?:Z|[+-]\d{2}:\d{2})?$")


def _duck_ts(col: str) -> str:
    t = f"trim({col}, ' ')"
    return (f"CASE WHEN regexp_matches({t}, '{_TS_RE}') THEN try_cast("
            f"regexp_extract({t}, '{_TS_RE}', 1) || ' ' || "
            f"coalesce(nullif(regexp_extract({t}, '{_TS_RE}', 2), ''), '00:00:00') || "
            f"substr(regexp_extract({t}, '{_TS_RE}', 3), 1, 7) AS TIMESTAMP) END")


# Order of a player's deliveries, newest first, over all columns.
NEWEST_FIRST_SQL = ", ".join(
    f"{c} DESC NULLS LAST" for c in players.NEWEST_FIRST
    + [c for c in players.RAW_COLUMNS if c != "id" and c not in players.NEWEST_FIRST])


# Bronze: the raw table with three columns typed.
BRONZE_SQL = (
    "SELECT db, id, alias, type, regulatory_status, first_name, last_name, middle_name, "
    "CASE WHEN regexp_matches(trim(birth_date, ' '), '^\\d{4}-\\d{2}-\\d{2}$') "
    "THEN try_cast(trim(birth_date, ' ') AS DATE) END AS birth_date, "
    "gender, email, phone, address, city, state, province, "
    f"{_duck_ts('created_date')} AS created_date, source_tag, currency, "
    "CASE WHEN lower(trim(verified, ' ')) IN ('true','t','yes','y','1') THEN true "
    "WHEN lower(trim(verified, ' ')) IN ('false','f','no','n','0') THEN false END AS verified, "
    "national_id, nationality, external_id, national_id_type, _file_name, _loaded_at "
    "FROM player_data"
)

# Newest delivery per id, ties broken by the other columns (greatest wins).
LATEST_BRONZE_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "
    f"{NEWEST_FIRST_SQL}) AS rn "
    "FROM bronze) WHERE rn = 1"
)

# Staging over the deduplicated bronze rows, run time 2027-01-01.
STAGING_SELECT_SQL = (
    "SELECT id AS player_id, db, alias, type, regulatory_status, "
    "CASE national_id_type WHEN 'PASAPORTE' THEN 1 WHEN 'EXTRANJERIA' THEN 2 WHEN 'DNI' THEN 3 "
    "ELSE 1 END::INTEGER AS national_id_type_code, "
    "CASE currency WHEN 'USD' THEN 4 WHEN 'PEN' THEN 14 ELSE 14 END::INTEGER AS currency_code, "
    "CASE WHEN regulatory_status = 'ABIERTO' AND verified = true THEN 2 "
    "WHEN regulatory_status = 'ABIERTO' AND verified = false THEN 5 "
    "WHEN regulatory_status = 'SUSPENDIDO' THEN 7 WHEN regulatory_status = 'BLOQUEADO' THEN 4 "
    "WHEN regulatory_status = 'NO_ACTIVADO' THEN 1 WHEN regulatory_status = 'CERRADO' THEN 3 "
    "ELSE 1 END::INTEGER AS status_code, "
    "CASE gender WHEN 'MALE' THEN 1 WHEN 'FEMALE' THEN 2 WHEN 'UNDEFINED' THEN 3 "
    "ELSE 3 END::INTEGER AS gender_code, "
    "first_name, last_name, middle_name, birth_date, trim(lower(email), ' ') AS email, phone, "
    "address, city, state, province, created_date, source_tag, verified, national_id, "
    "nationality, external_id, _file_name, _loaded_at, "
    "(year(created_date) - year(birth_date))::INTEGER AS age_at_registration, "
    "(email IS NULL OR NOT contains(trim(lower(email), ' '), '@')) AS is_email_invalid, "
    "coalesce(created_date > TIMESTAMP '2027-01-01 00:00:00', false) AS is_future_dated, "
    "CASE WHEN birth_date IS NULL THEN NULL "
    "WHEN year(created_date) - year(birth_date) < 18 THEN true ELSE false END AS is_underage, "
    "(national_id IS NULL OR trim(national_id, ' ') = '') AS is_id_missing "
    "FROM latest"
)

# Common prefix: bronze, latest and staging as named subqueries.
STAGING_CTE = (f"WITH bronze AS ({BRONZE_SQL}), latest AS ({LATEST_BRONZE_SQL}), "
               f"staging AS ({STAGING_SELECT_SQL}) ")

DIMENSION_SQL = (
    "SELECT player_id, db, alias, first_name, last_name, email, city, state, province, "
    "currency_code, national_id_type_code, status_code, gender_code, regulatory_status, "
    "verified, created_date, "
    "date_diff('day', CAST(created_date AS DATE), DATE '2027-01-01')::INTEGER AS tenure_days "
    "FROM staging WHERE is_email_invalid = false AND is_underage = false"
)

EXCEPTIONS_SQL = (
    "SELECT player_id, alias, first_name, last_name, birth_date, age_at_registration, "
    "national_id, national_id_type_code, regulatory_status, created_date, is_underage, "
    "is_id_missing FROM staging WHERE is_underage OR is_id_missing"
)

CITY_MART_SELECT_SQL = (
    "SELECT city, currency_code, count(*)::BIGINT AS players, "
    "count(*) FILTER (WHERE verified)::BIGINT AS verified_players, "
    "avg(tenure_days)::DOUBLE AS avg_tenure_days FROM dimension GROUP BY ALL"
)

BUILD_BRONZE_SQL = BRONZE_SQL
STAGE_PLAYERS_SQL = STAGING_CTE + "SELECT * FROM staging"
BUILD_PLAYER_DIMENSION_SQL = STAGING_CTE + DIMENSION_SQL
BUILD_COMPLIANCE_EXCEPTIONS_SQL = STAGING_CTE + EXCEPTIONS_SQL
BUILD_CITY_MART_SQL = (STAGING_CTE + f", dimension AS ({DIMENSION_SQL}) " + CITY_MART_SELECT_SQL)
LATEST_ROW_PER_PLAYER_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "
    f"{NEWEST_FIRST_SQL}) AS rn "
    "FROM player_data) WHERE rn = 1"
)

COMPACT_RAW_DELIVERIES_SQL = (
    f"SELECT {', '.join(players.LANDING_COLUMNS)}, max((_loaded_at, _file_name))[2] AS _file_name, "
    "max(_loaded_at) AS _loaded_at FROM player_data GROUP BY ALL")

_TEXT_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ["_loaded_at", "_file_name", *players.LANDING_COLUMNS])

INCREMENTAL_MART_DELTAS_SQL = (
    "WITH days AS (SELECT *, _loaded_at::DATE AS load_date FROM player_data QUALIFY row_number() OVER "
    f"(PARTITION BY id, _loaded_at::DATE ORDER BY {_TEXT_ORDER}) = 1), "
    f"latest AS ({BRONZE_SQL.replace('FROM player_data', 'FROM days')}), staging AS ({STAGING_SELECT_SQL}), "
    f"standing AS (SELECT player_id, s._loaded_at::DATE AS load_date, d.* FROM staging s LEFT JOIN LATERAL (SELECT true AS member, "
    "city AS c, s.currency_code AS k, coalesce(s.verified, false)::INT AS v, "
    "coalesce(date_diff('day', s.created_date::DATE, DATE '2027-01-01'), 0) AS t "
    "WHERE s.is_email_invalid = false AND s.is_underage = false) d ON true), "
    "steps AS (SELECT *, lag(member) OVER w AS m0, lag(c) OVER w AS c0, lag(k) OVER w AS k0, lag(v) OVER w AS v0, "
    "lag(t) OVER w AS t0 FROM standing WINDOW w AS (PARTITION BY player_id ORDER BY load_date)), "
    "sides AS (SELECT load_date, c AS city, k AS currency_code, "
    "(m0 IS NULL OR c IS DISTINCT FROM c0 OR k <> k0)::INT AS i, 0 AS o, v, t FROM steps WHERE member "
    "UNION ALL SELECT load_date, c0, k0, 0, (member IS NULL OR c IS DISTINCT FROM c0 OR k <> k0)::INT, -v0, -t0 "
    "FROM steps WHERE m0) "
    "SELECT load_date, city, currency_code, sum(i)::BIGINT AS players_in, sum(o)::BIGINT AS players_out, "
    "sum(v)::BIGINT AS verified_change, sum(t)::BIGINT AS tenure_days_change FROM sides GROUP BY ALL "
    "HAVING players_in <> 0 OR players_out <> 0 OR verified_change <> 0 OR tenure_days_change <> 0")
