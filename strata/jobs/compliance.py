"""Compliance reports over staging: who lands where, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import as_of_literal, calendar_day_diff, exact_age
from strata.functions.flags import ADULT_AGE, normalize_email
from strata.jobs.common import RUN_TIME, bronze, raw, staging
from strata.jobs.layers import BRONZE_SQL, STAGING_CTE
from strata.operators.components import linked_groups
from strata.operators.dedup import latest_per_key
from strata.operators.runs import unbroken_runs
from strata.plans import players

# Ids that a client sends for unrelated people.
SENTINEL_IDS = ["0"]
# White space at both ends of a text, no-break spaces included.
OUTER_SPACE = r"(?U)^\s+|\s+$"


def _true():
    return F.lit(True)


def _false():
    return F.lit(False)


def unclassified_players(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    """Players in neither the dimension nor the exceptions: adults with a bad
    e-mail, or players whose age is unknown, who do have an identity document."""
    s = staging(spark, root, as_of)
    neither = ((F.col("is_id_missing") == _false())
               & ~F.coalesce(F.col("is_underage") == _true(), _false())
               & (F.col("is_email_invalid") | F.col("is_underage").isNull()))
    return s.where(neither).select("player_id", "is_email_invalid", "is_underage",
                                   "is_id_missing")


def players_in_both_outputs(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    """Adults with a usable e-mail but no identity document: in both gold tables."""
    s = staging(spark, root, as_of)
    both = ((F.col("is_email_invalid") == _false()) & (F.col("is_underage") == _false())
            & F.col("is_id_missing"))
    return s.where(both).select("player_id", "city", "national_id", "national_id_type_code")


def calendar_vs_exact_age(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    """Players adult by calendar-year difference but not yet 18 on the day they
    registered."""
    s = staging(spark, root, as_of).withColumn("exact_age", exact_age("birth_date", "created_date"))
    return (s.where(F.col("birth_date").isNotNull() & F.col("created_date").isNotNull()
                    & (F.col("age_at_registration") >= ADULT_AGE)
                    & (F.col("exact_age") < ADULT_AGE))
            .select("player_id", "birth_date", "created_date", "age_at_registration", "exact_age"))


def future_dated_registrations(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    """Players registered after the run time, with how many days ahead."""
    s = staging(spark, root, as_of)
    return s.where(F.col("is_future_dated")).select(
        "player_id", "created_date", "_loaded_at",
        calendar_day_diff(as_of_literal(as_of), "created_date").alias("days_ahead"))


def compliance_exceptions_exact_age(spark: SparkSession, root: str,
                                    as_of: str = RUN_TIME) -> DataFrame:
    """Exceptions with age in completed years at registration, which also
    catches seventeen-year-olds counted adult by calendar year."""
    s = staging(spark, root, as_of).withColumn("exact_age", exact_age("birth_date", "created_date"))
    underage = (F.when(F.col("birth_date").isNull(), F.lit(None).cast("boolean"))
                .when(F.col("exact_age") < ADULT_AGE, _true()).otherwise(_false()))
    s = s.withColumn("is_underage_exact", underage)
    return (s.where(F.coalesce(F.col("is_underage_exact"), _false()) | F.col("is_id_missing"))
            .select("player_id", "birth_date", "created_date", "exact_age", "is_underage_exact",
                    "is_id_missing"))


def compliance_case_history(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    """Since when and until when each player was a compliance exception, per reason.

    A load is judged by the player's rows from its greatest file name, and a reason applies when one of them
    shows it. A case lasts over consecutive loads; it is still open without a later load that clears it.
    """
    flags = players.staging_expressions(as_of)
    shown = {"underage": F.coalesce(flags["is_underage"], _false()), "id_missing": flags["is_id_missing"]}
    files = (bronze(spark, root).where(F.col("id").isNotNull())
             .groupBy(F.col("id").alias("player_id"), "_loaded_at", "_file_name")
             .agg(*(F.bool_or(c).alias(reason) for reason, c in shown.items())))
    loads = latest_per_key(files, ["player_id", "_loaded_at"], ["_file_name"])
    return unbroken_runs(loads, "player_id", "_loaded_at", list(shown)).withColumnsRenamed(
        {"condition": "reason", "observations": "loads"})


def linked_players(spark: SparkSession, root: str) -> DataFrame:
    """Player ids that seem to belong to one person: any of their deliveries share an identity
    document or an e-mail, directly or through other ids. Sentinel ids link nobody."""
    document = F.regexp_replace("national_id", OUTER_SPACE, "")
    email = normalize_email("email")
    values = F.array(F.when(document != "", F.concat(F.lit("document "), document)),
                     F.when(email.contains("@"), F.concat(F.lit("email "), email)))
    known = raw(spark, root).where(F.col("id").isNotNull() & ~F.col("id").isin(SENTINEL_IDS))
    groups = linked_groups(known.select("id", F.explode(values).alias("value")))
    return groups.withColumnRenamed("id", "player_id")


# --- DuckDB statements of the same results --------------------------------

UNCLASSIFIED_PLAYERS_SQL = STAGING_CTE + (
    "SELECT player_id, is_email_invalid, is_underage, is_id_missing FROM staging "
    "WHERE is_id_missing = false AND is_underage IS DISTINCT FROM true "
    "AND (is_email_invalid OR is_underage IS NULL)")

PLAYERS_IN_BOTH_OUTPUTS_SQL = STAGING_CTE + (
    "SELECT player_id, city, national_id, national_id_type_code FROM staging "
    "WHERE is_email_invalid = false AND is_underage = false AND is_id_missing")

_EXACT_AGE = (
    "(year(created_date) - year(birth_date) - CASE WHEN month(created_date) * 100 + "
    "day(created_date) < CASE WHEN month(birth_date) = 2 AND day(birth_date) = 29 AND NOT "
    "((year(created_date) % 4 = 0 AND year(created_date) % 100 <> 0) OR year(created_date) % 400 = 0) "
    "THEN 301 ELSE month(birth_date) * 100 + day(birth_date) END THEN 1 ELSE 0 END)::INTEGER")

CALENDAR_VS_EXACT_AGE_SQL = STAGING_CTE + (
    f"SELECT player_id, birth_date, created_date, age_at_registration, {_EXACT_AGE} AS exact_age "
    "FROM staging WHERE birth_date IS NOT NULL AND created_date IS NOT NULL "
    f"AND age_at_registration >= 18 AND {_EXACT_AGE} < 18")

FUTURE_DATED_REGISTRATIONS_SQL = STAGING_CTE + (
    "SELECT player_id, created_date, _loaded_at, "
    "date_diff('day', DATE '2027-01-01', CAST(created_date AS DATE))::INTEGER AS days_ahead "
    "FROM staging WHERE is_future_dated")

COMPLIANCE_EXCEPTIONS_EXACT_AGE_SQL = STAGING_CTE + (
    f", exact AS (SELECT *, {_EXACT_AGE} AS exact_age, CASE WHEN birth_date IS NULL THEN NULL "
    f"WHEN {_EXACT_AGE} < 18 THEN true ELSE false END AS is_underage_exact FROM staging) "
    "SELECT player_id, birth_date, created_date, exact_age, is_underage_exact, is_id_missing "
    "FROM exact WHERE is_underage_exact OR is_id_missing")

_CASE_LOADS = (
    f"WITH bronze AS ({BRONZE_SQL}), loads AS (SELECT id AS player_id, _loaded_at, "
    "bool_or(birth_date IS NOT NULL AND year(created_date) - year(birth_date) < 18) IS TRUE AS underage, "
    "bool_or(national_id IS NULL OR trim(national_id, ' ') = '') AS id_missing "
    "FROM (SELECT * FROM bronze WHERE id IS NOT NULL QUALIFY rank() OVER (PARTITION BY id, _loaded_at "
    "ORDER BY _file_name DESC) = 1) GROUP BY id, _loaded_at), "
    "judged AS (SELECT player_id, _loaded_at, reason, applies, lead(_loaded_at) OVER w AS next_load, "
    "row_number() OVER w AS n FROM (UNPIVOT loads ON underage, id_missing INTO NAME reason VALUE applies) "
    "WINDOW w AS (PARTITION BY player_id, reason ORDER BY _loaded_at)) ")

COMPLIANCE_CASE_HISTORY_SQL = _CASE_LOADS + (
    "SELECT player_id, reason, min(_loaded_at) AS opened_at, arg_max_null(next_load, _loaded_at) AS closed_at, "
    "count(*) AS loads FROM (SELECT *, n - row_number() OVER (PARTITION BY player_id, reason ORDER BY _loaded_at) "
    "AS run FROM judged WHERE applies) GROUP BY player_id, reason, run")

_SPACE = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"

LINKED_PLAYERS_SQL = (
    "WITH RECURSIVE known AS (SELECT * FROM player_data WHERE id IS NOT NULL AND id <> '0'), "
    "shared AS (SELECT id, 'd' || regexp_replace(national_id, "
    f"'^{_SPACE}+|{_SPACE}+$', '', 'g') AS value FROM known WHERE value <> 'd' "
    "UNION SELECT id, 'e' || trim(lower(email), ' ') FROM known WHERE contains(email, '@')), "
    "links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM shared a JOIN shared b USING (value)), "
    "reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a) "
    "SELECT a AS player_id, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a HAVING count(*) > 1")
