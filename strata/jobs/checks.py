"""Data-check jobs over the player layers; each returns its violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import is_blank
from strata.jobs.common import RUN_TIME, bronze, player_layers, raw, staging
from strata.jobs.layers import BRONZE_SQL, DIMENSION_SQL, EXCEPTIONS_SQL, STAGING_CTE
from strata.operators import checks
from strata.operators.typing import unreadable
from strata.plans import players
from strata.plans.player_checks import load_rules, run_player_checks as _run_player_checks
from strata.session import fresh_dir, stored
from strata.sources.tables import read_table

# Staged e-mails must look like local-part@domain.label; '$' is the very end.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"
# Plausible age at registration, in calendar years.
AGE_RANGE = (0, 120)
# Accepted raw currency text.
ACCEPTED_CURRENCIES = ["PEN", "USD"]
# Accepted staging codes per column.
ACCEPTED_CODES = {"national_id_type_code": [1, 2, 3], "currency_code": [4, 14],
                  "gender_code": [1, 2, 3]}


def run_player_checks(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    """The declared checks of ``check_rules`` over staging and the gold tables."""
    layers = player_layers(stored(staging(spark, root, as_of), "staging"), as_of)
    rules = load_rules(read_table(spark, root, "check_rules"))
    return _run_player_checks(rules, layers.staging, layers.dimension, layers.exceptions,
                              layers.mart)


def check_unique_player_id(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    return checks.check_unique(staging(spark, root, as_of), "player_id")


def check_repeated_raw_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids delivered more than once, with how often: what deduplication removes."""
    return checks.check_unique(bronze(spark, root), "id")


def check_not_null_player_id(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    return checks.check_not_null(staging(spark, root, as_of), "player_id").select(
        "player_id", "_file_name", "_loaded_at")


def check_null_birth_dates(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose birth date is missing or unreadable, with the text sent.
    Typed and raw values come from one scan of the raw table."""
    text = F.col("birth_date")
    return (raw(spark, root)
            .where(players.TYPE_PARSERS["birth_date"](text).isNull())
            .select("id", "_file_name", "_loaded_at", text.alias("birth_date_text")))


def check_accepted_currency(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_accepted_values(bronze(spark, root), "currency", ACCEPTED_CURRENCIES)


def check_accepted_codes(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    """Staging code values outside their accepted sets, all columns in one pass."""
    staged = staging(spark, root, as_of)
    pairs = ", ".join(f"'{c}', {c}" for c in ACCEPTED_CODES)
    stacked = staged.selectExpr(
        f"stack({len(ACCEPTED_CODES)}, {pairs}) AS (column_name, value_field)")
    outside = F.lit(False)
    for column, values in ACCEPTED_CODES.items():
        outside = outside | ((F.col("column_name") == column) & ~F.col("value_field").isin(values))
    return (stacked.where(F.col("value_field").isNotNull() & outside)
            .groupBy("column_name", "value_field").agg(F.count(F.lit(1)).alias("n_records")))


def check_age_range(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    return checks.check_range(staging(spark, root, as_of), "age_at_registration",
                              *AGE_RANGE).select("player_id", "birth_date", "created_date",
                                                 "age_at_registration")


def check_email_pattern(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    return checks.check_regex(staging(spark, root, as_of), "email", EMAIL_PATTERN,
                              F.col("is_email_invalid") == F.lit(False)).select(
        "player_id", "email")


def check_no_underage_in_dimension(spark: SparkSession, root: str,
                                   as_of: str = RUN_TIME) -> DataFrame:
    layers = player_layers(stored(staging(spark, root, as_of), "staging"), as_of)
    return checks.check_no_leak(layers.dimension, layers.staging, "player_id",
                                F.col("is_underage") == F.lit(True))


def check_gold_keys_in_staging(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    """Dimension and exception ids without a staging row (referential integrity)."""
    layers = player_layers(stored(staging(spark, root, as_of), "staging"), as_of)
    gold = (layers.dimension.select(F.lit("dimension").alias("relation"), "player_id")
            .unionByName(layers.exceptions.select(F.lit("exceptions").alias("relation"),
                                                  "player_id")))
    return checks.missing_keys(gold, layers.staging, "player_id").select("relation", "player_id")


def run_handwritten_checks(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    """Checks written as queries whose rows are violations, reported like the declared ones."""
    layers = player_layers(stored(staging(spark, root, as_of), "staging"), as_of)
    dimension, history = stored(layers.dimension, "dimension"), read_table(spark, root, "status_history")
    mart_players = players.city_mart(dimension).agg(F.coalesce(F.sum("players"), F.lit(0)).alias("in_mart"))
    uncovered = mart_players.where(F.col("in_mart") != dimension.count())
    several_open = (history.where("valid_to IS NULL").groupBy("player_id").count().where("count > 1"))
    without_history = (layers.staging.where("player_id IS NOT NULL")
                       .join(history.select("player_id"), "player_id", "left_anti"))
    underage = checks.check_no_leak(dimension, layers.staging, "player_id", F.col("is_underage") == F.lit(True))
    return checks.run_violation_checks({
        "no_underage_in_dimension": ("error", underage),
        "mart_covers_dimension": ("error", uncovered),
        "one_open_version": ("error", several_open),
        "player_has_history": ("warn", without_history),
    })


def unreadable_values(raw_df: DataFrame) -> DataFrame:
    """One row per raw row and typed column whose text is present but could not
    be read; each column's typed value is computed on the same scan."""
    return unreadable(raw_df, players.TYPE_PARSERS, ["id", "_file_name", "_loaded_at"])


def quarantine_unparseable_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write every unreadable raw value to a side table and return it; bronze
    keeps the rows (with NULLs) regardless."""
    path = f"{fresh_dir(spark, 'quarantine')}/bronze_unreadable_values"
    unreadable_values(raw(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL and blank counts for every bronze column, in one aggregation pass."""
    typed = bronze(spark, root)
    text_columns = [f.name for f in typed.schema.fields
                    if f.dataType.typeName() == "string" and f.name not in players.TYPED_COLUMNS]
    counts = typed.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(typed.columns)],
        *[F.count_if(is_blank(c)).alias(f"b{i}") for i, c in enumerate(typed.columns)
          if c in text_columns])
    rows = ", ".join(
        f"'{c}', n{i}, {_blank_expr(i, c, text_columns)}"
        for i, c in enumerate(typed.columns))
    return counts.selectExpr(
        f"stack({len(typed.columns)}, {rows}) AS (column_name, null_rows, blank_rows)",
        "total AS total_rows")


def _blank_expr(i: int, column: str, text_columns: list[str]) -> str:
    if column in text_columns:
        return f"b{i}"
    # Typed columns have no text to be blank; other non-text columns never are.
    return "CAST(NULL AS BIGINT)" if column in players.TYPED_COLUMNS else "CAST(0 AS BIGINT)"


# --- DuckDB statements of the same results --------------------------------

_GOLD = f", dimension AS ({DIMENSION_SQL}), exceptions AS ({EXCEPTIONS_SQL}) "

CHECK_UNIQUE_PLAYER_ID_SQL = STAGING_CTE + (
    "SELECT player_id AS unique_field, count(*)::BIGINT AS n_records FROM staging "
    "WHERE player_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1")

CHECK_REPEATED_RAW_IDS_SQL = (
    "SELECT id AS unique_field, count(*)::BIGINT AS n_records FROM player_data "
    "WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1")

CHECK_NOT_NULL_PLAYER_ID_SQL = STAGING_CTE + (
    "SELECT player_id, _file_name, _loaded_at FROM staging WHERE player_id IS NULL")

CHECK_NULL_BIRTH_DATES_SQL = (
    f"WITH bronze AS ({BRONZE_SQL.replace('FROM player_data', '')}, birth_date AS birth_date_text "
    "FROM player_data) "
    "SELECT id, _file_name, _loaded_at, birth_date_text FROM bronze WHERE birth_date IS NULL")

CHECK_ACCEPTED_CURRENCY_SQL = (
    "SELECT currency AS value_field, count(*)::BIGINT AS n_records FROM player_data "
    "WHERE currency IS NOT NULL AND currency NOT IN ('PEN', 'USD') GROUP BY 1")

CHECK_ACCEPTED_CODES_SQL = STAGING_CTE + (
    "SELECT column_name, value_field::INTEGER AS value_field, count(*)::BIGINT AS n_records FROM ("
    "SELECT 'national_id_type_code' AS column_name, national_id_type_code AS value_field "
    "FROM staging WHERE national_id_type_code NOT IN (1, 2, 3) UNION ALL "
    "SELECT 'currency_code', currency_code FROM staging WHERE currency_code NOT IN (4, 14) "
    "UNION ALL SELECT 'gender_code', gender_code FROM staging WHERE gender_code NOT IN (1, 2, 3)"
    ") GROUP BY ALL")

CHECK_AGE_RANGE_SQL = STAGING_CTE + (
    "SELECT player_id, birth_date, created_date, age_at_registration FROM staging "
    "WHERE age_at_registration < 0 OR age_at_registration > 120")

CHECK_EMAIL_PATTERN_SQL = STAGING_CTE + (
    "SELECT player_id, email FROM staging WHERE is_email_invalid = false "
    "AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}')")

CHECK_NO_UNDERAGE_IN_DIMENSION_SQL = STAGING_CTE + _GOLD + (
    "SELECT d.player_id FROM dimension d JOIN staging s ON d.player_id = s.player_id "
    "WHERE s.is_underage")

CHECK_GOLD_KEYS_IN_STAGING_SQL = STAGING_CTE + _GOLD + (
    "SELECT 'dimension' AS relation, player_id FROM dimension WHERE player_id IS NOT NULL "
    "AND player_id NOT IN (SELECT player_id FROM staging WHERE player_id IS NOT NULL) "
    "UNION ALL SELECT 'exceptions', player_id FROM exceptions WHERE player_id IS NOT NULL "
    "AND player_id NOT IN (SELECT player_id FROM staging WHERE player_id IS NOT NULL)")

QUARANTINE_UNPARSEABLE_ROWS_SQL = (
    f"WITH bronze AS ({BRONZE_SQL.replace('FROM player_data', '')}, "
    "birth_date AS birth_date_text, created_date AS created_date_text, "
    "verified AS verified_text FROM player_data) "
    "SELECT id, _file_name, _loaded_at, 'birth_date' AS column_name, birth_date_text AS raw_value "
    "FROM bronze WHERE birth_date_text IS NOT NULL AND birth_date IS NULL UNION ALL "
    "SELECT id, _file_name, _loaded_at, 'created_date', created_date_text FROM bronze "
    "WHERE created_date_text IS NOT NULL AND created_date IS NULL UNION ALL "
    "SELECT id, _file_name, _loaded_at, 'verified', verified_text FROM bronze "
    "WHERE verified_text IS NOT NULL AND verified IS NULL")


def _profile_sql() -> str:
    parts = []
    for c in players.RAW_COLUMNS:
        blank = ("NULL::BIGINT" if c in players.TYPED_COLUMNS else "0::BIGINT"
                 if c == "_loaded_at" else f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '')::BIGINT")
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT "
                     f"AS null_rows, {blank} AS blank_rows, count(*)::BIGINT AS total_rows "
                     "FROM bronze")
    return f"WITH bronze AS ({BRONZE_SQL}) " + " UNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = _profile_sql()


def _run_checks_sql() -> str:
    underage = ("(SELECT count(*) FROM dimension d JOIN staging s ON d.player_id = s.player_id "
                "WHERE s.is_underage)")
    failures = {
        "staging_player_id_unique": "(SELECT count(*) FROM (SELECT player_id FROM staging WHERE "
                                    "player_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))",
        "staging_player_id_not_null": "(SELECT count(*) FROM staging WHERE player_id IS NULL)",
        "staging_email_format": "(SELECT count(*) FROM staging WHERE is_email_invalid = false AND "
                                "email IS NOT NULL AND NOT regexp_full_match(email, "
                                "'^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}$'))",
        "staging_id_type_code_values": "(SELECT count(DISTINCT national_id_type_code) FROM staging "
                                       "WHERE national_id_type_code NOT IN (1, 2, 3))",
        "staging_currency_code_values": "(SELECT count(DISTINCT currency_code) FROM staging "
                                        "WHERE currency_code NOT IN (4, 14))",
        "staging_gender_code_values": "(SELECT count(DISTINCT gender_code) FROM staging "
                                      "WHERE gender_code NOT IN (1, 2, 3))",
        "staging_age_range": "(SELECT count(*) FROM staging WHERE age_at_registration < 0 "
                             "OR age_at_registration > 120)",
        "dimension_player_id_unique": "(SELECT count(*) FROM (SELECT player_id FROM dimension "
                                      "WHERE player_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))",
        "dimension_player_id_not_null": "(SELECT count(*) FROM dimension WHERE player_id IS NULL)",
        "mart_players_min": "(SELECT count(*) FROM mart WHERE players < 0)",
        "exceptions_player_id_not_null": "(SELECT count(*) FROM exceptions WHERE player_id IS NULL)",
        "no_underage_in_dimension": underage,
    }
    rows = " UNION ALL ".join(f"SELECT '{k}' AS check_name, {v}::BIGINT AS failures"
                              for k, v in failures.items())
    mart = "SELECT city, currency_code, count(*) AS players FROM dimension GROUP BY ALL"
    return (STAGING_CTE + _GOLD + f", mart AS ({mart}), failures AS ({rows}) "
            "SELECT r.check_name, r.relation, r.severity, f.failures, "
            "CASE WHEN f.failures = 0 THEN 'pass' WHEN r.severity = 'warn' THEN 'warn' "
            "ELSE 'fail' END AS status FROM check_rules r JOIN failures f USING (check_name)")


RUN_PLAYER_CHECKS_SQL = _run_checks_sql()
