"""The player model: raw deliveries to bronze, staging and the gold tables.

Each function builds a logical plan from its input DataFrame; nothing runs
until a caller acts on the result, so Catalyst prunes columns and pushes
filters through the whole chain down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import (as_of_literal, calendar_day_diff, calendar_year_diff,
                              currency_code, flag_future_date, flag_invalid_email,
                              flag_missing_id, flag_underage, gender_code, id_type_code,
                              normalize_email, parse_bool_text, parse_date_text,
                              parse_timestamp_text, status_code)
from strata.operators.dedup import latest_per_key
from strata.operators.typing import lenient_cast

# The 24 columns of a landing CSV batch, in file order.
LANDING_COLUMNS = [
    "db", "id", "alias", "type", "regulatory_status", "first_name", "last_name",
    "middle_name", "birth_date", "gender", "email", "phone", "address", "city", "state",
    "province", "created_date", "source_tag", "currency", "verified", "national_id",
    "nationality", "external_id", "national_id_type",
]
# Load metadata stamped on every raw row.
LOAD_COLUMNS = ["_file_name", "_loaded_at"]
RAW_COLUMNS = LANDING_COLUMNS + LOAD_COLUMNS

# Bronze types the three columns below from text; the rest stay text.
TYPED_COLUMNS = {"birth_date": "date", "created_date": "timestamp_ntz", "verified": "boolean"}
TYPE_PARSERS = {"birth_date": parse_date_text, "created_date": parse_timestamp_text,
                "verified": parse_bool_text}

# Order that picks a player's newest delivery. Deliveries of one file and load time tie on the
# first two columns; the columns that the city mart needs decide next, so that the mart can leave
# all others unread and still counts the same delivery as the dimension shows.
NEWEST_FIRST = ["_loaded_at", "_file_name", "birth_date", "created_date", "email", "currency",
                "verified", "city"]

# The upserted player table: bronze with id renamed to player_id.
STATE_COLUMNS = ["db", "player_id"] + [c for c in RAW_COLUMNS if c not in ("db", "id")]

STAGING_COLUMNS = [
    "player_id", "db", "alias", "type", "regulatory_status", "national_id_type_code",
    "currency_code", "status_code", "gender_code", "first_name", "last_name", "middle_name",
    "birth_date", "email", "phone", "address", "city", "state", "province", "created_date",
    "source_tag", "verified", "national_id", "nationality", "external_id", "_file_name",
    "_loaded_at", "age_at_registration", "is_email_invalid", "is_future_dated", "is_underage",
    "is_id_missing",
]

DIMENSION_COLUMNS = [
    "player_id", "db", "alias", "first_name", "last_name", "email", "city", "state",
    "province", "currency_code", "national_id_type_code", "status_code", "gender_code",
    "regulatory_status", "verified", "created_date", "tenure_days",
]

EXCEPTION_COLUMNS = [
    "player_id", "alias", "first_name", "last_name", "birth_date", "age_at_registration",
    "national_id", "national_id_type_code", "regulatory_status", "created_date",
    "is_underage", "is_id_missing",
]

# Columns the type-2 status history tracks per player.
TRACKED_COLUMNS = ["alias", "regulatory_status", "verified", "city"]


def build_bronze(raw: DataFrame) -> DataFrame:
    """Type birth date, registration time and verified flag; unreadable text
    becomes NULL, no row is dropped, column order is kept."""
    return lenient_cast(raw, TYPE_PARSERS)


def latest_deliveries(df: DataFrame, key: str = "id") -> DataFrame:
    """Each player's newest delivery: latest ``_loaded_at``, then greatest
    ``_file_name``, then the other columns; all NULL ids form one group."""
    return latest_per_key(df, [key], NEWEST_FIRST)


def to_state_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows in the column order of the upserted player table."""
    return bronze.withColumnRenamed("id", "player_id").select(*STATE_COLUMNS)


def staging_expressions(as_of) -> dict[str, Column]:
    """The computed staging columns, as expressions over one typed delivery."""
    now = as_of_literal(as_of)
    email = normalize_email("email")
    age = calendar_year_diff("birth_date", "created_date")
    return {
        "player_id": F.col("id"),
        "national_id_type_code": id_type_code("national_id_type"),
        "currency_code": currency_code("currency"),
        "status_code": status_code("regulatory_status", "verified"),
        "gender_code": gender_code("gender"),
        "email": email,
        "age_at_registration": age,
        "is_email_invalid": flag_invalid_email(email),
        "is_future_dated": flag_future_date("created_date", now),
        "is_underage": flag_underage("birth_date", age),
        "is_id_missing": flag_missing_id("national_id"),
    }


def in_dimension(columns: dict[str, Column]) -> Column:
    """Whether a staged player belongs in the dimension: a usable e-mail and
    known to be an adult (an unknown underage flag excludes)."""
    return (~columns["is_email_invalid"]) & F.coalesce(columns["is_underage"] == F.lit(False),
                                                        F.lit(False))


def stage_latest(latest: DataFrame, as_of) -> DataFrame:
    """Staging columns over rows that are already one per player."""
    columns = staging_expressions(as_of)
    return latest.select(*[columns[c].alias(c) if c in columns else F.col(c)
                           for c in STAGING_COLUMNS])


def stage_players(bronze: DataFrame, as_of) -> DataFrame:
    """Staging: newest delivery per player, mapped codes, normalised e-mail,
    age at registration and four compliance flags. Flags filter nothing."""
    return stage_latest(latest_deliveries(bronze), as_of)


def player_dimension(staged: DataFrame, as_of) -> DataFrame:
    """Players with a usable e-mail who are known adults, with tenure in days.
    An unknown (NULL) underage flag excludes the player."""
    tenure = calendar_day_diff("created_date", as_of_literal(as_of))
    member = in_dimension({c: F.col(c) for c in ("is_email_invalid", "is_underage")})
    return (staged.where(member)
            .select(*[tenure.alias(c) if c == "tenure_days" else F.col(c)
                      for c in DIMENSION_COLUMNS]))


def compliance_exceptions(staged: DataFrame) -> DataFrame:
    """Players who were minors at registration or have no identity document."""
    flagged = F.coalesce(F.col("is_underage"), F.lit(False)) | F.col("is_id_missing")
    return staged.where(flagged).select(*EXCEPTION_COLUMNS)


def mart_members(bronze: DataFrame, as_of) -> DataFrame:
    """The dimension's rows with only the columns that the city mart groups and sums. Of each
    delivery, only the key and the columns of ``NEWEST_FIRST`` are read and shuffled."""
    latest = latest_deliveries(bronze.select("id", *NEWEST_FIRST))
    columns = staging_expressions(as_of)
    return latest.where(in_dimension(columns)).select(
        "city", columns["currency_code"].alias("currency_code"), "verified",
        calendar_day_diff("created_date", as_of_literal(as_of)).alias("tenure_days"))


def city_mart(dimension: DataFrame) -> DataFrame:
    """Per (city, currency_code): players, verified players, mean tenure.
    NULL city is its own group; the verified count adds 0 for NULL."""
    return (dimension.groupBy("city", "currency_code")
            .agg(F.count(F.lit(1)).alias("players"),
                 F.count_if(F.coalesce(F.col("verified"), F.lit(False))).alias("verified_players"),
                 F.avg("tenure_days").alias("avg_tenure_days")))


def in_mart_order(mart: DataFrame) -> DataFrame:
    """Largest groups first."""
    return mart.orderBy(F.col("players").desc(), F.col("city").asc_nulls_first(),
                        F.col("currency_code").asc())
