"""Jobs that profile the raw delivery log and the source accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import as_of_literal
from strata.functions.codes import CURRENCY_CODES, GENDER_CODES, ID_TYPE_CODES, STATUS_RULES
from strata.jobs.common import RUN_TIME, bronze, player_layers, raw, staging
from strata.jobs.layers import (BRONZE_SQL, DIMENSION_SQL, EXCEPTIONS_SQL, LATEST_BRONZE_SQL,
                                STAGING_CTE)
from strata.operators import profile
from strata.plans import players
from strata.session import stored
from strata.sources.tables import read_table

# Minutes within which a load counts as fresh.
FRESHNESS_MINUTES = 10
# Length of the hot-key report.
TOP_KEYS = 20
# Size (log2 of buckets) of the distinct-count sketch: a relative standard
# error near 0.8%, and exact coupon counting while a group is small.
DISTINCT_LG_K = 14
# Rank accuracy of the quantile sketch (rank error about 1/accuracy).
QUANTILE_ACCURACY = 10000
# Export time encoded in a batch directory name.
BATCH_TIME_PATTERN = r"dwh_player_(\d{8}_\d{6})"
BATCH_TIME_REWRITE = r"^(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})$"

# Delivered text the staging mappings recognise, per raw column.
RECOGNISED_CODES = {
    "national_id_type": list(ID_TYPE_CODES),
    "currency": list(CURRENCY_CODES),
    "gender": list(GENDER_CODES),
    "regulatory_status": list(dict.fromkeys(status for status, _, _ in STATUS_RULES)),
}


def ids_under_several_dbs(spark: SparkSession, root: str) -> DataFrame:
    """Account ids present under two or more source databases."""
    users = read_table(spark, root, "users")
    return (profile.keys_in_several_groups(users, "user", "db")
            .select(F.col("user").alias("id"), F.col("groups").alias("dbs"), "rows"))


def deliveries_per_player(spark: SparkSession, root: str) -> DataFrame:
    """How often and over which period each id was delivered."""
    return profile.deliveries_per_key(raw(spark, root), "id")


def repeated_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Records delivered more than once with identical landing columns."""
    return profile.repeated_records(raw(spark, root), players.LANDING_COLUMNS,
                                    players.LOAD_COLUMNS)


def top_redelivered_players(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most delivered ids: hot and sentinel keys."""
    return profile.top_keys(raw(spark, root), "id", TOP_KEYS, "deliveries")


def daily_intake(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar day of load: deliveries, distinct players delivered, and
    players delivered for the first time that day (NULL ids excluded from the
    player counts). A stalled feed shows as a gap, a reload as deliveries
    without new players."""
    rows = raw(spark, root).withColumn("load_day", F.to_date("_loaded_at"))
    first_day = (rows.where(F.col("id").isNotNull()).groupBy("id")
                 .agg(F.min("load_day").alias("load_day"))
                 .groupBy("load_day").agg(F.count(F.lit(1)).alias("new_players")))
    per_day = rows.groupBy("load_day").agg(F.count(F.lit(1)).alias("deliveries"),
                                           F.count_distinct("id").alias("players"))
    return (per_day.join(first_day, "load_day", "left")
            .select("load_day", "deliveries", "players",
                    F.coalesce(F.col("new_players"), F.lit(0)).cast("bigint").alias("new_players")))


def load_freshness(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    """Whether the raw table received rows in the ten minutes before the run."""
    return profile.fresh_rows(raw(spark, root), "_loaded_at", as_of_literal(as_of),
                              FRESHNESS_MINUTES)


def batch_name(file_name) -> F.Column:
    """The batch directory: the second '/'-separated segment of a file name."""
    return F.get(F.split(F.col(file_name), "/"), 1)


def load_freshness_for_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per landed batch directory: rows, files and when they were loaded."""
    return (raw(spark, root).groupBy(batch_name("_file_name").alias("batch_name"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("_file_name").alias("files"),
                 F.min("_loaded_at").alias("first_loaded_at"),
                 F.max("_loaded_at").alias("last_loaded_at")))


def batch_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: rows, players, loads, first and last load, and the lag in
    whole hours from the export time in its directory name to the first load."""
    summary = raw(spark, root).groupBy("_file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("players"),
        F.count_distinct("_loaded_at").alias("loads"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"))
    # The export time as wall time, read without any time zone.
    stamp = F.regexp_extract("_file_name", BATCH_TIME_PATTERN, 1)
    exported = F.regexp_replace(stamp, BATCH_TIME_REWRITE, "$1-$2-$3 $4:$5:$6").try_cast(
        "timestamp_ntz")
    lag = F.floor(F.timestamp_diff("MICROSECOND", exported, F.col("first_loaded_at"))
                  / F.lit(3_600_000_000))
    return summary.withColumn("lag_hours", lag.cast("bigint"))


def layer_reconciliation(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    """Row counts of every layer built from the raw table, in one plan; the
    shared staging shuffle is computed once and reused."""
    raw_df = raw(spark, root)
    layers = player_layers(stored(staging(spark, root, as_of), "staging"), as_of)
    named = [("raw", raw_df), ("bronze", players.build_bronze(raw_df)),
             ("staging", layers.staging), ("dimension", layers.dimension),
             ("exceptions", layers.exceptions), ("mart", layers.mart)]
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("layer"), "rows")
              for name, df in named]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def unmapped_code_values(spark: SparkSession, root: str) -> DataFrame:
    """Delivered code text the mappings do not recognise (NULL included), per
    column, counted over the players' newest deliveries."""
    latest = players.latest_deliveries(bronze(spark, root))
    names = list(RECOGNISED_CODES)
    pairs = ", ".join(f"'{c}', {c}" for c in names)
    stacked = latest.selectExpr(f"stack({len(names)}, {pairs}) AS (column_name, value)")
    unrecognised = F.lit(False)
    for column, values in RECOGNISED_CODES.items():
        unrecognised = unrecognised | ((F.col("column_name") == column) &
                                       (F.col("value").isNull() | ~F.col("value").isin(values)))
    return (stacked.where(unrecognised).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("players")))


def approx_distinct_players_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Per city text: exact rows and a sketch estimate of distinct ids."""
    return raw(spark, root).groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", DISTINCT_LG_K)).alias("distinct_players"))


def approx_registration_age_quantiles(spark: SparkSession, root: str,
                                      as_of: str = RUN_TIME) -> DataFrame:
    """Per currency code: players with a known age, and sketch estimates of the
    median and 90th percentile of age at registration."""
    q = F.percentile_approx("age_at_registration", [0.5, 0.9], QUANTILE_ACCURACY)
    return (staging(spark, root, as_of).where(F.col("age_at_registration").isNotNull())
            .groupBy("currency_code")
            .agg(F.count(F.lit(1)).alias("players"), q.alias("q"))
            .select("currency_code", "players", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


# --- DuckDB statements of the same results --------------------------------

IDS_UNDER_SEVERAL_DBS_SQL = (
    'SELECT "user" AS id, count(DISTINCT db)::BIGINT AS dbs, count(*)::BIGINT AS rows '
    'FROM users GROUP BY 1 HAVING count(DISTINCT db) >= 2')

DELIVERIES_PER_PLAYER_SQL = (
    "SELECT id, count(*)::BIGINT AS deliveries, count(DISTINCT _file_name)::BIGINT AS files, "
    "min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at "
    "FROM player_data GROUP BY id")

REPEATED_DELIVERIES_SQL = (
    f"SELECT {', '.join(players.LANDING_COLUMNS)}, count(*)::BIGINT AS copies, "
    "count(DISTINCT (_file_name, _loaded_at))::BIGINT AS loads FROM player_data "
    "GROUP BY ALL HAVING count(*) > 1")

TOP_REDELIVERED_PLAYERS_SQL = (
    "SELECT row_number() OVER (ORDER BY deliveries DESC, id)::INTEGER AS rank, id, deliveries "
    "FROM (SELECT id, count(*)::BIGINT AS deliveries FROM player_data WHERE id IS NOT NULL "
    "GROUP BY id) ORDER BY deliveries DESC, id LIMIT 20")

LOAD_FRESHNESS_SQL = (
    "SELECT count(*) FILTER (WHERE _loaded_at > TIMESTAMP '2027-01-01 00:00:00' "
    "- INTERVAL 10 MINUTE)::BIGINT AS fresh_rows, "
    "count(*) FILTER (WHERE _loaded_at > TIMESTAMP '2027-01-01 00:00:00' "
    "- INTERVAL 10 MINUTE) > 0 AS is_fresh FROM player_data")

LOAD_FRESHNESS_FOR_BATCH_SQL = (
    "SELECT split_part(_file_name, '/', 2) AS batch_name, count(*)::BIGINT AS rows, "
    "count(DISTINCT _file_name)::BIGINT AS files, min(_loaded_at) AS first_loaded_at, "
    "max(_loaded_at) AS last_loaded_at FROM player_data GROUP BY 1")

BATCH_LOAD_SUMMARY_SQL = (
    "SELECT _file_name, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS players, "
    "count(DISTINCT _loaded_at)::BIGINT AS loads, min(_loaded_at) AS first_loaded_at, "
    "max(_loaded_at) AS last_loaded_at, "
    "floor((epoch_us(min(_loaded_at)) - epoch_us(try_strptime(regexp_extract(_file_name, "
    "'dwh_player_(\\d{8}_\\d{6})', 1), '%Y%m%d_%H%M%S'))) / 3600000000)::BIGINT AS lag_hours "
    "FROM player_data GROUP BY _file_name")

LAYER_RECONCILIATION_SQL = (
    STAGING_CTE + f", dimension AS ({DIMENSION_SQL}), exceptions AS ({EXCEPTIONS_SQL}) "
    "SELECT 'raw' AS layer, (SELECT count(*) FROM player_data)::BIGINT AS rows UNION ALL "
    "SELECT 'bronze', (SELECT count(*) FROM bronze) UNION ALL "
    "SELECT 'staging', (SELECT count(*) FROM staging) UNION ALL "
    "SELECT 'dimension', (SELECT count(*) FROM dimension) UNION ALL "
    "SELECT 'exceptions', (SELECT count(*) FROM exceptions) UNION ALL "
    "SELECT 'mart', (SELECT count(*) FROM (SELECT DISTINCT city, currency_code FROM dimension))")


def _unmapped_sql() -> str:
    parts = []
    for column, values in RECOGNISED_CODES.items():
        listed = ", ".join(f"'{v}'" for v in values)
        parts.append(f"SELECT '{column}' AS column_name, {column} AS value FROM latest "
                     f"WHERE {column} IS NULL OR {column} NOT IN ({listed})")
    return (f"WITH bronze AS ({BRONZE_SQL}), latest AS ({LATEST_BRONZE_SQL}) "
            "SELECT column_name, value, count(*)::BIGINT AS players FROM ("
            + " UNION ALL ".join(parts) + ") GROUP BY ALL")


UNMAPPED_CODE_VALUES_SQL = _unmapped_sql()

DAILY_INTAKE_SQL = (
    "WITH r AS (SELECT *, CAST(_loaded_at AS DATE) AS load_day FROM player_data), "
    "f AS (SELECT load_day, count(*) AS new_players FROM (SELECT id, min(load_day) AS load_day "
    "FROM r WHERE id IS NOT NULL GROUP BY id) GROUP BY load_day) "
    "SELECT r.load_day, count(*)::BIGINT AS deliveries, count(DISTINCT r.id)::BIGINT AS players, "
    "coalesce(any_value(f.new_players), 0)::BIGINT AS new_players "
    "FROM r LEFT JOIN f USING (load_day) GROUP BY r.load_day")

# Exact values the two sketches estimate (for tests with a tolerance).
EXACT_DISTINCT_PLAYERS_PER_CITY_SQL = (
    "SELECT city, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS distinct_players "
    "FROM player_data GROUP BY city")

EXACT_AGE_RANKS_SQL = STAGING_CTE + (
    "SELECT currency_code, age_at_registration AS age, "
    "row_number() OVER (PARTITION BY currency_code ORDER BY age_at_registration) AS rank, "
    "count(*) OVER (PARTITION BY currency_code) AS players "
    "FROM staging WHERE age_at_registration IS NOT NULL")
