"""Multi-run behaviour of the upsert and the snapshot, ingest restarts, and
the physical plans the jobs rely on."""

import datetime as dt
import os

from pyspark.sql import functions as F

from strata.jobs import extract as extract_jobs
from strata.jobs import incremental as incremental_jobs
from strata.operators.dedup import latest_per_key
from strata.plans import players

SCHEMA = "k string, v string, t timestamp_ntz, f string"


def _t(n):
    return dt.datetime(2026, 1, n)


# made-up landing files: header, a quoted multi-line value, CRLF endings, a
# NULL token, an empty string, a truncated record and objects to ignore
HEADER = ",".join(["a", "b", "c"])
FILES = {
    "players/dwh_player_20270101_000000/part-0.csv":
        f'{HEADER}\n1,"two\nlines",3\n4,\\N,""\n5,6\n',
    "players/dwh_player_20270102_000000/part-0.csv": f'{HEADER}\r\n7,"x\r\ny", z \r\n',
    "players/dwh_player_20270102_000000/_SUCCESS": "",
    "players/dwh_player_20270102_000000/.part-0.csv.crc": "junk",
    "players/README.txt": "not data",
}


def _land(root, names):
    for name in names:
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(FILES[name])


def plan_text(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_bookmark_filter_reaches_the_parquet_scan(spark, sf001):
    plan = plan_text(incremental_jobs.rows_since_mark(spark, sf001))
    assert "PushedFilters: [IsNotNull(_loaded_at), GreaterThan(_loaded_at" in plan


def test_extract_filters_reach_the_scan(spark, sf001):
    rows = extract_jobs.daily_extract(extract_jobs.accounts(spark, sf001))
    plan = plan_text(rows)
    assert "EqualTo(company,OLI)" in plan and "In(currency, [PEN,USD])" in plan
    assert "GreaterThanOrEqual(created_date" in plan and "LessThan(created_date" in plan


def test_latest_per_key_combines_before_the_shuffle(spark, sf001):
    df = spark.read.parquet(f"{sf001}/player_data.parquet")
    plan = plan_text(latest_per_key(df, ["id"], ["_loaded_at", "_file_name"]))
    assert "partial_max" in plan


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/player_data.parquet")
    shuffled = raw.repartition(7).sortWithinPartitions(F.rand(seed=3))
    first = players.stage_players(players.build_bronze(raw), "2027-01-01 00:00:00")
    second = players.stage_players(players.build_bronze(shuffled), "2027-01-01 00:00:00")
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
