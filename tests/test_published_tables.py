"""Tables that jobs replace on every run, and what the city mart reads."""

import re

import pytest
from pyspark.sql import functions as F

from strata.jobs import history, layers
from strata.jobs.common import RUN_TIME, STAGING_VIEW, target
from strata.plans import players
from strata.sources.layers import list_versions, materialize_table, read_current
from tests.test_runs import plan_text


def test_city_mart_reads_only_its_columns(spark, sf001):
    plan = plan_text(layers.city_mart(spark, sf001))
    schema = re.search(r"ReadSchema: struct<(.*)>", plan).group(1)
    read = {field.split(":")[0] for field in schema.split(",")}
    assert read == {"id", *players.NEWEST_FIRST}


def test_city_mart_counts_the_players_of_the_dimension(spark, data_root):
    for tables in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        mart = layers.build_city_mart(spark, tables)
        dimension = layers.build_player_dimension(spark, tables)
        assert mart.agg(F.sum("players")).first()[0] == dimension.count()


def test_gold_jobs_read_the_published_staging(spark, sf001, sf0001):
    layers.stage_players(spark, sf0001)  # the staging of other tables must not be read
    dimension = layers.build_player_dimension(spark, sf001)
    published = players.player_dimension(spark.table(STAGING_VIEW), RUN_TIME)
    assert published.count() == dimension.count() > 0
    assert published.exceptAll(dimension).isEmpty()


def test_jobs_replace_their_table(spark, sf001, sf0001):
    layers.build_player_dimension(spark, sf001)
    last = layers.build_player_dimension(spark, sf0001)
    table = target(spark, "gold", "dim_players")
    assert read_current(spark, table).count() == last.count()
    # a write that fails half-way leaves the table as it was
    with pytest.raises(Exception, match="made-up failure"):
        materialize_table(last.select(F.raise_error(F.lit("made-up failure")).cast("string").alias("x")), table)
    assert read_current(spark, table).count() == last.count()


def test_a_failing_check_keeps_the_stored_history(spark, sf0001, tmp_path):
    tables = str(tmp_path)
    for name in ("player_data", "status_history", "check_rules"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        rows = rows.where("id IS NOT NULL") if name == "player_data" else rows
        rows.write.parquet(f"{tables}/{name}.parquet")
    stored = target(spark, "silver", "player_status_snapshot")
    taken = history.snapshot_player_status(spark, tables).count()
    versions = list_versions(spark, stored)
    assert read_current(spark, stored).count() == taken
    # the original table has a player without an id, which the rules forbid
    history.snapshot_player_status(spark, sf0001)
    assert list_versions(spark, stored) == versions
