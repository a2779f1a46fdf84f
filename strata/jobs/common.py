"""Shared inputs of the jobs: the run time and the derived player layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strata.plans import players
from strata.session import checkpoint_root
from strata.sources.layers import layer_path, materialize_view
from strata.sources.tables import read_table

# Run time used by the jobs over the shipped tables unless another is given:
# the end of the last loaded day. Production callers pass the real run time.
RUN_TIME = "2027-01-01 00:00:00"

# Bookmark of an empty target table.
EMPTY_MARK = "1900-01-01 00:00:00"


# Environment whose tables the jobs replace.
ENVIRONMENT = "dev"

# Name of the staging view in the session.
STAGING_VIEW = "stg_player_data"


def target(spark: SparkSession, layer: str, name: str) -> str:
    """Where a job keeps its table: the same place on every run."""
    return layer_path(checkpoint_root(spark), ENVIRONMENT, layer, name)


def raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "player_data")


def bronze(spark: SparkSession, root: str) -> DataFrame:
    return players.build_bronze(raw(spark, root))


def staging(spark: SparkSession, root: str, as_of: str = RUN_TIME) -> DataFrame:
    """The staging view over the tables in ``root``. It is published for them first, so that a job
    never reads the staging of other tables or of an earlier run time."""
    return materialize_view(players.stage_players(bronze(spark, root), as_of), STAGING_VIEW)


@dataclass
class PlayerLayers:
    """Staging and the gold tables derived from one raw table."""

    staging: DataFrame
    dimension: DataFrame
    exceptions: DataFrame
    mart: DataFrame


def player_layers(staged: DataFrame, as_of: str = RUN_TIME) -> PlayerLayers:
    dimension = players.player_dimension(staged, as_of)
    return PlayerLayers(staged, dimension, players.compliance_exceptions(staged),
                        players.city_mart(dimension))
