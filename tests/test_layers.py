import pytest

from strata.jobs import layers
from tests.compare import assert_same_rows

CASES = [
    ("build_bronze", layers.build_bronze, layers.BUILD_BRONZE_SQL),
    ("stage_players", layers.stage_players, layers.STAGE_PLAYERS_SQL),
    ("build_player_dimension", layers.build_player_dimension, layers.BUILD_PLAYER_DIMENSION_SQL),
    ("build_compliance_exceptions", layers.build_compliance_exceptions,
     layers.BUILD_COMPLIANCE_EXCEPTIONS_SQL),
    ("build_city_mart", layers.build_city_mart, layers.BUILD_CITY_MART_SQL),
    ("latest_row_per_player", layers.latest_row_per_player, layers.LATEST_ROW_PER_PLAYER_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_layer_matches_sql(spark, sf001, duck, name, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)
