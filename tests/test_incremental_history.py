import pytest

from strata.jobs import history, incremental
from strata.jobs.common import staging
from strata.plans import players
from tests.compare import assert_same_rows

CASES = [(m, name) for m, names in [
    (incremental, ["high_water_mark", "rows_since_mark", "upsert_incremental_players",
                   "full_refresh_incremental_players", "late_rows_missed_by_mark"]),
    (history, ["snapshot_player_status", "replay_snapshot_batches", "status_change_history",
               "status_as_of", "check_snapshot_intervals", "status_transition_counts",
               "status_changes_in_period"]),
] for name in names]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_sql(spark, sf001, duck, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    assert_same_rows(getattr(module, name)(spark, sf001), duck, sql)


def test_upsert_change_report(spark, sf001, duck):
    assert_same_rows(incremental.upsert_change_report(spark, sf001), duck,
                     incremental.UPSERT_CHANGE_REPORT_SQL)
