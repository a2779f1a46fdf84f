import os

import pytest

from strata.jobs import extract as jobs
from strata.plans import players
from tests.compare import assert_same_rows

CASES = ["extract_player_window", "extract_since_bookmark", "backfill_extract_windows",
         "extract_scope_rejects", "export_csv_roundtrip"]


@pytest.mark.parametrize("name", CASES)
def test_extract_matches_sql(spark, sf001, duck, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), duck, getattr(jobs, name.upper() + "_SQL"))
