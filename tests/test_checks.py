import re

import pytest

from strata.jobs import checks
from tests.compare import assert_same_rows

CASES = [(name, getattr(checks, name), getattr(checks, name.upper() + "_SQL")) for name in [
    "run_player_checks", "check_unique_player_id", "check_repeated_raw_ids",
    "check_not_null_player_id", "check_null_birth_dates", "check_accepted_currency",
    "check_accepted_codes", "check_age_range", "check_email_pattern",
    "check_no_underage_in_dimension", "check_gold_keys_in_staging",
    "quarantine_unparseable_rows", "column_null_profile"]]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_check_matches_sql(spark, sf001, duck, name, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


def test_checks_read_only_their_columns(spark, sf0001):
    plan = checks.check_gold_keys_in_staging(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    read = set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<([^>]*)>", plan))))
    assert "player_id" in read and not read & {"address", "alias", "phone", "city", "_file_name"}
