import math

import pytest

from strata.jobs import compliance, profiling
from tests.compare import assert_same_rows

EXACT = [(m, name) for m, names in [
    (profiling, ["daily_intake", "ids_under_several_dbs", "deliveries_per_player", "repeated_deliveries",
                 "top_redelivered_players", "load_freshness", "load_freshness_for_batch",
                 "batch_load_summary", "layer_reconciliation", "unmapped_code_values"]),
    (compliance, ["unclassified_players", "players_in_both_outputs", "calendar_vs_exact_age",
                  "future_dated_registrations", "compliance_exceptions_exact_age"]),
] for name in names]


@pytest.mark.parametrize("module,name", EXACT, ids=[n for _, n in EXACT])
def test_report_matches_sql(spark, sf001, duck, module, name):
    sql = getattr(module, name.upper() + "_SQL")
    assert_same_rows(getattr(module, name)(spark, sf001), duck, sql)


def test_distinct_estimates_within_five_percent(spark, sf001, duck):
    got = {r["city"]: (r["rows"], r["distinct_players"])
           for r in profiling.approx_distinct_players_per_city(spark, sf001).collect()}
    exact = {r[0]: (r[1], r[2])
             for r in duck.execute(profiling.EXACT_DISTINCT_PLAYERS_PER_CITY_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for city, (rows, distinct) in exact.items():
        assert got[city][0] == rows
        assert abs(got[city][1] - distinct) <= 0.05 * distinct


def test_age_quantiles_within_rank_error(spark, sf001, duck):
    got = {r["currency_code"]: r for r in
           profiling.approx_registration_age_quantiles(spark, sf001).collect()}
    ranks = {}
    for code, age, rank, players in duck.execute(profiling.EXACT_AGE_RANKS_SQL).fetchall():
        ranks.setdefault(code, {"players": players, "ranks": {}})
        ranks[code]["ranks"].setdefault(age, []).append(rank)
    assert got.keys() == ranks.keys()
    for code, info in ranks.items():
        n = info["players"]
        assert got[code]["players"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(q * n)
            held = info["ranks"][got[code][name]]
            assert min(abs(r - target) for r in held) <= 0.01 * n
