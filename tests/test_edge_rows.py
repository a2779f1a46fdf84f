"""Hand-worked expectations for single players, worked out by hand, not by a second engine."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import exact_age, parse_bool_text, parse_date_text, parse_timestamp_text
from strata.operators import profile
from strata.plans import players

AS_OF = "2026-08-18 00:00:00"
# made-up players for the test: every row starts from BASE, then overrides
BASE = {"birth_date": "1990-05-01", "created_date": "2026-08-01 10:00:00", "email": "a@x.com",
        "national_id": "123", "regulatory_status": "ABIERTO", "verified": "true"}

# (overrides, age, underage, status code, tenure if in the dimension else "-", in exceptions)
EDGE_ROWS = [
    ({}, 36, False, 2, 17, False),
    ({"birth_date": "2008-12-31", "created_date": "2026-01-01 00:00:00"}, 18, False, 2, 229, False),
    ({"birth_date": "2009-01-01"}, 17, True, 2, "-", True),
    ({"birth_date": None}, None, None, 2, "-", False),
    ({"birth_date": "0000-00-00", "national_id": "  "}, None, None, 2, "-", True),
    ({"birth_date": "2015-01-01", "created_date": "bad"}, None, False, 2, None, False),
    ({"birth_date": "2030-01-01"}, -4, True, 2, "-", True),
    ({"birth_date": "1900-01-01", "created_date": "2027-01-01 00:00:00"}, 127, False, 2, -136,
     False),
    ({"email": "nobody"}, 36, False, 2, "-", False),
    ({"email": "a@b", "national_id": None}, 36, False, 2, 17, True),
    ({"verified": "0"}, 36, False, 5, 17, False),
    ({"verified": "maybe"}, 36, False, 1, 17, False),
]


def raw_rows(spark, overrides_list):
    rows = []
    for i, overrides in enumerate(overrides_list):
        values = {c: None for c in players.LANDING_COLUMNS}
        values.update(db="db1", id=f"p{i}", gender="MALE", currency="PEN",
                      national_id_type="DNI", city="Lima")
        values.update(BASE)
        values.update(overrides)
        rows.append(tuple(values[c] for c in players.LANDING_COLUMNS)
                    + ("players/b/part-0.csv", dt.datetime(2026, 8, 2, 2, 0)))
    schema = ", ".join(f"{c} string" for c in players.LANDING_COLUMNS)
    return spark.createDataFrame(rows, schema + ", _file_name string, _loaded_at timestamp_ntz")


@pytest.fixture(scope="module")
def staged_df(spark):
    raw = raw_rows(spark, [r[0] for r in EDGE_ROWS])
    return players.stage_players(players.build_bronze(raw), AS_OF).cache()


@pytest.fixture(scope="module")
def staged(staged_df):
    return {r.player_id: r for r in staged_df.collect()}


@pytest.mark.parametrize("i", range(len(EDGE_ROWS)))
def test_edge_row(staged_df, staged, i):
    _, age, underage, status, tenure, in_exceptions = EDGE_ROWS[i]
    row = staged[f"p{i}"]
    assert row.age_at_registration == age
    assert row.is_underage == underage
    assert row.status_code == status
    df = staged_df.where(F.col("player_id") == f"p{i}")
    dim = players.player_dimension(df, AS_OF).collect()
    if tenure == "-":
        assert dim == []
    else:
        assert [r.tenure_days for r in dim] == [tenure]
    assert (players.compliance_exceptions(df).count() == 1) == in_exceptions


def test_flags_never_null_except_underage(staged):
    for row in staged.values():
        assert row.is_email_invalid is not None
        assert row.is_future_dated is not None
        assert row.is_id_missing is not None


def test_future_flag_and_verified_count(staged_df, staged):
    assert staged["p7"].is_future_dated and not staged["p0"].is_future_dated
    mart = players.city_mart(players.player_dimension(staged_df, AS_OF)).collect()
    assert len(mart) == 1
    # p0, p1, p9 verified; p10 verified false; p11 unreadable; p5, p7 verified too
    assert mart[0].players == 7 and mart[0].verified_players == 5


def test_exact_age_catches_seventeen_year_old(spark):
    df = spark.createDataFrame(
        [("2008-12-31", "2026-01-01 00:00:00"), ("2008-02-29", "2026-02-28 12:00:00"),
         ("2008-02-29", "2026-03-01 00:00:00"), ("2008-02-29", "2028-02-29 00:00:00"),
         (None, "2026-01-01 00:00:00")], "b string, c string")
    got = [r[0] for r in df.select(exact_age(F.col("b").cast("date"),
                                             F.col("c").cast("timestamp_ntz"))).collect()]
    assert got == [17, 17, 18, 20, None]


def test_parsers(spark):
    # made-up delivered texts in good and bad shapes
    texts = ["2001-02-03", " 2001-02-03 ", "03/02/2001", "0000-00-00", "2001-02-30", "", "2000",
             "2001-02-03 04:05:06", "2001-02-03T04:05:06Z", "2001-02-03T04:05:06.1234567+05:00",
             "true", " TRUE ", "yes", "n", "maybe", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_date_text("t").alias("d"), parse_timestamp_text("t").alias("ts"),
                     parse_bool_text("t").alias("b")).collect()
    d = [r.d for r in rows]
    assert d[:7] == [dt.date(2001, 2, 3), dt.date(2001, 2, 3), None, None, None, None, None]
    ts = [r.ts for r in rows]
    assert ts[0] == dt.datetime(2001, 2, 3)
    assert ts[7] == ts[8] == dt.datetime(2001, 2, 3, 4, 5, 6)
    assert ts[9] == dt.datetime(2001, 2, 3, 4, 5, 6, 123456)
    assert ts[2] is None and ts[3] is None and ts[6] is None
    b = [r.b for r in rows]
    assert b[10:] == [True, True, True, False, None, None]


def test_freshness_excludes_row_exactly_ten_minutes_old(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 12, 31, 23, 50),),
                                (dt.datetime(2026, 12, 31, 23, 50, 0, 1),),
                                (dt.datetime(2027, 1, 1, 0, 5),)], "t timestamp_ntz")
    row = profile.fresh_rows(df, "t", F.lit("2027-01-01 00:00:00").cast("timestamp_ntz"), 10).first()
    assert (row.fresh_rows, row.is_fresh) == (2, True)


def test_latest_per_player_ties_and_null_ids(spark):
    # made-up deliveries: id, alias, file and load time
    rows = [("1", "x", "f1", 1), ("1", "y", "f2", 1), ("1 ", "z", "f1", 5), (None, "a", "f1", 1), (None, "b", "f1", 2)]
    template = raw_rows(spark, [{"id": i, "alias": alias} for i, alias, _, _ in rows])
    files = spark.createDataFrame(rows, "id string, alias string, file string, t int")
    df = template.join(files, "alias").select(
        *(template[c] for c in players.LANDING_COLUMNS if c != "alias"), "alias", F.col("file").alias("_file_name"),
        F.timestamp_seconds("t").cast("timestamp_ntz").alias("_loaded_at"))
    got = {r.id: r.alias for r in players.latest_deliveries(df).collect()}
    assert got == {"1": "y", "1 ": "z", None: "b"}
