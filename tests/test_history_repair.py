"""Repair of the status history, month-end lookups and case runs, on hand-made rows."""

import datetime as dt

from strata.jobs import history
from strata.operators.runs import unbroken_runs


def day(month, number=1):
    return dt.datetime(2026, month, number)


def version(player, opened, closed, name, status="ABIERTO"):
    return (player, "a", status, True, "Lima", opened, name, opened, opened, closed)


# made-up history: a doubled run, a gap, an overlap, two open versions, a player that left
BROKEN = [version("1", day(1), day(2), "a"), version("1", day(1), None, "b"), version("1", day(3), day(5), "c"),
          version("1", day(4), None, "d"), version("2", day(1), day(2), "e"), version("3", day(1), None, "f")]


def test_runs_open_and_close(spark):
    seen = [("p", t, t in (2, 3, 5), t >= 4) for t in range(1, 6)] + [("q", 1, False, False)]
    rows = spark.createDataFrame(seen, "player string, t int, red boolean, blue boolean")
    assert {tuple(r) for r in unbroken_runs(rows, "player", "t", ["red", "blue"]).collect()} == {
        ("p", "red", 2, 4, 2), ("p", "red", 5, None, 1), ("p", "blue", 4, None, 2)}
