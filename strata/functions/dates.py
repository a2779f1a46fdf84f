"""Date arithmetic on calendar boundaries, and the run clock.

Ages and tenures count calendar boundaries crossed (the year of the end minus
the year of the start; the days between two calendar dates), not completed
units. ``exact_age`` gives completed years for the cases that need them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_literal(as_of) -> Column:
    """The run time as a ``timestamp_ntz`` literal.

    Every job takes one ``as_of`` instead of reading the wall clock, so a rerun
    gives the same result. A string is cast, so no zone conversion applies."""
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(as_of, dt.date):
        as_of = as_of.isoformat()
    return F.lit(str(as_of)).cast("timestamp_ntz")


def wall_time_text(ts, fraction: str = "always") -> Column:
    """A ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` without consulting
    any time zone (``date_format`` would convert through the session zone and
    shift wall times that fall in a daylight-saving gap). With
    ``fraction="nonzero"`` a zero fraction is left out."""
    text = _col(ts).cast("string")
    whole = F.concat(text, F.lit(".000000")) if fraction == "always" else text
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(whole)


def calendar_year_diff(start, end) -> Column:
    """Year boundaries crossed from ``start`` to ``end``; NULL if either is."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("int")


def calendar_day_diff(start, end) -> Column:
    """Days between the calendar dates of ``start`` and ``end``."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("int")


def _is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def exact_age(birth, at) -> Column:
    """Completed years from ``birth`` to the calendar date of ``at``.

    A birthday counts as reached on its month and day; 29 February is reached
    on 1 March in common years. NULL when either input is NULL."""
    birth, day = F.to_date(_col(birth)), F.to_date(_col(at))
    years = F.year(day) - F.year(birth)
    birth_md = F.month(birth) * 100 + F.dayofmonth(birth)
    birthday_md = F.when((birth_md == 229) & ~_is_leap(F.year(day)), F.lit(301)).otherwise(birth_md)
    current_md = F.month(day) * 100 + F.dayofmonth(day)
    return (years - F.when(current_md < birthday_md, 1).otherwise(0)).cast("int")
