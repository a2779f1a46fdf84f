"""Lenient text-to-type parsing.

Every parser returns NULL for text it cannot read and never raises, so a bad
delivery never stops a load (Spark's ANSI mode would make a plain ``cast``
throw). The accepted shapes are guarded by a regular expression first, so
that Spark's own permissive cast rules (``2000`` or ``2000-01-31 junk`` read
as dates) do not leak through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written yyyy-MM-dd.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

# yyyy-MM-dd, optionally followed by a space or T, HH:mm:ss, a fraction and
# a Z or +-HH:mm offset; the offset is dropped and the wall time kept.
TIMESTAMP_PATTERN = (r"^(\d{4}-\d{2}-\d{2})"
                     r"(?:[ T](\d{2}:\d{2}:\d{2})(\.\d{1,9})?)?"
                     r"(?:Z|[+-]\d{2}:\d{2})?$")

# The same shape with the fraction cut to six digits, for the rewrite.
TIMESTAMP_REWRITE = (r"^(\d{4}-\d{2}-\d{2})"
                     r"(?:[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?\d*)?"
                     r"(?:Z|[+-]\d{2}:\d{2})?$")

# Text read as a boolean after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c) -> Column:
    """``yyyy-MM-dd`` (surrounding spaces ignored) as a date; invalid calendar
    dates such as ``0000-00-00`` or ``2001-02-30`` give NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_timestamp_text(c) -> Column:
    """A date or date-time text as ``timestamp_ntz`` (wall time, zone dropped).

    A date alone means midnight. Fractions beyond microseconds are cut. Spark's cast
    reads most texts that pass the guard; only the others, such as a date with a zone,
    are first rewritten to ``yyyy-MM-dd HH:mm:ss[.ffffff]``, which costs more than the cast."""
    text = F.trim(_col(c))
    wall = F.regexp_replace(text, TIMESTAMP_REWRITE, "$1 $2$3")
    wall = F.when(wall.endswith(" "), F.concat(wall, F.lit("00:00:00"))).otherwise(wall)
    return F.when(text.rlike(TIMESTAMP_PATTERN),
                  F.coalesce(text.try_cast("timestamp_ntz"), wall.try_cast("timestamp_ntz")))


def parse_bool_text(c) -> Column:
    """true/t/yes/y/1 and false/f/no/n/0, trimmed and in any case; else NULL."""
    word = F.lower(F.trim(_col(c)))
    return (F.when(word.isin(TRUE_WORDS), F.lit(True))
            .when(word.isin(FALSE_WORDS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))
