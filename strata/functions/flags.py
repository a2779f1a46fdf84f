"""Compliance flags and e-mail normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum age, in calendar years at registration, of an adult player.
ADULT_AGE = 18


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_email(c) -> Column:
    """Lower-cased, then spaces trimmed."""
    return F.trim(F.lower(_col(c)))


def is_blank(c) -> Column:
    """Not NULL and empty after trimming spaces."""
    c = _col(c)
    return c.isNotNull() & (F.trim(c) == "")


def flag_invalid_email(email) -> Column:
    """True when the e-mail is NULL or has no '@'; never NULL."""
    email = _col(email)
    return email.isNull() | ~email.contains("@")


def flag_future_date(created, as_of: Column) -> Column:
    """True when registration is after the run time; NULL gives false."""
    return F.coalesce(_col(created) > as_of, F.lit(False))


def flag_underage(birth, age, min_age: int = ADULT_AGE) -> Column:
    """NULL without a birth date; true when the age is below ``min_age``;
    otherwise false - also when the age is unknown because the registration
    time is missing."""
    return (F.when(_col(birth).isNull(), F.lit(None).cast("boolean"))
            .when(_col(age) < min_age, F.lit(True))
            .otherwise(F.lit(False)))


def flag_missing_id(national_id) -> Column:
    """True when the identity number is NULL or blank; never NULL."""
    c = _col(national_id)
    return c.isNull() | (F.trim(c) == "")
