"""Code mappings of the staging layer.

Mappings compare exact text (case-sensitive, untrimmed); any other value,
NULL included, takes the default code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# National identity document type -> code; default 1.
ID_TYPE_CODES = {"PASAPORTE": 1, "EXTRANJERIA": 2, "DNI": 3}
ID_TYPE_DEFAULT = 1

# Currency -> code; default 14.
CURRENCY_CODES = {"USD": 4, "PEN": 14}
CURRENCY_DEFAULT = 14

# Gender -> code; default 3.
GENDER_CODES = {"MALE": 1, "FEMALE": 2, "UNDEFINED": 3}
GENDER_DEFAULT = 3

# Regulatory status rules, first match wins: (status, required verified flag
# or None for any, code); default 1. ABIERTO with a NULL flag matches neither
# of its rules and takes the default.
STATUS_RULES = [
    ("ABIERTO", True, 2),
    ("ABIERTO", False, 5),
    ("SUSPENDIDO", None, 7),
    ("BLOQUEADO", None, 4),
    ("NO_ACTIVADO", None, 1),
    ("CERRADO", None, 3),
]
STATUS_DEFAULT = 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_codes(c, mapping: dict, default: int) -> Column:
    """An ordered ``CASE`` over exact text; the first match wins."""
    c = _col(c)
    expr = None
    for text, code in mapping.items():
        expr = (F.when(c == text, F.lit(code)) if expr is None
                else expr.when(c == text, F.lit(code)))
    return expr.otherwise(F.lit(default)).cast("int")


def id_type_code(c) -> Column:
    return map_codes(c, ID_TYPE_CODES, ID_TYPE_DEFAULT)


def currency_code(c) -> Column:
    return map_codes(c, CURRENCY_CODES, CURRENCY_DEFAULT)


def gender_code(c) -> Column:
    return map_codes(c, GENDER_CODES, GENDER_DEFAULT)


def status_code(status, verified) -> Column:
    """An ordered ``CASE`` over ``STATUS_RULES``; ``ABIERTO`` with a NULL
    verified flag falls through to the default, not to the unverified code."""
    status, verified = _col(status), _col(verified)
    expr = None
    for text, flag, code in STATUS_RULES:
        cond = status == text
        if flag is not None:
            cond = cond & (verified == F.lit(flag))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(STATUS_DEFAULT)).cast("int")
