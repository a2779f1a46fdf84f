"""Keep the newest row per key.

The reduction is an aggregate of ``max(struct(order columns, other columns))``
grouped by the key, not a ranking window: the partial aggregate runs before
the shuffle, so a hot key (one id holding a tenth of all rows) arrives at its
reducer as one row per map task instead of all its rows. Ties on the order
columns are broken by the remaining columns (NULL loses), so the choice is
deterministic and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PACK = "__latest"


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   newest: bool = True) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys form one group): the row with the
    greatest ``order_by`` values, compared left to right (the smallest when
    ``newest`` is false). Output columns keep ``df``'s order."""
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest])
    pick = F.max(packed) if newest else F.min(packed)
    reduced = df.groupBy(*keys).agg(pick.alias(_PACK))
    return reduced.select(*[F.col(c) if c in keys else F.col(f"{_PACK}.{c}").alias(c)
                            for c in df.columns])
