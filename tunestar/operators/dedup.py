"""Keep one whole row per key, chosen by an order (by default arrival order).

Written as a grouped ``max_by`` / ``min_by`` over a struct of the row rather
than a window: the aggregate runs a partial (map-side) pass, so a key that
holds a large share of the rows is reduced to one row per map task before the
shuffle instead of being sorted whole in one task.

Ties in the order are only allowed between identical copies, so which copy
wins does not change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.schemas import ARRIVAL_ORDER

_PICK = "__picked"


def _pick(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], last: bool
) -> DataFrame:
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    by = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in payload])
    agg = F.max_by(row, by) if last else F.min_by(row, by)
    out = df.groupBy(*keys).agg(agg.alias(_PICK))
    return out.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in payload]).select(
        *df.columns
    )


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Last row per key in ``order``; all columns of ``df`` are kept."""
    return _pick(df, keys, order, last=True)


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """First row per key in ``order``; all columns of ``df`` are kept."""
    return _pick(df, keys, order, last=False)
