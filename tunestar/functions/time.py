"""Time expressions.

Event times arrive as epoch milliseconds. They are turned into zoneless
(``timestamp_ntz``) UTC timestamps by adding the milliseconds to the zoneless
epoch, which keeps the result independent of the session time zone (casting a
zoned timestamp to ``timestamp_ntz`` would shift it by the session zone).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds -> zoneless UTC timestamp, milliseconds kept."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_add("MILLISECOND", ms, _epoch_ntz())


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-milliseconds value."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def time_parts(ts: Column | str) -> list[Column]:
    """Calendar parts of a zoneless timestamp, as the ``time`` dimension stores them.

    ``week`` is the ISO-8601 week (1-53) while ``year`` is the calendar year,
    so 2025-12-29 is week 1 of year 2025. ``weekday`` counts Monday as 0.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return [
        F.hour(ts).alias("hour"),
        F.dayofmonth(ts).alias("day"),
        F.weekofyear(ts).alias("week"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
        F.weekday(ts).alias("weekday"),
    ]
