"""Column expressions: built-in Spark functions only, so they stay inside
whole-stage code generation."""

from tunestar.functions.text import (
    fill_missing_marker,
    full_name,
    is_decimal_integer,
    is_play,
    play_natural_key,
    user_id_from_text,
)
from tunestar.functions.time import (
    epoch_ms_to_timestamp,
    time_parts,
    utc_date,
)

__all__ = [
    "epoch_ms_to_timestamp",
    "fill_missing_marker",
    "full_name",
    "is_decimal_integer",
    "is_play",
    "play_natural_key",
    "time_parts",
    "user_id_from_text",
    "utc_date",
]
