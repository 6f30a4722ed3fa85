"""Readers and writers for the raw inputs and stored tables."""

from tunestar.sources.tables import (
    RawSources,
    read_log_events,
    read_song_records,
    read_stored_table,
    table_path,
)

__all__ = [
    "RawSources",
    "read_log_events",
    "read_song_records",
    "read_stored_table",
    "table_path",
]
