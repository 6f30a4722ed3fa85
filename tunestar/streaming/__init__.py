"""Structured Streaming versions of the log loads.

Delivered log files land in a folder as they arrive (Parquet files in the raw
``listen_log`` shape, each row with its ``src_file`` and ``src_line``). Each job
reads that folder as a stream, keeps its progress and state in a checkpoint
under a state folder, and processes everything available, then stops; rerun
it after a stop and it resumes where it left off, without losing or repeating
a line.
"""

__all__ = [
]
