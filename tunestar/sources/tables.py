"""Raw tables as delivered: one Parquet table per source in a source folder.

A source folder holds ``song_files`` (catalog records) and ``listen_log``
(activity events), each row carrying ``src_file`` and ``src_line``. A stored
warehouse snapshot holds ``known_songs``, ``known_artists``, ``known_times``,
``known_users`` and ``known_plays``. Every read declares its schema, so a file
with other column types fails at the scan instead of being coerced silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tunestar import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_song_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw catalog records (``song_files``) with their arrival position."""
    return spark.read.schema(schemas.SONG_RECORD_SCHEMA).parquet(
        table_path(folder, "song_files")
    )


def read_log_events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw activity events (``listen_log``) with their arrival position."""
    return spark.read.schema(schemas.LOG_EVENT_SCHEMA).parquet(
        table_path(folder, "listen_log")
    )


def read_next_events(spark: SparkSession, folder: str) -> DataFrame:
    """Activity events of the weeks after the log (``next_log``)."""
    return spark.read.schema(schemas.LOG_EVENT_SCHEMA).parquet(table_path(folder, "next_log"))


def read_stored_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A stored star table from a snapshot folder (``known_<table>``)."""
    stored_name = {"time": "known_times", "songplays": "known_plays"}.get(
        table, f"known_{table}"
    )
    return spark.read.schema(schemas.STAR_TABLES[table]).parquet(
        table_path(folder, stored_name)
    )


@dataclass
class RawSources:
    """The two raw inputs of one load."""

    records: DataFrame
    events: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RawSources":
        return cls(read_song_records(spark, folder), read_log_events(spark, folder))

    @classmethod
    def from_json_trees(cls, spark: SparkSession, root: str) -> "RawSources":
        """Both inputs from JSON-lines trees ``<root>/song_data`` and
        ``<root>/log_data`` (every ``*.json`` file at any depth), each row with
        its file and exact line number."""
        from tunestar.sources.json_tree import read_log_tree, read_song_tree

        base = root.rstrip("/")
        return cls(read_song_tree(spark, f"{base}/song_data"), read_log_tree(spark, f"{base}/log_data"))


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Union-all of frames aligned by column name; missing columns are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
