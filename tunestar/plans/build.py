"""One load's star, built lazily from its two raw inputs.

Every table is a lazy DataFrame built on first use and shared by the reports,
checks and jobs that need it, so one plan feeds several outputs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tunestar.plans import star
from tunestar.sources import RawSources


class StarBuild:
    def __init__(self, records: DataFrame, events: DataFrame):
        self.records = records
        self.events = events

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "StarBuild":
        raw = RawSources.from_folder(spark, folder)
        return cls(raw.records, raw.events)

    @property
    def spark(self) -> SparkSession:
        return self.events.sparkSession

    @cached_property
    def songs(self) -> DataFrame:
        return star.dim_songs(self.records)

    @cached_property
    def artists(self) -> DataFrame:
        return star.dim_artists(self.records)

    @cached_property
    def time(self) -> DataFrame:
        return star.dim_time(self.events)

    @cached_property
    def users(self) -> DataFrame:
        return star.dim_users(self.events)

    @cached_property
    def plays(self) -> DataFrame:
        """Plays shaped for the fact join (see :func:`star.staged_plays`)."""
        return star.staged_plays(self.events)

    @cached_property
    def matches(self) -> star.PlayMatches:
        return star.PlayMatches(self.plays, self.songs, self.artists)

    def fact_rows(self) -> DataFrame:
        """Unnumbered fact rows (lazy)."""
        return self.matches.fact_rows()

    def songplays(self, stage=None) -> DataFrame:
        """Numbered fact rows; stages the rows once to number them."""
        return star.number_facts(self.matches, stage=stage)
