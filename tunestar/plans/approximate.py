"""Approximate reports: bounded memory, one pass where possible.

* distinct counts use HyperLogLog sketches, which stay small for few values and
  count those exactly;
* quantiles use ``percentile_approx`` (Greenwald-Khanna) with a stated accuracy;
* heavy hitters come from one grouped count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.functions import user_id_from_text, utc_date
from tunestar.plans import reports
from tunestar.plans.star import plays

# Binary logarithm of a sketch's registers: its standard error is about 0.65%
# (daily listeners, 5% promised) and 0.2% (distinct songs, 2% promised).
DAILY_LISTENERS_REGISTERS = 14
DISTINCT_PAIRS_REGISTERS = 17
QUANTILE_ACCURACY = 100_000


def _distinct(values: Column, registers: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(values, F.lit(registers))).cast("double")


def approx_daily_listeners(events: DataFrame) -> DataFrame:
    """Estimated distinct listening users per UTC date."""
    daily = reports.listening_plays(events).groupBy(utc_date("ts").alias("play_date"))
    return daily.agg(_distinct(user_id_from_text("userId"), DAILY_LISTENERS_REGISTERS).alias("users_estimate"))


def approx_distinct_songs_played(events: DataFrame) -> DataFrame:
    """Estimated number of distinct (song, artist) texts played."""
    pairs = plays(events).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    return pairs.agg(_distinct(F.xxhash64("song", "artist"), DISTINCT_PAIRS_REGISTERS).alias("distinct_estimate"))


def approx_session_length_quantiles(events: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of events per (session, user)."""
    sessions = reports.session_summary(events)
    qs = [0.5, 0.9, 0.99]
    est = sessions.agg(
        F.percentile_approx("events", qs, QUANTILE_ACCURACY).alias("v")
    )
    return est.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("events"))
        ).alias("z")
    ).select(F.col("z.quantile").cast("double").alias("quantile"), F.col("z.events").cast("long").alias("events"))


def approx_top_songs(events: DataFrame, share: float = 0.01) -> DataFrame:
    """(song, artist) texts with at least ``share`` of all plays, with counts.

    One grouped count, reduced before the shuffle; the counts are exact.
    """
    p = plays(events).select("song", "artist")
    counted = p.dropna().groupBy("song", "artist").agg(F.count("*").alias("c"))
    return counted.where(F.col("c") >= F.lit(share * p.count())).select("song", "artist", F.col("c").cast("double").alias("plays_estimate"))
