"""Listening reports against SQL or brute force, and checks of a stored star with faults."""

import collections
import datetime
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_root
from tunestar import jobs
from tunestar.operators.components import connected_components
from tunestar.plans import listening


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_equal_sql(spark, folder):
    source = os.path.join(data_root(), folder)
    assert_same(jobs.song_skips(spark, source), source, listening.SONG_SKIPS_SQL)
    assert_same(jobs.plays_by_state(spark, source), source, listening.PLAYS_BY_STATE_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_weekly_chart_equals_sql(spark, folder):
    source = os.path.join(data_root(), folder)
    assert_same(jobs.weekly_song_chart(spark, source), source, listening.WEEKLY_SONG_CHART_SQL)


def test_weekly_chart_over_a_gap(spark):
    """A song that leaves the chart for a week and comes back; plays made up for the test."""
    monday, week = 1_704_067_200_000, 7 * 86_400_000
    plays = [(0, "A", 3), (0, "B", 2), (1, "B", 1), (2, "A", 1), (2, "B", 2), (3, "A", 1), (3, None, 9)]
    rows = [("NextSong", s, "X", monday + w * week + i, i, 1, "5", "f", 100 * w + i) for w, s, n in plays for i in range(n)]
    rows = [(*r[:4], k, *r[5:8], k) for k, r in enumerate(rows)]
    again = [("NextSong", "other name", "X", *rows[0][3:7], "later", 1)]
    events = spark.createDataFrame(rows + again, "page string, song string, artist string, ts long, itemInSession int, sessionId int, userId string, src_file string, src_line int")
    found = [tuple(r)[1:3] + tuple(r)[4:] for r in listening.weekly_song_chart(events).orderBy("week_start", "rank").collect()]
    assert found == [(1, "A", 3, None, 1, 1), (2, "B", 2, None, 2, 1), (1, "B", 1, 2, 1, 2), (1, "B", 2, 1, 1, 3), (2, "A", 1, None, 1, 2), (1, "A", 1, 2, 1, 3)]


def test_peak_sessions_equal_brute_force(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/listen_log.parquet").select("sessionId", "ts").collect()
    spans = collections.defaultdict(list)
    for r in lines:
        spans[r.sessionId].append(r.ts)
    spans = [(min(t), max(t)) for t in spans.values()]
    day = 86_400_000
    expected = {}
    for d in {r.ts // day for r in lines}:
        starts = sorted({max(a, d * day) for a, b in spans if a < (d + 1) * day and b >= d * day})
        counts = [(-sum(a <= t <= b for a, b in spans), t) for t in starts]
        most, at = min(counts)
        expected[d] = (-most, datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=at))
    rows = jobs.peak_concurrent_sessions(spark, small_dir).collect()
    assert {(r.event_date - datetime.date(1970, 1, 1)).days: (r.peak_sessions, r.peak_at) for r in rows} == expected


def test_unresolved_songs(spark):
    """Songs, artists and plays made up for the test."""
    events = [("NextSong", "Blue  sky", "The band", 10.0), ("NextSong", "Blue  sky", "The band", 10.0), ("NextSong", "Red", "X", 99.0), ("NextSong", "Red", "X", 1.0), ("NextSong", None, "X", 1.0), ("Home", None, None, None)]
    events = spark.createDataFrame(events, "page string, song string, artist string, length double")
    songs = spark.createDataFrame([("S2", "blue sky", "A", 50.0), ("S1", "Blue Sky ", "A", 50.0), ("S3", "Red", "B", 50.0)], "song_id string, title string, artist_id string, duration double")
    artists = spark.createDataFrame([("A", "THE BAND"), ("B", "Y")], "artist_id string, name string")
    rows = {tuple(r) for r in listening.unresolved_songs(events, songs, artists).collect()}
    assert rows == {("Blue  sky", "The band", 2, "S1"), ("Red", "X", 1, None), (None, "X", 1, None)}


def test_stored_star_checks(spark, small_dir):
    rows = jobs.check_stored_star(spark, small_dir).collect()
    assert collections.Counter(r.rule for r in rows) == {"primary_key": 5, "not_null": 8, "reference": 5, "resolved": 1}
    assert all(r.violations == 0 for r in rows if r.rule in ("primary_key", "not_null", "resolved"))
    missing = next(r.violations for r in rows if (r.table_name, r.column_name, r.rule) == ("songplays", "start_time", "reference"))
    plays, times = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("known_plays", "known_times"))
    assert missing == plays.join(times, "start_time", "left_anti").count()


def test_long_chain_is_one_component(spark):
    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert connected_components(chain, "a", "b").agg(F.count("*"), F.max("label")).first()[:] == (1001, 0)


@pytest.mark.parametrize("block", [3, 500])
def test_songs_heard_together_at_any_block_size(spark, small_dir, monkeypatch, block):
    monkeypatch.setattr(listening, "SESSION_BLOCK", block)
    assert_same(jobs.songs_heard_together(spark, small_dir), small_dir, listening.SONGS_HEARD_TOGETHER_SQL)


def test_song_pairs_are_counted_and_ranked_without_being_shuffled(spark, small_dir, monkeypatch):
    monkeypatch.setattr(listening, "PAIRS_PER_TASK", 1000)
    found = jobs.songs_heard_together(spark, small_dir)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Aggregate\(keys=\[a#\d+L?, b#\d+L?\]", plan)
    assert not re.search(r"hashpartitioning\(a#\d+L?, b#", plan) and len(re.findall(r"hashpartitioning\(a#", plan)) == 1
    assert_same(found, small_dir, listening.SONGS_HEARD_TOGETHER_SQL)
