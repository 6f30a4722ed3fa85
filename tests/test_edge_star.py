"""The star and its reports on a hand-made load with known answers."""

import datetime

import pytest

from tests import fixtures as fx
from tunestar.plans import reports
from tunestar.plans.build import StarBuild


@pytest.fixture(scope="module")
def build(spark):
    return StarBuild(fx.song_records(spark), fx.log_events(spark))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def key(row):
    return tuple("" if v is None else v for v in row)


def rows_with_nulls(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=key)


def test_songs_keep_last_record(build):
    got = rows(build.songs, "song_id", "title", "year")
    assert got == [("S1", "Intro", 0), ("S2", "Intro", 1999), ("S3", "Don't Stop", 2004), ("S4", "Echo", 0)]


def test_artists_come_from_kept_records_only(build):
    got = rows(build.artists, "artist_id", "name", "location", "latitude")
    assert got == [("A1", "Alpha", "New Town", 35.1), ("A2", "Beta", "", None), ("A3", "Beta", "", None)]


def test_time_parts_iso_week_and_monday_zero(build):
    got = rows(build.time, "start_time", "hour", "day", "week", "month", "year", "weekday")
    assert got == [
        (datetime.datetime(2018, 11, 1, 21, 1, 46, 796000), 21, 1, 44, 11, 2018, 3),
        (datetime.datetime(2018, 11, 25, 1, 39, 14, 796000), 1, 25, 47, 11, 2018, 6),
        (datetime.datetime(2018, 12, 31, 0, 0), 0, 31, 1, 12, 2018, 0),
    ]


def test_time_does_not_depend_on_session_zone(spark, build):
    before = rows(build.time, "start_time", "hour")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = rows(StarBuild(build.records, build.events).time, "start_time", "hour")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_users_last_arrival_not_latest_time(build):
    assert rows(build.users, "user_id", "level") == [(1, "paid"), (2, "free")]


def test_fact_fanout(build):
    got = rows_with_nulls(build.fact_rows(), "src_line", "song_id", "artist_id")
    assert sorted(got, key=key) == sorted(
        [
            (1, "S1", "A1"),
            (1, "S2", "A1"),
            (2, "S2", "A1"),
            (3, "S4", "A2"),
            (3, "S4", "A3"),
            (4, None, None),
            (5, "S3", "A1"),
            (6, None, "A1"),
        ],
        key=key,
    )


def test_songplay_ids_dense(build):
    ids = sorted(r.songplay_id for r in build.songplays().collect())
    assert ids == list(range(1, 9))


def test_most_active_users_join_on_level(build):
    got = [(r.full_name, r.plays) for r in reports.most_active_users(build).collect()]
    assert got == [("Bo Kim", 3), ("Ann Lee", 2)]


def test_plays_by_weekday(build):
    got = [(r.weekday, r.plays) for r in reports.plays_by_weekday(build).collect()]
    assert got == [(6, 4), (0, 2), (3, 2)]


def test_top_hours(build):
    got = [(r.hour, r.plays) for r in reports.top_hours(build).collect()]
    assert got == [(1, 4), (0, 2), (21, 2)]


def test_users_by_gender(build):
    assert rows(reports.users_by_gender(build), "gender", "users") == [("F", 1), ("M", 1)]


def test_lookup_song_exact(build):
    got = rows(reports.lookup_song_exact(build), "src_line", "song_id")
    assert got == [(1, "S1"), (3, "S4"), (5, "S3")]


def test_fanout_report_sums_to_fact_rows(build):
    got = rows(reports.fanout_report(build), "facts_per_play", "plays")
    assert got == [(1, 4), (2, 2)]
    assert sum(f * p for f, p in got) == build.fact_rows().count()


def test_match_outcomes(build):
    got = rows(reports.match_outcomes(build), "song_matched", "artist_matched", "plays")
    assert got == [(False, False, 1), (False, True, 1), (True, True, 4)]


def test_non_integer_user_id_stops_users(spark):
    # A made-up play whose user id is not a number.
    bad = fx.EVENT_ROWS + [(9, fx.T0, "NextSong", "x7", "Ed", "Ng", "M", "free", "Echo", "Beta", 1.0)]
    build = StarBuild(fx.song_records(spark), fx.log_events(spark, bad))
    with pytest.raises(Exception, match="not an integer"):
        build.users.collect()


def test_plays_of_a_hit_song_are_split_over_tasks(spark):
    """Adaptive execution splits a song that holds most plays, without changing the rows."""
    from pyspark.sql import functions as F

    from tunestar.plans import star

    plays = spark.range(0, 40_000, 1, 8).select(
        F.lit("f").alias("src_file"), F.col("id").cast("int").alias("src_line"),
        F.lit(None).cast("timestamp").alias("start_time"), F.col("id").alias("user_id"), F.lit("free").alias("level"),
        F.when(F.col("id") % 10 < 8, "hit").otherwise(F.col("id").cast("string")).alias("song"),
        F.col("id").cast("string").alias("artist"), F.lit("1").alias("session_id"), F.lit("x").alias("location"),
        F.sha2(F.col("id").cast("string"), 256).alias("user_agent"), F.lit(1.0).alias("length"),
    )
    songs = spark.createDataFrame([("S1", "hit", 2.0), ("S2", "hit", 0.5)], "song_id string, title string, duration double")
    artists = spark.createDataFrame([], "artist_id string, name string")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = star.PlayMatches(plays, songs, artists).fact_rows()
        found = rows.collect()
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert "skew=true" in plan
    assert len(found) == 40_000 and sum(r.song_id == "S1" for r in found) == 32_000


def test_facts_are_numbered_without_being_sorted(spark):
    """Only plays are sorted, however many songs share a title; ids follow arrival, song and artist."""
    from tunestar.plans import star

    play = "src_file string, src_line int, start_time timestamp_ntz, user_id long, level string, song string, artist string, session_id string, location string, user_agent string, length double"
    row = lambda line, song, artist, length: ("f", line, None, line, "free", song, artist, "1", "x", "y", length)
    plays = spark.createDataFrame(
        [row(2, "Intro", "Duo", 1.0), row(1, "Intro", None, 2.0), row(3, None, "Duo", 1.0), row(1, "Intro", None, 2.0), row(4, "Intro", "Solo", 9.0)], play)
    songs = spark.createDataFrame([("S3", "Intro", 2.0), ("S1", "Intro", 3.0), ("S2", "Intro", 1.5), ("S4", "Intro", None)], "song_id string, title string, duration double")
    artists = spark.createDataFrame([("B", "Duo"), ("A", "Duo"), ("C", None)], "artist_id string, name string")
    matches = star.PlayMatches(plays, songs, artists)
    got = [(r.songplay_id, r.user_id, r.song_id, r.artist_id) for r in star.number_facts(matches, start=5).orderBy("songplay_id").collect()]
    expected = [(1, "S1", None)] * 2 + [(1, "S3", None)] * 2 + [(2, s, a) for s in ("S1", "S2", "S3") for a in "AB"] + [(3, None, "A"), (3, None, "B"), (4, None, None)]
    assert got == [(n, *r) for n, r in enumerate(expected, 5)]


def test_a_shared_title_is_not_repeated_before_the_sort(spark):
    from tunestar.operators.staging import Stage
    from tunestar.plans import star

    build = StarBuild(fx.song_records(spark), fx.log_events(spark, fx.EVENT_ROWS))
    matched = build.matches.matched_plays(Stage(spark, "matched"))
    assert matched.count() == build.plays.count() < build.fact_rows().count()


def test_song_factors_count_what_the_matches_list(build):
    listed = build.matches.song_matches().groupBy("song", "length").count()
    assert rows(listed, "song", "length", "count") == rows(build.matches.song_factors(), "song", "length", "songs")
