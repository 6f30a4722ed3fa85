"""Small hand-made inputs with known answers.

The names, titles and user agents below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunestar.schemas import LOG_EVENT_SCHEMA, SONG_RECORD_SCHEMA

T0 = 1541106106796  # 2018-11-01 21:01:46.796, Thursday, ISO week 44
T1 = 1543109954796  # 2018-11-25 01:39:14.796, Sunday, ISO week 47
T2 = 1546214400000  # 2018-12-31 00:00:00.000, Monday, ISO week 1 of 2019, calendar year 2018

# (line, song_id, title, duration, year, artist_id, artist_name, location, lat, lon)
SONG_ROWS = [
    (1, "S1", "Intro", 100.0, 0, "A1", "Alpha", "Old Town", None, None),
    (2, "S2", "Intro", 200.0, 1999, "A2", "Beta", "", None, None),
    (3, "S3", "Draft", 150.0, 0, "A9", "Gone", "", None, None),
    (4, "S3", "Don't Stop", 150.0, 2004, "A1", "Alpha", "New Town", 35.1, -90.0),
    (5, "S4", "Echo", 300.0, 0, "A3", "Beta", "", None, None),
]

# (line, ts, page, userId, first, last, gender, level, song, artist, length)
EVENT_ROWS = [
    (1, T2, "NextSong", "1", "Ann", "Lee", "F", "free", "Intro", "Alpha", 100.0),
    (2, T1, "NextSong", "1", "Ann", "Lee", "F", "paid", "Intro", "Alpha", 150.0),
    (3, T1, "NextSong", "2", "Bo", "Kim", "M", "free", "Echo", "Beta", 300.0),
    (4, T1, "NextSong", "2", "Bo", "Kim", "M", "free", "Echo", "Nobody", 300.5),
    (5, T0, "NextSong", "1", "Ann", "Lee", "F", "paid", "Don't Stop", "Alpha", 150.0),
    (6, T0, "NextSong", "3", "Cy", None, "F", "free", "Unknown", "Alpha", 10.0),
    (7, T2, "Home", "2", "Bo", "Kim", "M", "paid", None, None, None),
    (8, T2, "Home", "", None, None, None, "free", None, None, None),
]


def song_records(spark: SparkSession, rows=SONG_ROWS, src_file: str = "song_data/A/B/C/x.json") -> DataFrame:
    data = [
        (src_file, line, 1, aid, lat, lon, loc, name, sid, title, dur, year)
        for (line, sid, title, dur, year, aid, name, loc, lat, lon) in rows
    ]
    return spark.createDataFrame(data, SONG_RECORD_SCHEMA)


def log_events(spark: SparkSession, rows=EVENT_ROWS, src_file: str = "log_data/2018/11/2018-11-01-events.json") -> DataFrame:
    data = [
        (
            src_file,
            line,
            artist,
            "Logged In" if uid else "Logged Out",
            first,
            gender,
            line - 1,
            last,
            length,
            level,
            "X",
            "PUT",
            page,
            None,
            1,
            song,
            200,
            ts,
            "ua",
            uid,
        )
        for (line, ts, page, uid, first, last, gender, level, song, artist, length) in rows
    ]
    return spark.createDataFrame(data, LOG_EVENT_SCHEMA)
