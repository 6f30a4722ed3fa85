"""Schemas of the raw inputs and of the five star tables.

Raw inputs keep the field names the clients send. Each raw record also carries
its arrival position: ``src_file`` (path of the file it came in) and
``src_line`` (1-based line in that file). Ascending ``(src_file, src_line)`` is
*arrival order*, the order that "keep the last record" and "keep the first
record" refer to.
"""

from __future__ import annotations

from pyspark.sql import types as T

ARRIVAL_ORDER = ("src_file", "src_line")

SONG_RECORD_FIELDS = T.StructType(
    [
        T.StructField("num_songs", T.IntegerType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_longitude", T.DoubleType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
    ]
)

LOG_EVENT_FIELDS = T.StructType(
    [
        T.StructField("artist", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("itemInSession", T.IntegerType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("registration", T.DoubleType()),
        T.StructField("sessionId", T.LongType()),
        T.StructField("song", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("userId", T.StringType()),
    ]
)

_POSITION = [
    T.StructField("src_file", T.StringType()),
    T.StructField("src_line", T.IntegerType()),
]

SONG_RECORD_SCHEMA = T.StructType(_POSITION + list(SONG_RECORD_FIELDS.fields))
LOG_EVENT_SCHEMA = T.StructType(_POSITION + list(LOG_EVENT_FIELDS.fields))

# The page value that marks a play; matched exactly (case and spaces count).
PLAY_PAGE = "NextSong"


def _star(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


SONGPLAYS = _star(
    ("songplay_id", T.LongType()),
    ("start_time", T.TimestampNTZType()),
    ("user_id", T.LongType()),
    ("level", T.StringType()),
    ("song_id", T.StringType()),
    ("artist_id", T.StringType()),
    ("session_id", T.StringType()),
    ("location", T.StringType()),
    ("user_agent", T.StringType()),
)
USERS = _star(
    ("user_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("gender", T.StringType()),
    ("level", T.StringType()),
)
SONGS = _star(
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("artist_id", T.StringType()),
    ("year", T.IntegerType()),
    ("duration", T.DoubleType()),
)
ARTISTS = _star(
    ("artist_id", T.StringType()),
    ("name", T.StringType()),
    ("location", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
)
TIME = _star(
    ("start_time", T.TimestampNTZType()),
    ("hour", T.IntegerType()),
    ("day", T.IntegerType()),
    ("week", T.IntegerType()),
    ("month", T.IntegerType()),
    ("year", T.IntegerType()),
    ("weekday", T.IntegerType()),
)

# Star tables in the order they are created, with their declared schema,
# primary key and NOT NULL columns (the key is implicitly not null too).
STAR_TABLES: dict[str, T.StructType] = {
    "songplays": SONGPLAYS,
    "users": USERS,
    "songs": SONGS,
    "artists": ARTISTS,
    "time": TIME,
}
PRIMARY_KEYS: dict[str, str] = {
    "songs": "song_id",
    "artists": "artist_id",
    "time": "start_time",
    "users": "user_id",
    "songplays": "songplay_id",
}
NOT_NULL: dict[str, tuple[str, ...]] = {
    "songplays": ("start_time", "user_id"),
    "users": ("first_name", "last_name"),
    "songs": ("title", "artist_id", "duration"),
    "artists": ("name",),
    "time": (),
}

# Log lines whose facts are stored.
LOADED_LINES = _star(("src_file", T.StringType()), ("src_line", T.IntegerType()))

# Source groups: each is validated and written as a whole.
CATALOG_TABLES = ("songs", "artists")
LOG_TABLES = ("time", "users", "songplays")


def ddl(schema: T.StructType) -> str:
    """Column list of ``schema`` as Spark SQL DDL text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
