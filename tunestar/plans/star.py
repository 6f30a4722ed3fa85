"""Build the five star tables from the raw catalog records and log events.

* ``songs``     -- last catalog record per ``song_id`` in arrival order.
* ``artists``   -- from the records ``songs`` keeps: last per ``artist_id``.
* ``time``      -- one row per distinct play instant with its UTC parts.
* ``users``     -- last complete play row per user in arrival order.
* ``songplays`` -- every play joined to *all* songs with its title and enough
  duration and to *all* artists with its name (see :class:`PlayMatches`).

Plays are log events whose ``page`` is exactly ``NextSong``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions import epoch_ms_to_timestamp, is_play, time_parts, user_id_from_text
from tunestar.operators import dense_ids, keep_last
from tunestar.operators.staging import Stage
from tunestar.schemas import ARRIVAL_ORDER, ARTISTS, SONGPLAYS, SONGS, TIME, USERS

USER_FIELDS = ("userId", "firstName", "lastName", "gender", "level")


def plays(events: DataFrame) -> DataFrame:
    """Play events: page exactly ``NextSong``."""
    return events.where(is_play("page"))


# Record fields the songs and artists dimensions use. Both dimensions derive
# from one projection of the kept records, so a plan that needs both computes
# (and shuffles) the kept records once; fields left out are never read.
KEPT_RECORD_FIELDS = (
    "song_id",
    "title",
    "artist_id",
    "year",
    "duration",
    "artist_name",
    "artist_location",
    "artist_latitude",
    "artist_longitude",
)


def kept_song_records(records: DataFrame) -> DataFrame:
    """The last catalog record of each non-null ``song_id``, arrival position
    and the fields of :data:`KEPT_RECORD_FIELDS` kept."""
    fields = records.select(*ARRIVAL_ORDER, *KEPT_RECORD_FIELDS)
    return keep_last(fields.where(F.col("song_id").isNotNull()), ["song_id"])


def dim_songs(records: DataFrame) -> DataFrame:
    """``songs``: one row per ``song_id`` from its last record, values unchanged."""
    return kept_song_records(records).select(*SONGS.fieldNames())


def dim_artists(records: DataFrame) -> DataFrame:
    """``artists``: among the records ``songs`` keeps, the last per ``artist_id``.

    An artist seen only on superseded song records is absent.
    """
    kept = kept_song_records(records).where(F.col("artist_id").isNotNull())
    cols = kept.select(
        *ARRIVAL_ORDER,
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    return keep_last(cols, ["artist_id"]).select(*ARTISTS.fieldNames())


def with_time_parts(instants: DataFrame, ts: str = "start_time") -> DataFrame:
    return instants.select(F.col(ts).alias("start_time"), *time_parts(ts))


def dim_time(events: DataFrame) -> DataFrame:
    """``time``: distinct play instants (ts not null) with their UTC parts."""
    instants = (
        plays(events)
        .where(F.col("ts").isNotNull())
        .select(epoch_ms_to_timestamp("ts").alias("start_time"))
        .distinct()
    )
    return with_time_parts(instants).select(*TIME.fieldNames())


def complete_user_rows(events: DataFrame) -> DataFrame:
    """Play rows with all five user fields present and a non-empty user id,
    before the id is converted (arrival position kept)."""
    rows = plays(events).select(*ARRIVAL_ORDER, *USER_FIELDS)
    return rows.dropna(how="any", subset=list(USER_FIELDS)).where(F.col("userId") != "")


def user_rows(events: DataFrame) -> DataFrame:
    """Complete play rows with ``user_id`` as a 64-bit integer.

    A user id that is not a decimal integer fails the job with an error that
    names it, so no users are written from such input.
    """
    rows = complete_user_rows(events)
    converted = user_id_from_text("userId")
    checked = F.when(
        converted.isNull(),
        F.raise_error(F.concat(F.lit("user id is not an integer: "), F.col("userId"))),
    ).otherwise(converted)
    return rows.select(
        *ARRIVAL_ORDER,
        checked.cast("long").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def dim_users(events: DataFrame) -> DataFrame:
    """``users``: per user, the last complete play row in arrival order."""
    return keep_last(user_rows(events), ["user_id"]).select(*USERS.fieldNames())


PLAY_FIELDS = ("ts", "userId", "firstName", "lastName", "gender", "level", "song", "artist", "length", "sessionId", "location", "userAgent")


def load_fields(events: DataFrame) -> DataFrame:
    """What a load needs of the log: every line's position and page, and the fields of plays."""
    return events.select(*ARRIVAL_ORDER, "page", *[F.when(is_play("page"), F.col(c)).alias(c) for c in PLAY_FIELDS])


def staged_plays(events: DataFrame) -> DataFrame:
    """Plays shaped for the fact join, arrival position kept.

    ``user_id`` is null when the text id is not a decimal integer; the load
    checks report such rows before anything is written.
    """
    return plays(events).select(
        *ARRIVAL_ORDER,
        epoch_ms_to_timestamp("ts").alias("start_time"),
        user_id_from_text("userId").alias("user_id"),
        "level",
        "song",
        "artist",
        F.col("sessionId").cast("string").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "length",
    )


class PlayMatches:
    """Which songs and artists each play matches.

    A play matches every song whose ``title`` equals its ``song`` and whose
    ``duration`` is at least its ``length``, and, independently, every artist
    whose ``name`` equals its ``artist``; nulls never match. It yields
    ``max(1, S) * max(1, A)`` fact rows.

    Reports that only count fact rows use the *factors*, S per (song, length)
    and A per artist text, and never list the matches.
    """

    def __init__(self, play_rows: DataFrame, songs: DataFrame, artists: DataFrame):
        self.plays = play_rows
        self.songs = songs
        self.artists = artists

    def song_keys(self) -> DataFrame:
        """The distinct non-null (song, length) pairs of the plays."""
        return self.plays.select("song", "length").dropna().distinct()

    def song_matches(self) -> DataFrame:
        """(song, length, song_id) for every matching song of each key."""
        songs = self.songs.select(F.col("title").alias("song"), "song_id", "duration")
        return (
            self.song_keys()
            .join(songs, "song")
            .where(F.col("length") <= F.col("duration"))
            .select("song", "length", "song_id")
        )

    def artist_matches(self) -> DataFrame:
        """(artist, artist_id) for every named artist."""
        return self.artists.select(F.col("name").alias("artist"), "artist_id").where(F.col("artist").isNotNull())

    def song_factors(self) -> DataFrame:
        """(song, length, songs): number of matching songs, for matched keys.

        Per title, songs are counted along the falling durations; a length's
        number is the count reached there, so no (length, song) pair is listed.
        """
        durations = (
            self.songs.select(F.col("title").alias("song"), F.col("duration").alias("length"))
            .dropna()
            .select("song", "length", F.lit(1).alias("songs"), F.lit(False).alias("asked"))
        )
        asked = self.song_keys().select("song", "length", F.lit(0).alias("songs"), F.lit(True).alias("asked"))
        steps = durations.unionByName(asked).groupBy("song", "length").agg(
            F.sum("songs").alias("songs"), F.max("asked").alias("asked")
        )
        longest_first = (
            Window.partitionBy("song").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, 0)
        )
        reached = steps.withColumn("songs", F.sum("songs").over(longest_first))
        return reached.where(F.col("asked") & (F.col("songs") > 0)).select("song", "length", "songs")

    def artist_factors(self) -> DataFrame:
        """(artist, artists): number of artists of each name."""
        return self.artist_matches().groupBy("artist").agg(F.count("*").alias("artists"))

    def counted(self, *keys: str | F.Column) -> DataFrame:
        """Plays grouped by ``keys`` plus the match key, with their line count
        and the number of songs and artists each matches (0 when none).

        Pre-aggregating before the join keeps the join input to one row per
        distinct (keys, song, length, artist) instead of one per play.
        """
        grouped = self.plays.groupBy(*keys, "song", "length", "artist").agg(
            F.count("*").alias("lines")
        )
        joined = grouped.join(self.song_factors(), ["song", "length"], "left").join(
            self.artist_factors(), "artist", "left"
        )
        return joined.select(
            *[c for c in grouped.columns],
            F.coalesce("songs", F.lit(0)).alias("songs"),
            F.coalesce("artists", F.lit(0)).alias("artists"),
        )

    @staticmethod
    def fanout() -> F.Column:
        """Fact rows per play: max(1, S) * max(1, A)."""
        return F.greatest(F.col("songs"), F.lit(1)) * F.greatest(F.col("artists"), F.lit(1))

    def fact_rows(self) -> DataFrame:
        """Fact rows without ``songplay_id``, arrival position kept.

        Two left joins that read the plays once. The plays of a hit song or a
        prolific artist are split over several tasks by adaptive execution.
        """
        songs = self.songs.select("title", "song_id", "duration")
        heard = (F.col("song") == F.col("title")) & (F.col("length") <= F.col("duration"))
        with_artist = self.plays.join(songs, heard, "left").join(self.artist_matches(), "artist", "left")
        return with_artist.select(
            *ARRIVAL_ORDER,
            "start_time",
            "user_id",
            "level",
            "song_id",
            "artist_id",
            "session_id",
            "location",
            "user_agent",
        )

    def matched_plays(self, stage: Stage) -> DataFrame:
        """One row per play with all its matches, for :func:`number_facts`:
        ``songs`` and ``artists`` are sorted lists, null or empty when none match.

        The catalog is grouped by title and by name first and stored in ``stage``.
        Each task holds its share of it and streams the plays past, so plays are
        not sorted for the joins, and those of a hit song can be split over tasks.
        """
        titles = self.songs.where(F.col("title").isNotNull()).groupBy(F.col("title").alias("song")).agg(
            F.sort_array(F.collect_list(F.struct("song_id", "duration"))).alias("titled"))
        names = self.artist_matches().groupBy("artist").agg(F.sort_array(F.collect_list(F.struct("artist_id"))).alias("artists"))
        titles, names = stage.put(titles, "titles").hint("shuffle_hash"), stage.put(names, "names").hint("shuffle_hash")
        long_enough = F.filter("titled", lambda song: F.col("length") <= song["duration"])
        return self.plays.join(names, "artist", "left").join(titles, "song", "left").select(
            *ARRIVAL_ORDER, "start_time", "user_id", "level", "session_id", "location", "user_agent",
            F.transform(long_enough, lambda song: song["song_id"]).alias("songs"), "artists")


def fact_rows(events: DataFrame, records: DataFrame) -> DataFrame:
    """All ``songplays`` rows for one load, unnumbered, arrival position kept."""
    return PlayMatches(staged_plays(events), dim_songs(records), dim_artists(records)).fact_rows()


def number_facts(matches: PlayMatches, start: int | F.Column = 1, stage: Stage | None = None) -> DataFrame:
    """``songplays``: the facts with dense ids from ``start``, by arrival of the play, then song and artist id.

    Plays are sorted before their matches are listed, so the facts, of which a
    shared title can give thousands per play, are never shuffled or sorted. Copies of
    a play are listed together, which keeps equal facts next to each other.
    """
    stage = stage or Stage(matches.plays.sparkSession, "facts")
    plays = matches.matched_plays(stage).repartitionByRange(*ARRIVAL_ORDER)
    same = Window.partitionBy(*plays.columns)
    counted = plays.withColumns({"copies": F.count("*").over(same), "copy": F.row_number().over(same.orderBy(*ARRIVAL_ORDER))})
    facts = counted.where("copy = 1").select("*", F.explode_outer("songs").alias("song_id"))
    facts = facts.select("*", F.explode_outer("artists").alias("named")).select("*", F.col("named.artist_id").alias("artist_id"))
    facts = facts.select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("nth"))
    columns = [c for c in SONGPLAYS.fieldNames() if c != "songplay_id"]
    return dense_ids(facts.select(*columns), "songplay_id", start=start, stage=stage).select(*SONGPLAYS.fieldNames())


def fact_songplays(events: DataFrame, records: DataFrame, stage: Stage | None = None) -> DataFrame:
    """``songplays``: fact rows numbered 1..N in arrival order."""
    return number_facts(PlayMatches(staged_plays(events), dim_songs(records), dim_artists(records)), stage=stage)
