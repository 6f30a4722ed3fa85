"""Listening reports over one load's star.

Reports that count *fact rows* never build the fan-out rows: each play's
number of fact rows is ``max(1, S) * max(1, A)`` (see
:class:`tunestar.plans.star.PlayMatches`), so a report groups the plays by its
keys plus the match key (a map-side pre-aggregation), attaches the per-key
song and artist counts, and sums ``lines * fanout``. Joining the facts to the
``time`` dimension on ``start_time`` is replaced by computing the same parts
from ``start_time``: the dimension holds exactly the facts' instants, so the
join neither drops nor repeats a fact with a non-null time.

Top-k reports order by the count and then by the grouping keys (ascending,
nulls last), so ties are resolved the same way every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions import (
    epoch_ms_to_timestamp,
    full_name,
    is_decimal_integer,
    is_play,
    play_natural_key,
    user_id_from_text,
    utc_date,
)
from tunestar.operators import keep_first, top_k
from tunestar.plans.build import StarBuild
from tunestar.plans.star import PlayMatches, plays
from tunestar.schemas import ARRIVAL_ORDER, LOG_EVENT_FIELDS, PRIMARY_KEYS



def _fact_counts(build: StarBuild, *keys: Column | str, timed: bool = False) -> DataFrame:
    """Fact rows per ``keys`` (fan-out and repeated plays included)."""
    counted = build.matches.counted(*keys)
    if timed:
        counted = counted.where(F.col("__has_time"))
    names = [c for c in counted.columns if c not in ("song", "length", "artist", "lines", "songs", "artists", "__has_time")]
    return counted.groupBy(*names).agg(F.sum(F.col("lines") * PlayMatches.fanout()).alias("plays"))


def _timed_parts(build: StarBuild, *parts: Column) -> list[Column]:
    """Time parts of the fact's ``start_time`` plus a flag for a non-null time."""
    return [*parts, F.col("start_time").isNotNull().alias("__has_time")]


# ---------------------------------------------------------------- top users


def _active_users(build: StarBuild, join_keys: list[str]) -> DataFrame:
    per_user = _fact_counts(build, "user_id", "level", "location").where(
        F.col("user_id").isNotNull()
    )
    if join_keys == ["user_id"]:
        per_user = per_user.groupBy("user_id", "location").agg(F.sum("plays").alias("plays"))
    users = build.users.select(
        *join_keys,
        full_name("first_name", "last_name").alias("full_name"),
        "gender",
    )
    joined = per_user.join(users, join_keys)
    grouped = joined.groupBy("user_id", "full_name", "gender", "location").agg(
        F.sum("plays").alias("plays")
    )
    order = [
        F.desc("plays"),
        F.asc_nulls_last("user_id"),
        F.asc_nulls_last("full_name"),
        F.asc_nulls_last("gender"),
        F.asc_nulls_last("location"),
    ]
    return top_k(grouped, order, 10).select(
        "user_id", "full_name", "gender", "location", F.col("plays").cast("long")
    )


def most_active_users(build: StarBuild) -> DataFrame:
    """Top ten (user, play location) groups by fact rows, counting only facts
    made at the user's stored level (facts join users on user_id *and* level)."""
    return _active_users(build, ["user_id", "level"])


def most_active_users_any_level(build: StarBuild) -> DataFrame:
    """As :func:`most_active_users`, joining facts to users on user_id alone."""
    return _active_users(build, ["user_id"])


# ------------------------------------------------------------ time reports


def plays_by_weekday(build: StarBuild) -> DataFrame:
    """Fact rows per weekday (Monday = 0), busiest first."""
    counts = _fact_counts(
        build, *_timed_parts(build, F.weekday("start_time").alias("weekday")), timed=True
    )
    return counts.select("weekday", F.col("plays").cast("long")).orderBy(
        F.desc("plays"), F.asc("weekday")
    )


def top_hours(build: StarBuild) -> DataFrame:
    """The ten UTC hours of the day with the most fact rows."""
    counts = _fact_counts(
        build, *_timed_parts(build, F.hour("start_time").alias("hour")), timed=True
    )
    return top_k(counts, [F.desc("plays"), F.asc("hour")], 10).select(
        "hour", F.col("plays").cast("long")
    )


def weekday_hour_grid(build: StarBuild) -> DataFrame:
    """Fact rows per (weekday, hour): the grid behind the two reports above."""
    counts = _fact_counts(
        build,
        *_timed_parts(
            build,
            F.weekday("start_time").alias("weekday"),
            F.hour("start_time").alias("hour"),
        ),
        timed=True,
    )
    return counts.select("weekday", "hour", F.col("plays").cast("long"))


def plays_by_week_level(build: StarBuild) -> DataFrame:
    """Fact rows per (calendar year, ISO week, fact level)."""
    counts = _fact_counts(
        build,
        *_timed_parts(
            build,
            F.year("start_time").alias("year"),
            F.weekofyear("start_time").alias("week"),
            F.col("level"),
        ),
        timed=True,
    )
    return counts.select("year", "week", "level", F.col("plays").cast("long"))


def plays_by_day(build: StarBuild) -> DataFrame:
    """Per UTC date of the event time: play lines and fact rows."""
    counted = build.matches.counted(F.to_date("start_time").alias("play_date")).where(
        F.col("play_date").isNotNull()
    )
    return counted.groupBy("play_date").agg(
        F.sum("lines").cast("long").alias("plays"),
        F.sum(F.col("lines") * PlayMatches.fanout()).cast("long").alias("facts"),
    )


def users_by_gender(build: StarBuild) -> DataFrame:
    """Users per gender value in the users dimension (null is its own group)."""
    return build.users.groupBy("gender").agg(F.count("*").alias("users"))


# ----------------------------------------------------------- catalog reports


def _top_catalog(
    build: StarBuild, matches: DataFrame, on: list[str], other_factor: str, key: str
) -> DataFrame:
    counted = build.matches.counted()
    per_key = counted.join(matches, on).groupBy(key).agg(
        F.sum(F.col("lines") * F.greatest(F.col(other_factor), F.lit(1))).alias("plays")
    )
    return top_k(per_key, [F.desc("plays"), F.asc(key)], 10)


def top_songs(build: StarBuild) -> DataFrame:
    """The ten songs with the most fact rows, with their titles."""
    top = _top_catalog(build, build.matches.song_matches(), ["song", "length"], "artists", "song_id")
    # At most ten rows: broadcasting them is bounded by construction.
    titled = F.broadcast(top).join(build.songs.select("song_id", "title"), "song_id")
    return titled.select("song_id", "title", F.col("plays").cast("long"))


def top_artists(build: StarBuild) -> DataFrame:
    """The ten artists with the most fact rows, with their names."""
    top = _top_catalog(build, build.matches.artist_matches(), ["artist"], "songs", "artist_id")
    named = F.broadcast(top).join(build.artists.select("artist_id", "name"), "artist_id")
    return named.select("artist_id", "name", F.col("plays").cast("long"))


# -------------------------------------------------------------- match shape


def match_outcomes(build: StarBuild) -> DataFrame:
    """Play lines by whether they match some song and some artist."""
    counted = build.matches.counted()
    return counted.groupBy(
        (F.col("songs") > 0).alias("song_matched"),
        (F.col("artists") > 0).alias("artist_matched"),
    ).agg(F.sum("lines").cast("long").alias("plays"))


def fanout_report(build: StarBuild) -> DataFrame:
    """Play lines per number of fact rows they produce."""
    counted = build.matches.counted()
    return counted.groupBy(PlayMatches.fanout().cast("long").alias("facts_per_play")).agg(
        F.sum("lines").cast("long").alias("plays")
    )


def resolution_counts(build: StarBuild) -> DataFrame:
    """One row: ``facts`` (all fact rows) and ``resolved`` (rows with both a
    song and an artist)."""
    counted = build.matches.counted()
    return counted.agg(
        F.coalesce(F.sum(F.col("lines") * PlayMatches.fanout()), F.lit(0)).cast("long").alias("facts"),
        F.coalesce(F.sum(F.col("lines") * F.col("songs") * F.col("artists")), F.lit(0))
        .cast("long")
        .alias("resolved"),
    )


def ambiguous_artist_names(build: StarBuild) -> DataFrame:
    """Artist names held by two or more artist ids in the artists dimension."""
    return (
        build.artists.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count("*").alias("artists"))
        .where(F.col("artists") >= 2)
    )


def catalog_record_conflicts(records: DataFrame) -> DataFrame:
    """Song ids delivered in two or more distinct versions (all fields but the
    arrival position compared; nulls equal nulls)."""
    fields = [c for c in records.columns if c not in ARRIVAL_ORDER]
    versions = records.where(F.col("song_id").isNotNull()).groupBy(*fields).agg(
        F.count("*").alias("n")
    )
    return (
        versions.groupBy("song_id")
        .agg(F.sum("n").cast("long").alias("records"), F.count("*").alias("versions"))
        .where(F.col("versions") >= 2)
    )


def count_distinct_artists(build: StarBuild) -> DataFrame:
    """Distinct artist ids in all raw records, and rows of the artists dimension."""
    in_records = build.records.agg(
        F.count_distinct("artist_id").alias("artists_in_records"),
        F.lit(None).cast("long").alias("artists_kept"),
    )
    kept = build.artists.agg(
        F.lit(None).cast("long").alias("artists_in_records"),
        F.count("*").alias("artists_kept"),
    )
    return in_records.unionByName(kept).agg(
        F.max("artists_in_records").alias("artists_in_records"),
        F.max("artists_kept").alias("artists_kept"),
    )


# ------------------------------------------------------------- log reports


def listening_plays(events: DataFrame) -> DataFrame:
    """Plays with a time and a decimal-integer user id."""
    return plays(events).where(F.col("ts").isNotNull() & is_decimal_integer("userId"))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct listening users per UTC date."""
    return (
        listening_plays(events)
        .select(utc_date("ts").alias("play_date"), user_id_from_text("userId").alias("user_id"))
        .groupBy("play_date")
        .agg(F.count_distinct("user_id").alias("users"))
    )


def user_first_last_seen(events: DataFrame) -> DataFrame:
    """Per listening user: first and last play time, plays, distinct songs."""
    per_user = (
        listening_plays(events)
        .select(user_id_from_text("userId").alias("user_id"), "ts", "song")
        .groupBy("user_id")
        .agg(
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
            F.count("*").alias("plays"),
            F.count_distinct("song").alias("distinct_songs"),
        )
    )
    return per_user.select(
        "user_id",
        epoch_ms_to_timestamp("first").alias("first_play"),
        epoch_ms_to_timestamp("last").alias("last_play"),
        "plays",
        "distinct_songs",
    )


def session_summary(events: DataFrame) -> DataFrame:
    """One row per (session, user): time span, events and plays."""
    valid = events.where(
        F.col("sessionId").isNotNull() & F.col("ts").isNotNull() & is_decimal_integer("userId")
    )
    per_session = valid.groupBy(
        F.col("sessionId").alias("session_id"), user_id_from_text("userId").alias("user_id")
    ).agg(
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.count("*").alias("events"),
        F.count_if(is_play("page")).alias("plays"),
    )
    return per_session.select(
        "session_id",
        "user_id",
        epoch_ms_to_timestamp("first").alias("first_ts"),
        epoch_ms_to_timestamp("last").alias("last_ts"),
        "events",
        "plays",
    )


def events_by_page_day(events: DataFrame) -> DataFrame:
    """Event lines per (UTC date, page exactly as logged)."""
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(utc_date("ts").alias("event_date"), "page")
        .agg(F.count("*").alias("events"))
    )


def late_events_report(events: DataFrame) -> DataFrame:
    """Lines per delay in days between the file's date and the event's date."""
    name = F.substring_index("src_file", "/", -1)
    file_date = F.try_to_date(F.regexp_extract(name, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    delay = F.datediff(file_date, utc_date("ts"))
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(delay.cast("int").alias("delay_days"))
        .agg(F.count("*").alias("lines"))
    )


def repeated_play_keys(events: DataFrame) -> DataFrame:
    """Play natural keys (``sessionId-ts``) carried by two or more play lines."""
    return (
        plays(events)
        .where(F.col("sessionId").isNotNull() & F.col("ts").isNotNull())
        .groupBy(play_natural_key("sessionId", "ts").alias("play_key"))
        .agg(F.count("*").alias("lines"))
        .where(F.col("lines") >= 2)
    )


EVENT_KEY = ("sessionId", "itemInSession", "ts", "userId")


def dedup_events(events: DataFrame) -> DataFrame:
    """One line per event key (session, item, ts, user id), its first arrival."""
    return keep_first(events, list(EVENT_KEY))


def drop_incomplete_plays(events: DataFrame) -> DataFrame:
    """Plays with all 18 event fields present (no null, no NaN) and a
    non-empty user id; one row per kept line."""
    checks = []
    for f in LOG_EVENT_FIELDS.fields:
        c = F.col(f.name)
        checks.append(c.isNotNull())
        if f.dataType.simpleString() == "double":
            checks.append(~F.isnan(c))
    cond = F.col("userId") != ""
    for chk in checks:
        cond = cond & chk
    return plays(events).where(cond).select(*ARRIVAL_ORDER)


def user_level_history(
    events: DataFrame, bucket_ms: int = 3_600_000, with_next_level: bool = False
) -> DataFrame:
    """Per user, maximal runs of events at the same level as validity intervals.

    Events (any page) with a time, a level and a decimal-integer user id, in
    (ts, arrival) order per user. Runs are found per (user, time bucket) with
    ``lag`` and stitched across buckets from one summary row per bucket, so a
    user with a large share of all events is spread over many tasks; only run
    starts (level changes) are ordered per user to close each interval.
    ``with_next_level`` adds the level of the run that follows.
    """
    order = ["ts", *ARRIVAL_ORDER]
    ev = events.where(
        F.col("ts").isNotNull() & F.col("level").isNotNull() & is_decimal_integer("userId")
    ).select(
        user_id_from_text("userId").alias("user_id"),
        "level",
        *order,
        F.floor(F.col("ts") / F.lit(bucket_ms)).alias("bucket"),
    )
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy(*order)
    marked = ev.withColumn("prev_level", F.lag("level").over(in_bucket))
    by = F.struct(*[F.col(c) for c in order])
    buckets = ev.groupBy("user_id", "bucket").agg(F.max_by("level", by).alias("last_level"))
    per_user_bucket = Window.partitionBy("user_id").orderBy("bucket")
    buckets = buckets.select(
        "user_id", "bucket", F.lag("last_level").over(per_user_bucket).alias("before_level")
    )
    inner_starts = marked.where(
        F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level"))
    ).select("user_id", "level", *order)
    bucket_firsts = marked.where(F.col("prev_level").isNull()).join(
        buckets, ["user_id", "bucket"]
    )
    edge_starts = bucket_firsts.where(
        F.col("before_level").isNull() | (F.col("before_level") != F.col("level"))
    ).select("user_id", "level", *order)
    starts = inner_starts.unionByName(edge_starts)
    per_user = Window.partitionBy("user_id").orderBy(*order)
    runs = starts.select(
        "user_id",
        "level",
        epoch_ms_to_timestamp("ts").alias("valid_from"),
        epoch_ms_to_timestamp(F.lead("ts").over(per_user)).alias("valid_to"),
        F.lead("level").over(per_user).alias("next_level"),
    )
    return runs if with_next_level else runs.drop("next_level")


def scan_counts(records: DataFrame, events: DataFrame) -> DataFrame:
    """Files (distinct ``src_file``) and records per source."""

    def one(df: DataFrame, source: str) -> DataFrame:
        return df.agg(
            F.lit(source).alias("source"),
            F.count_distinct("src_file").alias("files"),
            F.count("*").alias("records"),
        )

    return one(records, "song_data").unionByName(one(events, "log_data"))


# ---------------------------------------------------------------- previews


def first_by_key(build: StarBuild, n: int = 5) -> DataFrame:
    """The ``n`` smallest keys of each dimension, as text, with their rank."""
    dims = {
        "songs": build.songs,
        "artists": build.artists,
        "users": build.users,
        "time": build.time,
    }
    parts = []
    for name, df in dims.items():
        key = PRIMARY_KEYS[name]
        if name == "time":
            text = F.date_format(key, "yyyy-MM-dd HH:mm:ss.SSS")
        else:
            text = F.col(key).cast("string")
        firsts = top_k(df.select(key).where(F.col(key).isNotNull()), [F.asc(key)], n)
        # At most n rows, so this window runs over a bounded input.
        parts.append(
            firsts.select(
                F.lit(name).alias("table_name"),
                F.row_number().over(Window.orderBy(F.asc(key))).cast("int").alias("rank"),
                text.alias("key_value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fill_missing_marker(build: StarBuild) -> DataFrame:
    """The artists dimension with nulls replaced by the ``NaN`` marker."""
    from tunestar.functions import fill_missing_marker as marker

    a = build.artists
    return a.select(
        "artist_id",
        marker("name", "string").alias("name"),
        marker("location", "string").alias("location"),
        marker("latitude", "double").alias("latitude"),
        marker("longitude", "double").alias("longitude"),
    )


def lookup_song_exact(build: StarBuild) -> DataFrame:
    """Per play, the songs (with a stored artist) whose title, artist name and
    duration all equal the play's exactly; plays without a match give no row."""
    songs = build.songs.join(build.artists.select("artist_id", "name"), "artist_id").select(
        F.col("title").alias("song"),
        F.col("name").alias("artist"),
        F.col("duration").alias("length"),
        "song_id",
        "artist_id",
    )
    keys = ["song", "artist", "length"]
    play_rows = plays(build.events).select(*ARRIVAL_ORDER, *keys).dropna(how="any", subset=keys)
    return play_rows.join(songs, keys).select(*ARRIVAL_ORDER, "song_id", "artist_id")


# ------------------------------------------------------ audience over time


def weekly_retention(events: DataFrame) -> DataFrame:
    """Weekly listening cohorts: users grouped by the ISO week (Monday start,
    UTC) of their first play, and how many of them play again ``weeks_after``
    weeks later.

    Each user's active weeks are reduced map-side to one row per (user, week)
    before anything is joined, so a heavy listener costs one row per week.
    """
    week_start = F.date_trunc("week", epoch_ms_to_timestamp("ts")).cast("date")
    active = (
        listening_plays(events)
        .select(user_id_from_text("userId").alias("user_id"), week_start.alias("week"))
        .distinct()
    )
    first = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    joined = active.join(first, "user_id")
    return joined.groupBy(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"),
    ).agg(F.count("*").alias("users"))


def level_changes_by_week(events: DataFrame) -> DataFrame:
    """Subscription changes per ISO week (Monday start, UTC): how many runs of
    one level were followed by a run of another, by direction."""
    runs = user_level_history(events, with_next_level=True).where(F.col("next_level").isNotNull())
    return runs.groupBy(
        F.date_trunc("week", "valid_to").cast("date").alias("week"),
        F.col("level").alias("from_level"),
        F.col("next_level").alias("to_level"),
    ).agg(F.count("*").alias("changes"))


def session_gaps(events: DataFrame) -> DataFrame:
    """Per listening session, the idle time since the same user's previous
    session ended (null for a user's first session), in seconds.

    Sessions are first summarised (one row per session, map-side reduced), so
    only session summaries -- not events -- are ordered per user.
    """
    sessions = session_summary(events)
    per_user = Window.partitionBy("user_id").orderBy("first_ts", "session_id")
    previous_end = F.lag("last_ts").over(per_user)
    gap_ms = F.timestamp_diff("MILLISECOND", previous_end, F.col("first_ts"))
    return sessions.select(
        "user_id",
        "session_id",
        "first_ts",
        (gap_ms / F.lit(1000.0)).alias("gap_seconds"),
    )


def artist_play_share(build: StarBuild) -> DataFrame:
    """Per artist and UTC month: fact rows naming the artist and distinct
    listening users. Artists sharing a name each get the play, which is how the
    name join spreads plays; comparing artists that share a name shows it.

    Plays are pre-aggregated by (month, user, match key) before the artist
    match is attached; each contributes ``lines * max(1, S)`` fact rows.
    """
    month = F.trunc(F.to_date("start_time"), "month").alias("play_month")
    counted = build.matches.counted(month, "user_id").where(F.col("play_month").isNotNull())
    matched = counted.join(build.matches.artist_matches(), "artist")
    return matched.groupBy("artist_id", "play_month").agg(
        F.sum(F.col("lines") * F.greatest(F.col("songs"), F.lit(1))).cast("long").alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
    )
