"""Reports on listening behaviour, and checks of the stored star."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions import epoch_ms_to_timestamp, user_id_from_text
from tunestar.operators import dense_ids
from tunestar.operators.staging import Stage
from tunestar.plans import quality, star
from tunestar.schemas import ARRIVAL_ORDER

SKIP_MS, HOUR_MS = 30_000, 3_600_000


def song_skips(events: DataFrame) -> DataFrame:
    """Per song, plays that the session's next play cut off within 30 seconds."""
    first = F.min_by(F.struct("song", "artist"), F.struct(*ARRIVAL_ORDER))
    plays = star.plays(events).groupBy("sessionId", "itemInSession", "ts", "userId").agg(first.alias("s"))
    soon = Window.partitionBy("sessionId").orderBy("ts").rangeBetween(1, SKIP_MS)
    plays = plays.select("s.song", "s.artist", (F.count("*").over(soon) > 0).alias("skipped"))
    counts = plays.groupBy("song", "artist").agg(F.count("*").alias("plays"), F.count_if("skipped").alias("skips"))
    return counts.withColumn("skip_share", F.col("skips") / F.col("plays"))


SONG_SKIPS_SQL = """
WITH events AS (SELECT * FROM listen_log UNION ALL BY NAME SELECT * FROM next_log),
plays AS (SELECT sessionId, ts, arg_min({'song': song, 'artist': artist}, (src_file, src_line)) AS s
  FROM events WHERE page = 'NextSong' GROUP BY sessionId, itemInSession, ts, userId),
instants AS (SELECT sessionId, ts, lead(ts) OVER (PARTITION BY sessionId ORDER BY ts) AS later
  FROM (SELECT DISTINCT sessionId, ts FROM plays))
SELECT s.song AS song, s.artist AS artist, count(*) AS plays,
  count(*) FILTER (later - p.ts <= 30000) AS skips, count(*) FILTER (later - p.ts <= 30000) / count(*) AS skip_share
FROM plays p JOIN instants i ON p.sessionId = i.sessionId AND p.ts = i.ts GROUP BY 1, 2
"""


def weekly_song_chart(events: DataFrame, places: int = 10) -> DataFrame:
    """The most played songs of each week, with their history on the chart.

    Plays delivered more than once count once, as first delivered; plays without
    song, artist or time have no place. Weeks begin on Monday, UTC. Ties go by song, then
    artist. ``weeks_on_chart`` and ``peak_rank`` look back over all earlier charts.
    """
    first = F.min_by(F.struct("song", "artist"), F.struct(*ARRIVAL_ORDER))
    plays = star.plays(events).groupBy("sessionId", "itemInSession", "ts", "userId").agg(first.alias("s"))
    week = F.trunc(F.to_date(epoch_ms_to_timestamp("ts")), "week")
    counts = plays.where("ts is not null and s.song is not null and s.artist is not null").groupBy(
        week.alias("week_start"), "s.song", "s.artist").agg(F.count("*").alias("plays"))
    rank = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("plays"), "song", "artist"))
    chart = counts.withColumn("rank", rank).where(F.col("rank") <= places)
    # From here on there are only a few rows a week.
    weeks = Window.partitionBy("song", "artist").orderBy("week_start")
    before = F.lag(F.struct("week_start", "rank")).over(weeks)
    chart = chart.withColumn("before", before)
    return chart.select(
        "week_start", "rank", "song", "artist", "plays",
        F.when(F.date_add("before.week_start", 7) == F.col("week_start"), F.col("before.rank")).alias("previous_rank"),
        F.min("rank").over(weeks).alias("peak_rank"), F.count("*").over(weeks).alias("weeks_on_chart"))


WEEKLY_SONG_CHART_SQL = """
WITH events AS (SELECT * FROM listen_log UNION ALL BY NAME SELECT * FROM next_log),
plays AS (SELECT ts, arg_min({'song': song, 'artist': artist}, (src_file, src_line)) AS s
  FROM events WHERE page = 'NextSong' GROUP BY sessionId, itemInSession, ts, userId),
counts AS (SELECT CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week_start, s.song AS song, s.artist AS artist, count(*) AS plays
  FROM plays WHERE ts IS NOT NULL AND s.song IS NOT NULL AND s.artist IS NOT NULL GROUP BY 1, 2, 3),
chart AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song, artist) AS INT) AS rank
  FROM counts QUALIFY rank <= 10)
SELECT c.week_start, c.rank, c.song, c.artist, c.plays, max(o.rank) FILTER (o.week_start = c.week_start - 7) AS previous_rank,
  min(o.rank) AS peak_rank, count(*) AS weeks_on_chart
FROM chart c JOIN chart o ON o.song = c.song AND o.artist = c.artist AND o.week_start <= c.week_start GROUP BY ALL
"""


def plays_by_state(events: DataFrame) -> DataFrame:
    """Plays and listeners per state; a location over several states counts for its first."""
    state = F.regexp_extract("location", r",\s*([A-Z]{2})(?:-[A-Z]{2})*\s*$", 1)
    users = star.plays(events).groupBy(
        F.when(state != "", state).alias("state"), user_id_from_text("userId").alias("user_id")).agg(F.count("*").alias("plays"))
    return users.groupBy("state").agg(F.sum("plays").alias("plays"), F.count("user_id").alias("listeners"))


PLAYS_BY_STATE_SQL = r"""
SELECT nullif(regexp_extract(location, ',\s*([A-Z]{2})(-[A-Z]{2})*\s*$', 1), '') AS state, count(*) AS plays,
  count(DISTINCT TRY_CAST(userId AS BIGINT)) AS listeners
FROM (SELECT * FROM listen_log UNION ALL BY NAME SELECT * FROM next_log) WHERE page = 'NextSong' GROUP BY 1
"""


def peak_concurrent_sessions(events: DataFrame) -> DataFrame:
    """Per day with events, the most sessions open in one millisecond, and the first such.

    Sessions are cut at full hours, so that the running count is kept per hour.
    """
    hour = lambda ms: F.floor(ms / HOUR_MS)
    sessions = events.groupBy("sessionId").agg(F.min("ts").alias("opens"), F.max("ts").alias("closes"))
    parts = sessions.select("opens", "closes", F.explode(F.sequence(hour(F.col("opens")), hour(F.col("closes")))).alias("hour"))
    start = F.col("hour") * HOUR_MS
    change = lambda at, by: F.struct(at.cast("long").alias("at"), F.lit(by).alias("by"))
    changes = parts.select("hour", F.explode(F.array(
        change(F.greatest("opens", start), 1), change(F.least(F.col("closes") + 1, start + HOUR_MS), -1))).alias("c"))
    changes = changes.groupBy("hour", "c.at").agg(F.sum("c.by").alias("by"))
    running = F.sum("by").over(Window.partitionBy("hour").orderBy("at"))
    day = F.to_date(epoch_ms_to_timestamp("at"))
    peaks = changes.withColumn("open", running).where("open > 0").groupBy(day.alias("event_date")).agg(F.min(F.struct((-F.col("open")).alias("less"), "at")).alias("p"))
    days = events.select(F.to_date(epoch_ms_to_timestamp("ts")).alias("event_date")).distinct()
    return peaks.join(days, "event_date", "left_semi").select(
        "event_date", (-F.col("p.less")).alias("peak_sessions"), epoch_ms_to_timestamp("p.at").alias("peak_at"))


def _tolerant(text: Column) -> Column:
    """Lower case, each run of white space as one blank, none at the ends."""
    return F.lower(F.trim(F.regexp_replace(text, r"[\x09-\x0D\x20]+", " ")))


def unresolved_songs(events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs whose plays match no catalog song, with the catalog song probably meant."""
    plays = star.plays(events).groupBy("song", "artist", "length").agg(F.count("*").alias("plays"))
    longest = songs.groupBy(F.col("title").alias("song")).agg(F.max("duration").alias("longest"))
    open_plays = plays.join(longest, "song", "left").where(~F.coalesce(F.col("longest") >= F.col("length"), F.lit(False)))
    worklist = open_plays.groupBy("song", "artist").agg(F.sum("plays").alias("plays"))
    names = songs.join(artists.select("artist_id", "name"), "artist_id").groupBy(
        _tolerant(F.col("title")).alias("t"), _tolerant(F.col("name")).alias("n")).agg(F.min("song_id").alias("suggested_song_id"))
    return worklist.withColumns({"t": _tolerant(F.col("song")), "n": _tolerant(F.col("artist"))}).join(
        names, ["t", "n"], "left").select("song", "artist", "plays", "suggested_song_id")


KEYS = {"songs": "song_id", "artists": "artist_id", "time": "start_time", "users": "user_id", "songplays": "songplay_id"}
REQUIRED = {"songplays": ("start_time", "user_id"), "users": ("first_name", "last_name"), "songs": ("title", "artist_id", "duration"), "artists": ("name",)}
REFERENCES = (("songplays", "user_id", "users"), ("songplays", "song_id", "songs"), ("songplays", "artist_id", "artists"), ("songplays", "start_time", "time"), ("songs", "artist_id", "artists"))


def check_stored_star(stored: Mapping[str, DataFrame]) -> DataFrame:
    """Key, required-value, reference and resolution checks of the stored tables, one row each."""
    def row(table: str, column: str, rule: str, violations: DataFrame) -> DataFrame:
        return violations.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), F.coalesce("v", F.lit(0)).cast("long").alias("violations"))

    found = []
    for table, key in KEYS.items():
        count = quality.dense_key_violations if table == "songplays" else quality.key_violations
        found.append(row(table, key, "primary_key", count(stored[table], key).select(F.col("violations").alias("v"))))
    for table, columns in REQUIRED.items():
        nulls = stored[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        found += [row(table, c, "not_null", nulls.select(F.col(c).alias("v"))) for c in columns]
    for table, column, target in REFERENCES:
        uses = stored[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("k")).agg(F.count("*").alias("n"))
        lost = uses.join(stored[target].select(F.col(KEYS[target]).alias("k")), "k", "left_anti")
        found.append(row(table, column, "reference", lost.agg(F.sum("n").alias("v"))))
    both = F.count_if(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
    found.append(row("songplays", "song_id", "resolved", stored["songplays"].agg((both == 0).cast("int").alias("v"))))
    return reduce(DataFrame.unionByName, found)


#: Songs of one session in a block; the songs of two blocks are paired at a time.
SESSION_BLOCK = 500
#: About how many pairs one task counts.
PAIRS_PER_TASK = 2_000_000


def songs_heard_together(events: DataFrame, k: int = 10) -> DataFrame:
    """For every song the ``k`` others most often heard in the same sessions.

    A session counts once for two songs, however often it plays them. Songs get
    numbers in the order of their texts, so pairs are counted on two numbers. The
    songs of a long session are dealt into blocks, so that several tasks pair them.

    Each song is sent to its task with the lists of songs heard beside it. Pairs are
    listed, counted and ranked there, and neither shuffled nor stored.
    """
    stage = Stage(events.sparkSession, "heard-together")
    heard = star.plays(events).select("song", "artist", "sessionId").dropna()
    songs = stage.put(dense_ids(heard.select("song", "artist").distinct(), "id", order=("song", "artist"), stage=stage), "songs")
    sessions = stage.put(heard.join(songs, ["song", "artist"]).select("sessionId", "id").distinct(), "sessions")
    blocks = sessions.groupBy("sessionId").agg(F.count("*").alias("n")).withColumn("blocks", F.ceil(F.col("n") / SESSION_BLOCK).cast("int"))
    pairs = blocks.agg(F.sum(F.col("n").cast("double") * F.col("n"))).first()[0] or 0
    dealt = sessions.join(blocks, "sessionId").groupBy("sessionId", "blocks", F.pmod("id", "blocks").cast("int").alias("block"))
    lists = stage.put(dealt.agg(F.collect_list("id").alias("ids")), "lists")
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    mine = lists.select("sessionId", F.col("block").alias("here"), each.alias("there"), "ids")
    its = lists.select("sessionId", F.col("block").alias("there"), each.alias("here"), F.col("ids").alias("others"))
    beside = mine.join(its, ["sessionId", "here", "there"]).select(F.explode("ids").alias("a"), "others")
    met = beside.repartition(int(pairs / PAIRS_PER_TASK) + 1, "a").select("a", F.explode("others").alias("b")).where("a <> b")
    both = met.groupBy("a", "b").agg(F.count("*").alias("sessions"))

    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("sessions"), "b"))
    best = both.withColumn("rank", rank).where(F.col("rank") <= k)
    named = lambda number, song, artist: songs.select(F.col("id").alias(number), F.col("song").alias(song), F.col("artist").alias(artist))
    found = best.join(named("a", "song", "artist"), "a").join(named("b", "other_song", "other_artist"), "b")
    return found.select("song", "artist", "rank", "other_song", "other_artist", "sessions")


SONGS_HEARD_TOGETHER_SQL = """
WITH heard AS (SELECT DISTINCT sessionId, song, artist FROM listen_log WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL),
pairs AS (
  SELECT a.song, a.artist, b.song AS other_song, b.artist AS other_artist, count(*) AS sessions
  FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND (a.song, a.artist) <> (b.song, b.artist) GROUP BY ALL)
SELECT song, artist, CAST(rank AS INTEGER) AS rank, other_song, other_artist, sessions FROM (
  SELECT *, row_number() OVER (PARTITION BY song, artist ORDER BY sessions DESC, other_song, other_artist) AS rank FROM pairs)
WHERE rank <= 10
"""
