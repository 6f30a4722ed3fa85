"""Entry points: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` is a folder of raw tables (``song_files``, ``listen_log``) and,
for merge jobs, of a stored warehouse snapshot (``known_*``). Each function
returns a lazy DataFrame; jobs that validate or write tables run those
actions before returning their summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar import functions as fn
from tunestar import operators as ops
from tunestar.operators.staging import Stage
from tunestar.plans import approximate, identity, listening, merges, quality, reports, star, stored_reports, warehouse
from tunestar.plans.build import StarBuild
from tunestar.plans.warehouse import Warehouse
from tunestar.schemas import ARRIVAL_ORDER, STAR_TABLES
from tunestar.sources import RawSources, read_log_events, read_song_records, read_stored_table
from tunestar.sources.tables import read_next_events, union_by_name


def _build(spark: SparkSession, source_dir: str) -> StarBuild:
    return StarBuild.from_folder(spark, source_dir)


# ------------------------------------------------------------ star builders


def dim_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_songs(read_song_records(spark, source_dir))


def dim_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_artists(read_song_records(spark, source_dir))


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_time(read_log_events(spark, source_dir))


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_users(read_log_events(spark, source_dir))


def fact_songplays(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build(spark, source_dir).songplays()


def resolved_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows naming both a song and an artist, with the ids of the fact build."""
    return _build(spark, source_dir).songplays().where(
        F.col("song_id").isNotNull() & F.col("artist_id").isNotNull()
    )


def preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five fact rows; numbering five rows 1..5 is a valid start of the
    fact's numbering, so the whole fact need not be numbered for a look."""
    rows = _build(spark, source_dir).fact_rows().limit(5)
    numbered = ops.dense_ids(rows, "songplay_id", order=(*ARRIVAL_ORDER, "song_id", "artist_id"))
    return numbered.select(*STAR_TABLES["songplays"].fieldNames())


def staged_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.staged_plays(read_log_events(spark, source_dir))


# ------------------------------------------------------------------ reports


def most_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.most_active_users(_build(spark, source_dir))


def most_active_users_any_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.most_active_users_any_level(_build(spark, source_dir))


def plays_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.plays_by_weekday(_build(spark, source_dir))


def top_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_hours(_build(spark, source_dir))


def users_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.users_by_gender(_build(spark, source_dir))


def weekday_hour_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekday_hour_grid(_build(spark, source_dir))


def plays_by_week_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.plays_by_week_level(_build(spark, source_dir))


def plays_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.plays_by_day(_build(spark, source_dir))


def top_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_songs(_build(spark, source_dir))


def top_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_artists(_build(spark, source_dir))


def match_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.match_outcomes(_build(spark, source_dir))


def fanout_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fanout_report(_build(spark, source_dir))


def ambiguous_artist_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.ambiguous_artist_names(_build(spark, source_dir))


def catalog_record_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.catalog_record_conflicts(read_song_records(spark, source_dir))


def count_distinct_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.count_distinct_artists(_build(spark, source_dir))


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_active_users(read_log_events(spark, source_dir))


def user_first_last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.user_first_last_seen(read_log_events(spark, source_dir))


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.session_summary(read_log_events(spark, source_dir))


def events_by_page_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.events_by_page_day(read_log_events(spark, source_dir))


def late_events_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_events_report(read_log_events(spark, source_dir))


def repeated_play_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.repeated_play_keys(read_log_events(spark, source_dir))


def dedup_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.dedup_events(read_log_events(spark, source_dir))


def drop_incomplete_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.drop_incomplete_plays(read_log_events(spark, source_dir))


def user_level_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.user_level_history(read_log_events(spark, source_dir))


def weekly_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekly_retention(read_log_events(spark, source_dir))


def level_changes_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.level_changes_by_week(read_log_events(spark, source_dir))


def session_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.session_gaps(read_log_events(spark, source_dir))


def artist_play_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.artist_play_share(_build(spark, source_dir))


def scan_json_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files and records per source of the delivered raw tables."""
    return reports.scan_counts(
        read_song_records(spark, source_dir), read_log_events(spark, source_dir)
    )


def first_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.first_by_key(_build(spark, source_dir))


def fill_missing_marker(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fill_missing_marker(_build(spark, source_dir))


def lookup_song_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.lookup_song_exact(_build(spark, source_dir))


def check_resolved_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = reports.resolution_counts(_build(spark, source_dir))
    return counts.select("facts", "resolved", (F.col("resolved") > 0).alias("ok"))


def _both_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log and its following weeks as one."""
    return read_log_events(spark, source_dir).unionByName(read_next_events(spark, source_dir))


def song_skips(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.song_skips(_both_logs(spark, source_dir))


def weekly_song_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.weekly_song_chart(_both_logs(spark, source_dir))


def plays_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.plays_by_state(_both_logs(spark, source_dir))


def peak_concurrent_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.peak_concurrent_sessions(read_log_events(spark, source_dir))


def songs_heard_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return listening.songs_heard_together(read_log_events(spark, source_dir))


def unresolved_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    build = _build(spark, source_dir)
    return listening.unresolved_songs(build.events, build.songs, build.artists)


# ------------------------------------------------------------------- checks


def check_stored_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys, required values and references of the stored snapshot, after a look at its tables."""
    stored = {t: read_stored_table(spark, source_dir, t) for t in STAR_TABLES}
    for table, rows in stored.items():
        (rows if table == "songplays" else rows.orderBy(listening.KEYS[table])).show(5)
        print(f"{table}: {rows.count()} rows")
    return listening.check_stored_star(stored)


def _built_tables(build: StarBuild, numbered: bool = True) -> dict[str, DataFrame]:
    """The five tables of this load. Unnumbered, the fact table is the lazy
    join plan with the id column of the numbered table: same schema, and no
    job runs until it is read."""
    if numbered:
        fact = build.songplays()
    else:
        rows = star.PlayMatches(build.plays, build.songs, build.artists).fact_rows()
        fact = rows.select(F.lit(0).cast("long").alias("songplay_id"), *rows.columns)
    return {
        "songs": build.songs,
        "artists": build.artists,
        "time": build.time,
        "users": build.users,
        "songplays": fact,
    }


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key violations of the five tables this load would write."""
    return quality.primary_key_checks(_built_tables(_build(spark, source_dir)))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls in the declared NOT NULL columns of the tables this load builds."""
    build = _build(spark, source_dir)
    dims = {"users": build.users, "songs": build.songs, "artists": build.artists}
    return quality.fact_null_checks(build).unionByName(quality.not_null_checks(dims))


def check_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared against built column types, and source values that do not convert."""
    build = _build(spark, source_dir)
    return quality.type_checks(_built_tables(build, numbered=False), build.events)


def check_append_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key collisions of appending this load's tables to the stored snapshot."""
    build = _build(spark, source_dir)
    stored = {t: read_stored_table(spark, source_dir, t) for t in STAR_TABLES}
    return quality.append_collisions(
        stored, _built_tables(build, numbered=False), reports.resolution_counts(build)
    )


def check_replay_safe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the same batch twice into the stored snapshot; the second merge
    must change nothing."""
    raw = RawSources.from_folder(spark, source_dir)
    steps = {
        "songs": lambda t: merges.insert_new_songs(t, raw.records),
        "artists": lambda t: merges.insert_new_artists(t, raw.records),
        "time": lambda t: merges.insert_new_times(t, raw.events),
        "users": lambda t: merges.upsert_users(t, raw.events),
    }
    parts = []
    for name, merge in steps.items():
        first = merge(read_stored_table(spark, source_dir, name))
        second = merge(first)
        counts = (
            first.select(F.lit(1).alias("a"), F.lit(0).alias("b"))
            .unionByName(second.select(F.lit(0).alias("a"), F.lit(1).alias("b")))
            .agg(F.sum("a").alias("rows_after_first"), F.sum("b").alias("rows_after_second"))
        )
        diff = ops.count_unmatched_rows(first, second)
        both = counts.select(
            "rows_after_first", "rows_after_second", F.lit(None).cast("long").alias("rows_changed")
        ).unionByName(
            diff.select(
                F.lit(None).cast("long").alias("rows_after_first"),
                F.lit(None).cast("long").alias("rows_after_second"),
                F.col("unmatched").alias("rows_changed"),
            )
        )
        parts.append(
            both.agg(
                F.max("rows_after_first").cast("long").alias("rows_after_first"),
                F.max("rows_after_second").cast("long").alias("rows_after_second"),
                F.max("rows_changed").cast("long").alias("rows_changed"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- warehouse


def run_etl(
    spark: SparkSession, source_dir: str, namespace: str = "music", location: str | None = None
) -> DataFrame:
    """Rebuild the star in ``namespace`` from the raw tables in ``source_dir``.

    ``location`` places a namespace that does not exist yet; by default it
    goes under the session's warehouse folder.
    """
    wh = Warehouse(spark, namespace, location)
    return warehouse.run_etl(wh, RawSources.from_folder(spark, source_dir))


def run_etl_from_json(
    spark: SparkSession, json_root: str, namespace: str = "music", location: str | None = None
) -> DataFrame:
    """Rebuild the star from JSON-lines trees ``json_root/song_data`` and
    ``json_root/log_data``, as the files are delivered."""
    wh = Warehouse(spark, namespace, location)
    return warehouse.run_etl(wh, RawSources.from_json_trees(spark, json_root))


def load_song_catalog(
    spark: SparkSession, source_dir: str, namespace: str = "music", location: str | None = None
) -> DataFrame:
    """Load only the catalog group (songs, artists) into ``namespace``."""
    wh = Warehouse(spark, namespace, location)
    wh.create_tables()
    return warehouse.load_song_catalog(wh, read_song_records(spark, source_dir))


def load_activity_log(
    spark: SparkSession, source_dir: str, namespace: str = "music", location: str | None = None
) -> DataFrame:
    """Load only the log group (time, users, songplays) into ``namespace``."""
    wh = Warehouse(spark, namespace, location)
    wh.create_tables()
    raw = RawSources.from_folder(spark, source_dir)
    return warehouse.load_activity_log(wh, raw.records, raw.events)


def list_tables(
    spark: SparkSession, source_dir: str, namespace: str = "music", location: str | None = None
) -> DataFrame:
    """Rebuild the star, then list the namespace's tables."""
    run_etl(spark, source_dir, namespace, location).collect()
    return Warehouse(spark, namespace, location).list_tables()


def export_star_delimited(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the five built tables as pipe-delimited text in a run folder of
    the shared checkpoint location, read them back and compare."""
    stage = Stage(spark, "export")
    built = _built_tables(_build(spark, source_dir))
    # Facts are stored already, by their numbering.
    tables = {name: rows if name == "songplays" else stage.put(rows, f"built-{name}") for name, rows in built.items()}
    return warehouse.export_delimited(tables, stage.path("text"))


def incremental_load(spark: SparkSession, source_dir: str, namespace: str = "music") -> DataFrame:
    """Merge the raw batch in ``source_dir`` into the stored tables of ``namespace``."""
    return warehouse.incremental_load(Warehouse(spark, namespace), RawSources.from_folder(spark, source_dir))


def insert_new_songs_into(wh: Warehouse, source_dir: str) -> DataFrame:
    """Append the batch's unseen songs to the stored ``songs`` and return it."""
    records = read_song_records(wh.spark, source_dir)
    return warehouse.append_new_rows(wh, "songs", merges.new_songs(wh.table("songs"), records))


def insert_new_artists_into(wh: Warehouse, source_dir: str) -> DataFrame:
    """Append the batch's unseen artists to the stored ``artists`` and return it."""
    records = read_song_records(wh.spark, source_dir)
    return warehouse.append_new_rows(wh, "artists", merges.new_artists(wh.table("artists"), records))


def insert_new_times_into(wh: Warehouse, source_dir: str) -> DataFrame:
    """Append the batch's unseen play instants to the stored ``time``."""
    events = read_log_events(wh.spark, source_dir)
    return warehouse.append_new_rows(wh, "time", merges.new_times(wh.table("time"), events))


def upsert_users_into(wh: Warehouse, source_dir: str) -> DataFrame:
    """Replace the stored ``users`` with their merge with the batch."""
    events = read_log_events(wh.spark, source_dir)
    return warehouse.merge_users(wh, events)


def append_songplays_into(wh: Warehouse, source_dir: str) -> DataFrame:
    """Append this load's facts with ids after the stored maximum."""
    build = _build(wh.spark, source_dir)
    start = merges.next_ids_start(wh.table("songplays"))
    new = star.number_facts(build.matches, start=start)
    return warehouse.append_new_rows(wh, "songplays", new)


def insert_new_songplays_into(wh: Warehouse, source_dir: str) -> DataFrame:
    """Insert this load's facts, numbered 1..N in arrival order, whose id is
    not stored yet; stored facts never change, and a second run adds nothing."""
    batch = _build(wh.spark, source_dir).songplays()
    return warehouse.append_new_rows(wh, "songplays", merges.new_songplays(wh.table("songplays"), batch))


def refresh_star_reports_of(wh: Warehouse, source_dir: str) -> DataFrame:
    """Merge the batch into the stored star, then report from the stored tables."""
    warehouse.incremental_load(wh, RawSources.from_folder(wh.spark, source_dir))
    return stored_reports.star_reports(wh.table("songplays"), wh.table("users"), wh.table("time"))


def refresh_star_reports(spark: SparkSession, source_dir: str, namespace: str = "music") -> DataFrame:
    """The service's four questions, answered from the star of ``namespace`` after merging a batch."""
    return refresh_star_reports_of(Warehouse(spark, namespace), source_dir)


def reset_to_empty_star(wh: Warehouse) -> DataFrame:
    """Drop every table of the warehouse, create the five star tables, and describe them as stored."""
    wh.reset(everything=True)
    return wh.describe()


def roll_back_load_of(wh: Warehouse, source_dir: str) -> DataFrame:
    """Merge the batch into the stored star, undo it, and compare the tables with what they were."""
    return warehouse.roll_back_load(wh, RawSources.from_folder(wh.spark, source_dir))


def load_files_once_into(wh: Warehouse, source_dir: str) -> DataFrame:
    """Deliver the log, then the log again together with the weeks after it; each line is loaded once."""
    records = read_song_records(wh.spark, source_dir)
    warehouse.load_delivery(wh, RawSources(records, read_log_events(wh.spark, source_dir)))
    return warehouse.load_delivery(wh, RawSources(records, _both_logs(wh.spark, source_dir)))


# ------------------------------------------------------- approximate / learned


def approx_daily_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_daily_listeners(read_log_events(spark, source_dir))


def approx_distinct_songs_played(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_distinct_songs_played(read_log_events(spark, source_dir))


def approx_session_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_session_length_quantiles(read_log_events(spark, source_dir))


def approx_top_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_top_songs(read_log_events(spark, source_dir))


def artist_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.artist_identity_clusters(read_song_records(spark, source_dir))


def recommend_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    from tunestar.plans import learning  # loads MLlib, so only when used

    return learning.recommend_songs(_build(spark, source_dir))


def predict_upgrade(spark: SparkSession, source_dir: str) -> DataFrame:
    from tunestar.plans import learning

    return learning.predict_upgrade(read_log_events(spark, source_dir))


def upgrade_forecast_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The upgrade forecast held against the weeks after the log."""
    from tunestar.plans import learning

    return learning.upgrade_forecast_outcomes(read_log_events(spark, source_dir), read_next_events(spark, source_dir))


# --------------------------------------------------- operator-level outputs
# The building blocks of the load, each run over the whole raw tables, so a
# step of the pipeline can be inspected on its own.


def read_song_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog records read with their declared schema."""
    return read_song_records(spark, source_dir)


def read_activity_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log events read with their declared schema."""
    return read_log_events(spark, source_dir)


def union_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both raw inputs in one frame, aligned by column name; a column one side
    lacks is null on that side's rows."""
    return union_by_name([read_song_records(spark, source_dir), read_log_events(spark, source_dir)])


def filter_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Play events (page exactly ``NextSong``), all fields."""
    return star.plays(read_log_events(spark, source_dir))


def project_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalog record as a songs row (before deduplication)."""
    return merges.song_batch(read_song_records(spark, source_dir)).drop("src_file", "src_line")


def project_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalog record as an artists row (before deduplication)."""
    return merges.artist_batch(read_song_records(spark, source_dir)).drop("src_file", "src_line")


def project_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every play as a users row with snake-case names, the id still text."""
    return star.plays(read_log_events(spark, source_dir)).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def drop_incomplete_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Play user rows with all five user fields present (ids may be blank)."""
    rows = star.plays(read_log_events(spark, source_dir)).select(*star.ARRIVAL_ORDER, *star.USER_FIELDS)
    return rows.dropna(how="any", subset=list(star.USER_FIELDS))


def drop_blank_user_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Complete play user rows whose id is not the empty string."""
    return star.complete_user_rows(read_log_events(spark, source_dir))


def match_song(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per play line, every song with its title and enough duration (null when none)."""
    build = _build(spark, source_dir)
    return build.plays.join(build.matches.song_matches(), ["song", "length"], "left").select(
        "src_file", "src_line", "song_id"
    )


def match_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per play line, every artist with its artist name (null when none)."""
    build = _build(spark, source_dir)
    return build.plays.join(build.matches.artist_matches(), "artist", "left").select(
        "src_file", "src_line", "artist_id"
    )


def join_plays_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows joined to users on user_id and level (the natural join)."""
    build = _build(spark, source_dir)
    facts = build.fact_rows().drop("src_file", "src_line")
    return facts.join(build.users, ["user_id", "level"])


def join_plays_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows joined to the time dimension on start_time."""
    build = _build(spark, source_dir)
    return build.fact_rows().drop("src_file", "src_line").join(build.time, "start_time")


def distinct_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct play instants."""
    return dim_time(spark, source_dir).select("start_time")


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each of the five tables this load builds."""
    build = _build(spark, source_dir)
    counted = {
        "songs": build.songs.agg(F.count("*").alias("n")),
        "artists": build.artists.agg(F.count("*").alias("n")),
        "time": build.time.agg(F.count("*").alias("n")),
        "users": build.users.agg(F.count("*").alias("n")),
        "songplays": reports.resolution_counts(build).select(F.col("facts").alias("n")),
    }
    parts = [df.select(F.lit(t).alias("table_name"), F.col("n").cast("long").alias("row_count")) for t, df in counted.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def grouped_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with a user, counted per (level, hour of day)."""
    build = _build(spark, source_dir)
    counted = build.matches.counted("level", F.hour("start_time").alias("hour"), F.col("user_id").isNotNull().alias("__has_user"))
    return (
        counted.where(F.col("__has_user"))
        .groupBy("level", "hour")
        .agg(F.sum(F.col("lines") * star.PlayMatches.fanout()).cast("long").alias("users"))
    )


def keep_last(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last log line of each text user id in arrival order, whole row."""
    return ops.keep_last(read_log_events(spark, source_dir), ["userId"])


def epoch_ms_to_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line's epoch-milliseconds time as a zoneless UTC timestamp."""
    ev = read_log_events(spark, source_dir)
    return ev.select("src_file", "src_line", "ts", fn.epoch_ms_to_timestamp("ts").alias("start_time"))


def cast_user_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line's text user id as a 64-bit integer (null when not one)."""
    ev = read_log_events(spark, source_dir)
    return ev.select("src_file", "src_line", "userId", fn.user_id_from_text("userId").alias("user_id"))


def cast_session_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line's session id as decimal text."""
    ev = read_log_events(spark, source_dir)
    return ev.select("src_file", "src_line", F.col("sessionId").cast("string").alias("session_id"))


def full_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users with their full name (null when a part is null)."""
    users = star.dim_users(read_log_events(spark, source_dir))
    return users.select("user_id", fn.full_name("first_name", "last_name").alias("full_name"))


def play_natural_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every play line with its ``sessionId-ts`` key."""
    plays = star.plays(read_log_events(spark, source_dir))
    return plays.select("src_file", "src_line", fn.play_natural_key("sessionId", "ts").alias("play_key"))
