"""Each job against a SQL statement that states its result directly."""

import os

import pytest

from tests.compare import assert_same
from tests.conftest import data_root
from tunestar import jobs
from tunestar.plans import sql_equivalents as q

CASES = {
    "dim_songs": q.DIM_SONGS_SQL,
    "dim_artists": q.DIM_ARTISTS_SQL,
    "dim_time": q.DIM_TIME_SQL,
    "dim_users": q.DIM_USERS_SQL,
    "most_active_users": q.MOST_ACTIVE_USERS_SQL,
    "most_active_users_any_level": q.MOST_ACTIVE_USERS_ANY_LEVEL_SQL,
    "plays_by_weekday": q.PLAYS_BY_WEEKDAY_SQL,
    "top_hours": q.TOP_HOURS_SQL,
    "weekday_hour_grid": q.WEEKDAY_HOUR_GRID_SQL,
    "plays_by_week_level": q.PLAYS_BY_WEEK_LEVEL_SQL,
    "users_by_gender": q.USERS_BY_GENDER_SQL,
    "plays_by_day": q.PLAYS_BY_DAY_SQL,
    "top_songs": q.TOP_SONGS_SQL,
    "top_artists": q.TOP_ARTISTS_SQL,
    "match_outcomes": q.MATCH_OUTCOMES_SQL,
    "fanout_report": q.FANOUT_REPORT_SQL,
    "check_resolved_plays": q.CHECK_RESOLVED_PLAYS_SQL,
    "ambiguous_artist_names": q.AMBIGUOUS_ARTIST_NAMES_SQL,
    "catalog_record_conflicts": q.CATALOG_RECORD_CONFLICTS_SQL,
    "count_distinct_artists": q.COUNT_DISTINCT_ARTISTS_SQL,
    "daily_active_users": q.DAILY_ACTIVE_USERS_SQL,
    "user_first_last_seen": q.USER_FIRST_LAST_SEEN_SQL,
    "session_summary": q.SESSION_SUMMARY_SQL,
    "events_by_page_day": q.EVENTS_BY_PAGE_DAY_SQL,
    "late_events_report": q.LATE_EVENTS_REPORT_SQL,
    "repeated_play_keys": q.REPEATED_PLAY_KEYS_SQL,
    "dedup_events": q.DEDUP_EVENTS_SQL,
    "drop_incomplete_plays": q.DROP_INCOMPLETE_PLAYS_SQL,
    "user_level_history": q.USER_LEVEL_HISTORY_SQL,
    "scan_json_tree": q.SCAN_JSON_TREE_SQL,
    "first_by_key": q.FIRST_BY_KEY_SQL,
    "fill_missing_marker": q.FILL_MISSING_MARKER_SQL,
    "lookup_song_exact": q.LOOKUP_SONG_EXACT_SQL,
    "weekly_retention": q.WEEKLY_RETENTION_SQL,
    "level_changes_by_week": q.LEVEL_CHANGES_BY_WEEK_SQL,
    "session_gaps": q.SESSION_GAPS_SQL,
    "artist_play_share": q.ARTIST_PLAY_SHARE_SQL,
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if folder == "odd" and not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    assert_same(getattr(jobs, name)(spark, path), path, CASES[name])


@pytest.mark.parametrize("partitions", [1, 8, 13])
@pytest.mark.parametrize("name", ["fact_songplays", "resolved_plays"])
def test_facts_and_their_ids_match_sql_at_any_partitioning(spark, small_dir, name, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert_same(getattr(jobs, name)(spark, small_dir), small_dir, getattr(q, f"{name.upper()}_SQL"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


MERGE_AND_CHECK_CASES = {
    "check_primary_keys": q.CHECK_PRIMARY_KEYS_SQL,
    "check_not_null": q.CHECK_NOT_NULL_SQL,
    "check_types": q.CHECK_TYPES_SQL,
    "check_append_collisions": q.CHECK_APPEND_COLLISIONS_SQL,
    "check_replay_safe": q.CHECK_REPLAY_SAFE_SQL,
    "export_star_delimited": q.EXPORT_STAR_DELIMITED_SQL,
}


@pytest.mark.parametrize("name", sorted(MERGE_AND_CHECK_CASES))
def test_check_jobs_match_sql(spark, small_dir, name):
    assert_same(getattr(jobs, name)(spark, small_dir), small_dir, MERGE_AND_CHECK_CASES[name])


def test_preview_rows_are_fact_rows(spark, small_dir):
    from tests.compare import normalize, sql_rows

    rows = normalize([tuple(r)[1:] for r in jobs.preview(spark, small_dir).collect()])
    facts = sql_rows(small_dir, q.FACT_ROWS_SQL)
    assert len(rows) == 5
    for r in rows:
        assert r in facts


def test_identity_clusters_match_union_find(spark, small_dir):
    from tests.compare import duck

    links = duck(small_dir).execute(
        "SELECT artist_id, artist_name FROM song_files WHERE artist_id IS NOT NULL"
    ).fetchall()
    parent = {a: a for a, _ in links}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first_by_name = {}
    for a, name in links:
        if name is None:
            continue
        if name in first_by_name:
            ra, rb = find(a), find(first_by_name[name])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        else:
            first_by_name[name] = a
    size = {}
    for a in parent:
        size[find(a)] = size.get(find(a), 0) + 1
    want = {a: (find(a), size[find(a)]) for a in parent}
    got = {r.artist_id: (r.cluster_id, r.cluster_size) for r in jobs.artist_identity_clusters(spark, small_dir).collect()}
    assert got == want
