"""Physical plans: filters and column pruning reach the scans, top-k stays a
per-task top-k, dedup needs no window, and no job plans a product of rows."""

import pytest

from tunestar import jobs

LAZY_JOBS = [
    "dim_songs", "dim_artists", "dim_time", "dim_users", "most_active_users",
    "most_active_users_any_level", "plays_by_weekday", "top_hours", "users_by_gender",
    "weekday_hour_grid", "plays_by_week_level", "plays_by_day", "top_songs", "top_artists",
    "match_outcomes", "fanout_report", "ambiguous_artist_names", "catalog_record_conflicts",
    "count_distinct_artists", "daily_active_users", "user_first_last_seen", "session_summary",
    "events_by_page_day", "late_events_report", "repeated_play_keys", "dedup_events",
    "drop_incomplete_plays", "user_level_history", "scan_json_tree", "first_by_key",
    "fill_missing_marker", "lookup_song_exact", "check_not_null", "check_types",
    "check_resolved_plays", "approx_daily_listeners", "approx_distinct_songs_played",
    "approx_session_length_quantiles", "weekly_retention", "level_changes_by_week",
    "join_plays_users", "join_plays_time", "match_song", "match_artist", "session_gaps", "artist_play_share",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_row_products(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_play_filter_and_pruning_reach_the_scan(spark, small_dir):
    text = plan(jobs.plays_by_weekday(spark, small_dir))
    assert "EqualTo(page,NextSong)" in text
    for unused in ("registration", "userAgent", "firstName", "method", "status"):
        assert unused not in text


def test_dedup_is_an_aggregate_not_a_window(spark, small_dir):
    text = plan(jobs.dim_songs(spark, small_dir))
    assert "Window" not in text
    assert "num_songs" not in text


def test_top_k_is_take_ordered(spark, small_dir):
    assert "TakeOrderedAndProject" in plan(jobs.top_hours(spark, small_dir))
    assert "TakeOrderedAndProject" in plan(jobs.most_active_users(spark, small_dir))
