"""Merge rules, all-or-nothing loads and replay safety on hand-made rows."""

import uuid

import pytest

from tests import fixtures as fx
from tunestar.plans import warehouse
from tunestar.plans.warehouse import Warehouse
from tunestar.sources import RawSources

TARGET = [(1, "Ann", "free"), (4, "Di", "paid")]
BATCH = [(1, 1, "Anne", "paid"), (2, 2, "Bo", "free"), (3, 2, "Bob", "paid"), (4, 4, "Di", None)]


def frames(spark):
    target = spark.createDataFrame(TARGET, "k long, name string, level string")
    batch = spark.createDataFrame(
        [("f", line, k, n, lv) for line, k, n, lv in BATCH],
        "src_file string, src_line int, k long, name string, level string",
    )
    return target, batch


def _warehouse(spark, scratch):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    return Warehouse(spark, ns, location=f"{scratch}/{ns}.db")


def test_run_etl_writes_both_groups(spark, scratch):
    wh = _warehouse(spark, scratch)
    raw = RawSources(fx.song_records(spark), fx.log_events(spark))
    got = dict((r.table_name, r.row_count) for r in warehouse.run_etl(wh, raw).collect())
    assert got == {"songs": 4, "artists": 3, "time": 3, "users": 2, "songplays": 8}
    assert sorted(r.table_name for r in wh.list_tables().collect()) == ["artists", "songplays", "songs", "time", "users"]


def test_run_etl_twice_gives_the_same_tables(spark, scratch):
    wh = _warehouse(spark, scratch)
    raw = RawSources(fx.song_records(spark), fx.log_events(spark))
    warehouse.run_etl(wh, raw).collect()
    first = wh.table("songplays").drop("songplay_id").collect()
    warehouse.run_etl(wh, raw).collect()
    assert sorted(map(tuple, wh.table("songplays").drop("songplay_id").collect()), key=str) == sorted(map(tuple, first), key=str)


def test_blank_user_id_play_fails_only_the_log_group(spark, scratch):
    # A made-up play from a user with an empty id.
    bad = fx.EVENT_ROWS + [(9, fx.T0, "NextSong", "", "Ed", "Ng", "M", "free", "Echo", "Beta", 1.0)]
    wh = _warehouse(spark, scratch)
    raw = RawSources(fx.song_records(spark), fx.log_events(spark, bad))
    got = dict((r.table_name, r.row_count) for r in warehouse.run_etl(wh, raw).collect())
    assert got == {"songs": 4, "artists": 3}
    assert wh.table("songplays").count() == 0 and wh.table("users").count() == 0


def test_null_title_fails_the_catalog_group(spark, scratch):
    rows = fx.SONG_ROWS + [(6, "S5", None, 90.0, 0, "A4", "Delta", "", None, None)]
    wh = _warehouse(spark, scratch)
    wh.reset()
    got = warehouse.load_song_catalog(wh, fx.song_records(spark, rows)).collect()
    assert got == []
    assert wh.table("songs").count() == 0


def test_incremental_load_appends_and_merges(spark, scratch):
    wh = _warehouse(spark, scratch)
    raw = RawSources(fx.song_records(spark), fx.log_events(spark))
    warehouse.run_etl(wh, raw).collect()
    more_songs = [(7, "S9", "Outro", 60.0, 0, "A7", "Gamma", "", None, None)]
    more_events = [(9, fx.T0 + 1, "NextSong", "2", "Bo", "Kim", "M", "paid", "Outro", "Gamma", 50.0)]
    batch = RawSources(
        fx.song_records(spark, more_songs, "song_data/Z/z.json"),
        fx.log_events(spark, more_events, "log_data/2018/11/2018-11-30-events.json"),
    )
    got = dict((r.table_name, r.row_count) for r in warehouse.incremental_load(wh, batch).collect())
    assert got == {"songs": 5, "artists": 4, "time": 4, "users": 2, "songplays": 9}
    ids = sorted(r.songplay_id for r in wh.table("songplays").collect())
    assert ids == list(range(1, 10))
    users = {r.user_id: r.level for r in wh.table("users").collect()}
    assert users == {1: "paid", 2: "paid"}


def test_incremental_load_with_a_bad_batch_changes_nothing(spark, scratch):
    wh = _warehouse(spark, scratch)
    raw = RawSources(fx.song_records(spark), fx.log_events(spark))
    warehouse.run_etl(wh, raw).collect()
    before = {t: wh.table(t).count() for t in ("songs", "artists", "time", "users", "songplays")}
    # A made-up new song without a title.
    bad_songs = [(7, "S9", None, 60.0, 0, "A7", "Gamma", "", None, None)]
    more_events = [(9, fx.T0 + 1, "NextSong", "2", "Bo", "Kim", "M", "paid", "Outro", "Gamma", 50.0)]
    batch = RawSources(
        fx.song_records(spark, bad_songs, "song_data/Z/z.json"),
        fx.log_events(spark, more_events, "log_data/2018/11/2018-11-30-events.json"),
    )
    got = dict((r.table_name, r.row_count) for r in warehouse.incremental_load(wh, batch).collect())
    assert got == before
    assert {r.user_id: r.level for r in wh.table("users").collect()} == {1: "paid", 2: "free"}


TABLES = ("songs", "artists", "time", "users", "songplays")


def _contents(wh):
    return {t: sorted(map(str, wh.table(t).collect())) for t in TABLES}


def _next_batch(spark):
    more_songs = [(7, "S9", "Outro", 60.0, 0, "A7", "Gamma", "", None, None)]
    more_events = [(9, fx.T0 + 1, "NextSong", "2", "Bo", "Kim", "M", "paid", "Outro", "Gamma", 50.0)]
    return RawSources(
        fx.song_records(spark, more_songs, "song_data/Z/z.json"),
        fx.log_events(spark, more_events, "log_data/2018/11/2018-11-30-events.json"),
    )


def test_readers_see_all_of_a_merge_or_nothing(spark, scratch, monkeypatch):
    """Read all tables before every write of a merge, and stop it before the last one."""
    wh = _warehouse(spark, scratch)
    warehouse.run_etl(wh, RawSources(fx.song_records(spark), fx.log_events(spark)))
    before, seen, write = _contents(wh), [], wh.versions.write

    def watched(*args):
        seen.append(_contents(wh))
        if len(seen) == len(TABLES):
            raise KeyboardInterrupt("stopped")
        return write(*args)

    monkeypatch.setattr(wh.versions, "write", watched)
    with pytest.raises(KeyboardInterrupt):
        warehouse.incremental_load(wh, _next_batch(spark))
    assert seen == [before] * len(TABLES) and _contents(wh) == before

    monkeypatch.setattr(wh.versions, "write", write)
    warehouse.incremental_load(wh, _next_batch(spark))
    assert {t: len(rows) for t, rows in _contents(wh).items()} == {"songs": 5, "artists": 4, "time": 4, "users": 2, "songplays": 9}


def test_rolled_back_tables_are_as_before(spark, scratch):
    wh = _warehouse(spark, scratch)
    warehouse.run_etl(wh, RawSources(fx.song_records(spark), fx.log_events(spark)))
    before = _contents(wh)
    found = {r.table_name: (r.rows_before, r.rows_merged, r.rows_restored, r.rows_differing) for r in warehouse.roll_back_load(wh, _next_batch(spark)).collect()}
    assert found == {"songs": (4, 5, 4, 0), "artists": (3, 4, 3, 0), "time": (3, 4, 3, 0), "users": (2, 2, 2, 0), "songplays": (8, 9, 8, 0)}
    assert _contents(wh) == before


def test_a_repeated_delivery_adds_nothing(spark, scratch):
    wh = _warehouse(spark, scratch)
    wh.reset()
    records, events = fx.song_records(spark), fx.log_events(spark)
    first = warehouse.load_delivery(wh, RawSources(records, events.union(events).repartition(5))).collect()
    assert sorted(r.songplay_id for r in first) == list(range(1, len(first) + 1))
    again = warehouse.load_delivery(wh, RawSources(records, events.union(_next_batch(spark).events).repartition(3))).collect()
    assert sorted(map(str, again))[: len(first)] == sorted(map(str, first)) and len(again) == len(first) + 1


def test_a_full_reset_leaves_only_the_empty_star(spark, scratch):
    wh = _warehouse(spark, scratch)
    wh.reset()
    spark.sql(f"CREATE TABLE `{wh.namespace}`.notes (line string) USING parquet")
    wh.reset()
    assert {r.table_name for r in wh.list_tables().collect()} == {*TABLES, "notes"}
    wh.reset(everything=True)
    columns = wh.describe().collect()
    assert len(columns) == 31 and {r.row_count for r in columns} == {0} and {r.table_name for r in columns} == set(TABLES)


def test_a_fault_in_a_stored_table_blocks_the_merge(spark, scratch):
    wh = _warehouse(spark, scratch)
    raw = RawSources(fx.song_records(spark), fx.log_events(spark))
    warehouse.run_etl(wh, raw)
    # A made-up fault: one song is stored twice.
    warehouse.append_new_rows(wh, "songs", wh.table("songs").limit(1))
    before = _contents(wh)
    warehouse.incremental_load(wh, raw)
    assert _contents(wh) == before
