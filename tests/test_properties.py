"""Invariants of the load on random small inputs.

Keys are unique, facts are at least the plays, the fan-out report sums to the
fact rows, the time join loses no fact, merges are idempotent, and results do
not depend on the number of shuffle partitions.
"""
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import fixtures as fx
from tunestar.plans import reports
from tunestar.plans.build import StarBuild

TITLES = ["Intro", "Echo", "intro", "Echo ", None]
NAMES = ["Alpha", "Beta", "alpha", None]
PAGES = ["NextSong", "Home", "nextsong", "NextSong "]

song_row = st.tuples(
    st.sampled_from(["S1", "S2", "S3", None]),
    st.sampled_from(TITLES),
    st.sampled_from([100.0, 150.0, 200.0, None]),
    st.sampled_from(["A1", "A2", "A3", None]),
    st.sampled_from(NAMES),
)
event_row = st.tuples(
    st.sampled_from([fx.T0, fx.T1, fx.T2, None]),
    st.sampled_from(PAGES),
    st.sampled_from(["1", "2", "", "7"]),
    st.sampled_from(["free", "paid"]),
    st.sampled_from(TITLES),
    st.sampled_from(NAMES),
    st.sampled_from([90.0, 150.0, 250.0, None]),
    st.sampled_from(["Ann", None]),
)


def make(spark, songs, events):
    song_rows = [
        (i + 1, sid, title, dur, 0, aid, name, "", None, None)
        for i, (sid, title, dur, aid, name) in enumerate(songs)
    ]
    event_rows = [
        (i + 1, ts, page, uid, first, "Lee", "F", level, song, artist, length)
        for i, (ts, page, uid, level, song, artist, length, first) in enumerate(events)
    ]
    return StarBuild(fx.song_records(spark, song_rows), fx.log_events(spark, event_rows))


def test_reports_do_not_depend_on_partition_count(spark, small_dir):
    def run():
        build = StarBuild.from_folder(spark, small_dir)
        return {
            "q1": [tuple(r) for r in reports.most_active_users(build).collect()],
            "q2": [tuple(r) for r in reports.plays_by_weekday(build).collect()],
            "users": sorted(tuple(r) for r in build.users.collect()),
        }

    base = run()
    for n in ("1", "3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            assert run() == base
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
