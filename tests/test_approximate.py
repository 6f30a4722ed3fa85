"""Approximate reports against exact answers within their stated error."""

import os

import pytest

from tests.compare import duck
from tests.conftest import data_root
from tunestar import jobs


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_daily_listeners_within_five_percent(spark, folder):
    exact = dict(
        duck(folder)
        .execute(
            "SELECT CAST(make_timestamp(ts * 1000) AS DATE), count(DISTINCT CAST(userId AS BIGINT)) "
            "FROM listen_log WHERE page = 'NextSong' AND ts IS NOT NULL "
            "AND regexp_full_match(userId, '[+-]?[0-9]+') GROUP BY 1"
        )
        .fetchall()
    )
    got = {r.play_date: r.users_estimate for r in jobs.approx_daily_listeners(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_distinct_pairs_within_two_percent(spark, folder):
    exact = duck(folder).execute(
        "SELECT count(*) FROM (SELECT DISTINCT song, artist FROM listen_log "
        "WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL)"
    ).fetchall()[0][0]
    got = jobs.approx_distinct_songs_played(spark, folder).first()["distinct_estimate"]
    assert abs(got - exact) <= 0.02 * exact


def test_session_quantiles_within_rank_error(spark, folder):
    counts = sorted(
        r[0]
        for r in duck(folder)
        .execute(
            "SELECT count(*) FROM listen_log WHERE sessionId IS NOT NULL AND ts IS NOT NULL "
            "AND regexp_full_match(userId, '[+-]?[0-9]+') GROUP BY sessionId, CAST(userId AS BIGINT)"
        )
        .fetchall()
    )
    n = len(counts)
    for r in jobs.approx_session_length_quantiles(spark, folder).collect():
        v = r.events
        assert v in counts
        at_most = sum(c <= v for c in counts) / n
        below = sum(c < v for c in counts) / n
        assert at_most >= r.quantile - 0.01 and below <= r.quantile + 0.01


@pytest.mark.parametrize("sub", ["sf0.001", "sf0.01", "odd"])
def test_heavy_hitters_complete_and_exact(spark, sub):
    folder = os.path.join(data_root(), sub)
    con = duck(folder)
    total = con.execute("SELECT count(*) FROM listen_log WHERE page = 'NextSong'").fetchall()[0][0]
    pairs = con.execute(
        "SELECT song, artist, count(*) FROM listen_log WHERE page = 'NextSong' "
        "AND song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    got = {(r.song, r.artist): r.plays_estimate for r in jobs.approx_top_songs(spark, folder).collect()}
    for song, artist, c in pairs:
        if c >= 0.01 * total:
            assert got[(song, artist)] == pytest.approx(c, rel=0.02)
        elif c < 0.009 * total:
            assert (song, artist) not in got
