"""Learned jobs: structure of their output and held-out quality."""

import os

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.compare import normalize, sql_rows
from tests.conftest import data_root
from tunestar import jobs
from tunestar.plans import learning
from tunestar.plans.build import StarBuild
from tunestar.plans.reports import user_level_history
from tunestar.sources import read_log_events


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_upgrades_of_later_weeks_are_ranked_better_than_by_activity(spark):
    """Learn from the log's earlier periods only; judge on its last two."""
    build = StarBuild.from_folder(spark, os.path.join(data_root(), "sf0.1"))
    snapshots = learning.upgrade_snapshots(build.events).cache()
    assembler, model = learning.fit_upgrade_model(snapshots.where("snapshot > 2"))
    scored = model.transform(assembler.transform(snapshots.where("snapshot in (1, 2)")))
    learned = BinaryClassificationEvaluator(labelCol="upgraded").evaluate(scored)
    activity = BinaryClassificationEvaluator(labelCol="upgraded", rawPredictionCol="events").evaluate(scored)
    assert learned > max(activity, 0.5)


def test_upgrade_snapshots_see_only_the_past(spark):
    """A made-up user: free for five weeks, then paid for one."""
    day = 86_400_000
    events = spark.createDataFrame(
        [("f", d, d * day, "NextSong", "1", "free" if d < 35 else "paid", 1) for d in range(43)],
        "src_file string, src_line int, ts long, page string, userId string, level string, sessionId long",
    )
    got = learning.upgrade_snapshots(events).orderBy("snapshot").select("snapshot", "upgraded", F.round(F.expm1("days")))
    # Snapshots fall on days 28, 14 and 0; on day 42 the user is no longer free.
    assert [tuple(r) for r in got.collect()] == [(1, 1.0, 28.0), (2, 0.0, 15.0), (3, 0.0, 1.0)]


def test_upgrade_scores_cover_the_users_now_free(spark, folder):
    rows = jobs.predict_upgrade(spark, folder).collect()
    assert rows and all(0.0 <= r.upgrade_score <= 1.0 for r in rows)
    history = user_level_history(StarBuild.from_folder(spark, folder).events)
    free_now = history.where("level = 'free' and valid_to is null").collect()
    assert sorted(r.user_id for r in rows) == sorted(r.user_id for r in free_now)


def test_recommendations_are_unplayed_catalog_songs(spark, folder):
    recs = jobs.recommend_songs(spark, folder)
    build = StarBuild.from_folder(spark, folder)
    played = build.fact_rows().where(F.col("song_id").isNotNull()).select("user_id", "song_id").distinct()
    assert recs.join(played, ["user_id", "song_id"]).count() == 0
    assert recs.join(build.songs, "song_id", "left_anti").count() == 0
    known = played.select("song_id").distinct().count()
    left = played.where("user_id is not null").groupBy("user_id").agg(F.least(F.lit(10), known - F.count("*")).alias("due"))
    given = recs.groupBy("user_id").count()
    assert left.join(given, "user_id", "left").where("due <> coalesce(count, 0)").count() == 0


def test_best_songs_of_a_block_equal_a_full_sort():
    random = np.random.default_rng(5)
    for users, songs, k in ((300, 1000, 10), (3, 5, 10), (130, 64, 1)):
        tastes, factors = (random.integers(-3, 4, (n, 4)).astype(np.float32) for n in (users, songs))
        heard = random.random((users, songs)) < 0.3
        heard[1] = True  # has played everything
        scores = np.where(heard, -np.inf, tastes @ factors.T)
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        due = [(u, s, scores[u, s]) for u in range(users) for s in best[u] if not heard[u, s]]
        assert list(zip(*learning.best_in_block(tastes, factors, np.nonzero(heard), k))) == due


def test_best_unplayed_joins_the_blocks(spark, monkeypatch):
    """Made-up factors: song ``n`` is worth ``n`` to everybody, and user ``u`` has played the songs from ``u`` on."""
    monkeypatch.setattr(learning, "BLOCK_USERS", 3)
    monkeypatch.setattr(learning, "BLOCK_SONGS", 4)
    factors = lambda n, worth: spark.range(1, n + 1).select(F.col("id").cast("int"), F.array(worth.cast("float")).alias("features"))
    users, songs = factors(9, F.lit(1)), factors(20, F.col("id"))
    played = users.select(F.col("id").alias("user"), F.explode(F.sequence("id", F.lit(20))).alias("item"))
    found = learning.best_unplayed(users, songs, played, 3).select("user", "rank", "item").collect()
    assert sorted(map(tuple, found)) == [(u, r, u - r) for u in range(1, 10) for r in (1, 2, 3) if u > r]


def test_recommendations_beat_popularity_on_held_out_plays(spark, folder):
    """Hide each user's last played songs; ALS should find more of them than
    recommending the globally most played songs does."""
    build = StarBuild.from_folder(spark, folder)
    facts = build.fact_rows().where(F.col("song_id").isNotNull())
    cut = facts.agg(F.expr("percentile_approx(unix_micros(cast(start_time as timestamp)), 0.8)")).first()[0]
    early = facts.where(F.expr(f"unix_micros(cast(start_time as timestamp)) <= {cut}"))
    late = facts.where(F.expr(f"unix_micros(cast(start_time as timestamp)) > {cut}")).select("user_id", "song_id").distinct()

    class EarlyBuild(StarBuild):
        def fact_rows(self):
            return early

    recs = learning.recommend_songs(EarlyBuild(build.records, build.events), k=10)
    hits = recs.join(late, ["user_id", "song_id"]).count()
    popular = early.groupBy("song_id").count().orderBy(F.desc("count")).limit(10)
    users = recs.select("user_id").distinct()
    seen = early.select("user_id", "song_id").distinct()
    # A held-out play is a baseline hit when its song is popular and the user
    # had not played it before.
    baseline_hits = (
        late.join(popular.select("song_id"), "song_id")
        .join(users, "user_id")
        .join(seen, ["user_id", "song_id"], "left_anti")
        .count()
    )
    assert hits >= baseline_hits


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_forecast_outcomes_match_sql_and_never_look_ahead(spark, sub):
    path = os.path.join(data_root(), sub)
    found = jobs.upgrade_forecast_outcomes(spark, path).collect()
    assert normalize([(r.user_id, r.upgraded) for r in found]) == sql_rows(path, learning.UPGRADE_OUTCOMES_SQL)
    assert all(0 <= r.score <= 1 for r in found)
    events = read_log_events(spark, path)
    again = learning.upgrade_forecast_outcomes(events, events.limit(0)).collect()
    assert {r.user_id: r.score for r in again} == {r.user_id: r.score for r in found}
