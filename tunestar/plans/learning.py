"""Learned jobs: song recommendations and upgrade likelihood.

Both are trained with Spark MLlib on features Spark derives from the log, so
training data and scoring are distributed like every other job.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions import epoch_ms_to_timestamp, is_decimal_integer, user_id_from_text
from tunestar.operators import dense_ids
from tunestar.operators.staging import Stage
from tunestar.plans.build import StarBuild
from tunestar.plans.reports import user_level_history
from tunestar.schemas import ARRIVAL_ORDER

log = logging.getLogger("tunestar")

# ------------------------------------------------------------ recommendations


def recommend_songs(build: StarBuild, k: int = 10, rank: int = 16, iterations: int = 8) -> DataFrame:
    """Top ``k`` catalog songs per user from implicit feedback.

    Plays are attributed to the catalog songs the fact join matches them to;
    an alternating-least-squares model of (user, song, play count) then scores
    songs for every user. Songs the user already played are not recommended.
    """
    stage = Stage(build.spark, "recommend")
    played = (
        build.fact_rows()
        .where(F.col("song_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", "song_id")
        .agg(F.count("*").alias("plays"))
    )
    played = stage.put(played, "played")
    songs = dense_ids(played.select("song_id").distinct(), "item", stage=stage)
    users = dense_ids(played.select("user_id").distinct(), "user", stage=stage)
    ratings = played.join(songs, "song_id").join(users, "user_id").select(
        F.col("user").cast("int").alias("user"), F.col("item").cast("int").alias("item"), "plays"
    )
    ratings = stage.put(ratings, "ratings")
    model = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=0.05,
        implicitPrefs=True,
        alpha=10.0,
        userCol="user",
        itemCol="item",
        ratingCol="plays",
        coldStartStrategy="drop",
        seed=42,
    ).fit(ratings)
    best = best_unplayed(model.userFactors, model.itemFactors, ratings, k)
    by_user = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("song_id"))
    ranked = best.join(users, "user").join(songs, "item").withColumn("rank", F.row_number().over(by_user))
    return ranked.select("user_id", "song_id", "rank", F.col("score").cast("double"))


#: Users and songs in a block. Each pair of blocks is one task's work.
BLOCK_USERS, BLOCK_SONGS = 32_768, 65_536
_USERS_AT_ONCE, _GROUP = 128, 64


def best_in_block(tastes: np.ndarray, songs: np.ndarray, played: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each user's ``k`` songs of highest score: rows of ``tastes``, rows of ``songs``, scores.

    ``played`` holds the (user, song) rows that are left out, by ascending user.
    Equal scores go to the earlier song.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
    groups = -(-len(songs) // _GROUP)
    padded = np.zeros((songs.shape[1], groups * _GROUP), np.float32)
    padded[:, : len(songs)] = songs.T
    for begin in range(0, len(tastes), _USERS_AT_ONCE):
        scores = tastes[begin : begin + _USERS_AT_ONCE] @ padded
        scores[:, len(songs) :] = -np.inf
        low, high = np.searchsorted(played[0], (begin, begin + len(scores)))
        scores[played[0][low:high] - begin, played[1][low:high]] = -np.inf
        # The k-th best of the groups' best scores is at most the k-th best score.
        grouped = scores.reshape(len(scores), _GROUP, groups)
        tops = grouped.max(axis=1)
        least = np.full(len(scores), np.finfo(np.float32).min)
        if groups >= k:
            least = np.maximum(least, np.partition(tops, groups - k, axis=1)[:, groups - k])
        user, group = np.nonzero(tops >= least[:, None])
        near = grouped[user, :, group]
        row, place = np.nonzero(near >= least[user, None])
        user, song, score = user[row], place * groups + group[row], near[row, place]
        order = np.lexsort((song, -score, user))
        user, song, score = user[order], song[order], score[order]
        best = np.arange(len(user)) - np.searchsorted(user, user) < k
        found.append((user[best] + begin, song[best], score[best]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def best_unplayed(user_factors: DataFrame, song_factors: DataFrame, ratings: DataFrame, k: int) -> DataFrame:
    """``user``, ``item``, ``rank``, ``score``: each user's ``k`` best songs among those not in ``ratings``.

    All songs are scored for all users, a block of each at a time; a block of
    songs brings along only what its users played of it.
    """
    down, across = (max(1, -(-f.count() // size)) for f, size in ((user_factors, BLOCK_USERS), (song_factors, BLOCK_SONGS)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    heard = ratings.groupBy("user", F.pmod("item", F.lit(across)).alias("a")).agg(F.collect_list("item").alias("played"))
    asked = user_factors.select(F.col("id").alias("user"), "features", every(across).alias("a")).join(heard, ["user", "a"], "left")
    asked = asked.select("user", "features", F.coalesce("played", F.array().cast("array<int>")).alias("played"), "a", F.pmod("user", F.lit(down)).alias("d"))
    songs = song_factors.select(F.col("id").alias("item"), "features", F.pmod("id", F.lit(across)).alias("a"), every(down).alias("d"))

    def search(users: pa.Table, songs: pa.Table) -> pa.Table:
        names = ["user", "item", "score"]
        if not users.num_rows or not songs.num_rows:
            return pa.table([pa.array([], pa.int32()), pa.array([], pa.int32()), pa.array([], pa.float32())], names)
        songs = songs.sort_by("item")
        user, item = users["user"].to_numpy(), songs["item"].to_numpy()
        played = users["played"].combine_chunks()
        whose = np.repeat(np.arange(len(user)), played.value_lengths().to_numpy())
        places = np.searchsorted(item, played.flatten().to_numpy())
        u, s, score = best_in_block(_matrix(users["features"]), _matrix(songs["features"]), (whose, places), k)
        return pa.table([user[u], item[s], score], names)

    # Blocks are small and take long, so they are dealt over tasks by number, not by size.
    asked, songs = (side.repartition(2 * across * down, "a", "d") for side in (asked, songs))
    found = asked.groupBy("a", "d").cogroup(songs.groupBy("a", "d")).applyInArrow(search, "user int, item int, score float")
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


# ---------------------------------------------------------- upgrade scoring

# Pages whose visit counts describe a user's behaviour while on the free level.
FEATURE_PAGES = (
    "NextSong",
    "Thumbs Up",
    "Thumbs Down",
    "Add to Playlist",
    "Add Friend",
    "Roll Advert",
    "Home",
    "Help",
    "Settings",
    "Error",
    "Upgrade",
    "Downgrade",
    "Logout",
)


def _feature_name(page: str) -> str:
    return "pages_" + page.lower().replace(" ", "_")


#: How far ahead an upgrade is predicted; behaviour is looked at over twice that.
PERIOD = 14 * 86_400


def _before(end: F.Column, moment: str | F.Column) -> F.Column:
    """Seconds from a moment to the end of the log."""
    return F.timestamp_diff("SECOND", moment, end)


def free_level_behaviour(events: DataFrame, end: F.Column) -> DataFrame:
    """Per user and snapshot, what the user did on the free level in the two
    periods before it: page visits (as shares), events, sessions, active days.

    Snapshot ``n`` is taken ``n`` periods before the end of the log.
    """
    period = F.floor(_before(end, epoch_ms_to_timestamp("ts")) / PERIOD).cast("int")
    rows = events.where((F.col("level") == "free") & F.col("ts").isNotNull() & is_decimal_integer("userId")).select(
        user_id_from_text("userId").alias("user_id"), "page", "sessionId", "ts",
        F.explode(F.array(period, period - 1)).alias("snapshot"),
    )
    return rows.where("snapshot >= 0").groupBy("user_id", "snapshot").agg(
        F.log1p(F.count("*")).alias("events"),
        F.log1p(F.count_distinct("sessionId")).alias("sessions"),
        F.log1p(F.count_distinct(F.floor(F.col("ts") / 86_400_000))).alias("days"),
        *[(F.count_if(F.col("page") == p) / F.count("*")).alias(_feature_name(p)) for p in FEATURE_PAGES],
    )


def free_users_over_time(events: DataFrame, end: F.Column) -> DataFrame:
    """The users on the free level at each snapshot; ``upgraded`` = 1 when they
    turned to the paid level within the period after it (null for the last)."""
    runs = user_level_history(events, with_next_level=True).where(F.col("level") == "free")
    ended = _before(end, "valid_to")
    oldest = F.floor(_before(end, "valid_from") / PERIOD).cast("int")
    newest = F.coalesce(F.floor(ended / PERIOD).cast("int") + 1, F.lit(0))
    runs = runs.withColumns({"oldest": oldest, "newest": newest, "ended": ended}).where("newest <= oldest")
    at = runs.select("user_id", "next_level", "ended", F.explode(F.sequence("newest", "oldest")).alias("snapshot"))
    soon = (F.col("next_level") == "paid") & (F.col("ended") >= (F.col("snapshot") - 1) * PERIOD)
    upgraded = F.when(F.col("snapshot") > 0, F.coalesce(soon, F.lit(False)).cast("double"))
    return at.select("user_id", "snapshot", upgraded.alias("upgraded"))


def _feature_columns() -> list[str]:
    return ["events", "sessions", "days", *[_feature_name(p) for p in FEATURE_PAGES]]


def upgrade_snapshots(events: DataFrame) -> DataFrame:
    """Behaviour and label of every free user at every snapshot."""
    last = events.agg(F.max("ts").alias("ts")).first()["ts"]
    end = epoch_ms_to_timestamp(F.lit(last).cast("long"))
    users = free_users_over_time(events, end)
    return users.join(free_level_behaviour(events, end), ["user_id", "snapshot"], "left").fillna(0.0, _feature_columns())


def fit_upgrade_model(snapshots: DataFrame):
    """A model of whether a free user upgrades within a period."""
    assembler = VectorAssembler(inputCols=_feature_columns(), outputCol="features")
    regression = LogisticRegression(labelCol="upgraded", featuresCol="features", regParam=0.01, maxIter=50)
    return assembler, regression.fit(assembler.transform(snapshots))


def predict_upgrade(events: DataFrame) -> DataFrame:
    """Score the users now on the free level by how likely they are to upgrade.

    A logistic regression learns from earlier snapshots of the log, each with
    the behaviour before it and the level changes in the period after it; the
    users free at the log's end are then scored on their latest behaviour.
    Returns ``(user_id, upgrade_score)``, highest first.
    """
    snapshots = Stage(events.sparkSession, "upgrades").put(upgrade_snapshots(events), "snapshots")
    assembler, model = fit_upgrade_model(snapshots.where("snapshot > 0"))
    scored = model.transform(assembler.transform(snapshots.where("snapshot = 0")))
    return scored.select(
        "user_id", vector_to_array("probability")[1].alias("upgrade_score")
    ).orderBy(F.desc("upgrade_score"), F.asc("user_id"))


def users_now_free(events: DataFrame) -> DataFrame:
    """``user_id`` and ``events`` of the users whose latest event is on the free level."""
    rows = events.select(user_id_from_text("userId").alias("user_id"), "level", F.struct("ts", *ARRIVAL_ORDER).alias("at"))
    latest = rows.where("user_id is not null").groupBy("user_id").agg(F.max_by("level", "at").alias("level"), F.count_distinct("at").alias("events"))
    return latest.where("level = 'free'").select("user_id", "events")


def upgrade_forecast_outcomes(events: DataFrame, later: DataFrame) -> DataFrame:
    """The upgrade score of every free user, and whether ``later`` events show an upgrade.

    Scores come from ``events`` alone; a user without a score of their own gets the
    lowest. Logs how often an upgraded user outranks another, and the same for a
    ranking by number of events.
    """
    scores = predict_upgrade(events).select("user_id", F.col("upgrade_score").alias("score"))
    paid = later.where("level = 'paid'").select(user_id_from_text("userId").alias("user_id"), F.lit(True).alias("upgraded")).distinct()
    found = users_now_free(events).join(scores, "user_id", "left").join(paid, "user_id", "left").select(
        "user_id", "events", F.coalesce("score", F.lit(0.0)).alias("score"), F.coalesce("upgraded", F.lit(False)).alias("upgraded"))
    found = Stage(events.sparkSession, "forecast").put(found, "outcomes")
    labelled = found.select("score", F.col("events").cast("double").alias("events"), F.col("upgraded").cast("double").alias("label"))
    if labelled.select("label").distinct().count() == 2:
        for ranking in ("score", "events"):
            area = BinaryClassificationEvaluator(rawPredictionCol=ranking).evaluate(labelled)
            log.info("an upgraded user outranks another by %s in %.1f%% of pairs", ranking, 100 * area)
    return found.drop("events")


# The candidates and what became of them; scores are not fixed.
UPGRADE_OUTCOMES_SQL = """
WITH ids AS (SELECT *, TRY_CAST(userId AS BIGINT) AS user_id FROM listen_log WHERE regexp_full_match(userId, '[+-]?[0-9]+'))
SELECT user_id, user_id IN (SELECT TRY_CAST(userId AS BIGINT) FROM next_log
                            WHERE level = 'paid' AND regexp_full_match(userId, '[+-]?[0-9]+')) AS upgraded
FROM (SELECT user_id, arg_max(level, (ts, src_file, src_line)) AS level FROM ids WHERE user_id IS NOT NULL GROUP BY 1)
WHERE level = 'free'
"""
