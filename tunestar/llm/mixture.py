"""A training mixture whose source weights change over time.

Every source gets a target number of words from its weight. Its documents, in
a fixed shuffled order, are laid along the source's cumulative word demand,
starting over when the target exceeds the source. The weight schedule of a
source runs linearly from ``start`` to ``end`` over training time 0..1; its
integral is the cumulative demand, and inverting that gives each copy of a
document its time of use. Sorting by this time gives the training order.

A document that is a large part of its source could miss the target by much if
chance alone decided on it. These few (fewer than ``LARGE_PART`` in a source) are
taken in turn, by size: each is used as often as brings the words taken so far
closest to the source's share, so long and short ones are taken alike. The other
documents make up what is left of the target.

The running word counts are kept in two steps, over hash ranges of a source
and within each range, so that a source of any size is spread over many tasks.

Null texts have no words; a null source is a source of its own, ordered last.
A source without words has target 0 and each of its documents is used once.
Repeated rows are separate documents; documents of equal size and place are
ordered by id. Texts of any length are counted whole. The input's columns are
kept in ``row``, so their names cannot clash. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.operators.staging import Stage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
#: Rate of use at the start and the end of training, by weight class: heavy sources come early.
SCHEDULES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
MOST_REPEATS = 3
#: Documents above this part (one over) of their source are taken in turn, by size.
LARGE_PART = 200
_RANGES = 1024
#: Up to so many sources, their targets (a few numbers each) are sent to every task.
FEW_SOURCES = 100_000


def _key(source: Column) -> Column:
    """The source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], schedules: Sequence, most: float) -> DataFrame:
    """Targets per source from ``(source, source_size)``: weighted shares of all words.

    A target stops at ``most`` times its source; the rest is shared again by
    weight. With sources ordered by size over weight, those that stop come
    first, so the common share per unit of weight is found in one pass.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), (F.col("turn") + 1).cast("int"))
    ranked = sizes.withColumn("turn", turn).select(
        "source", "source_size", pick(weights).alias("weight"),
        pick([s for s, _ in schedules]).alias("start"), pick([e for _, e in schedules]).alias("end"),
        (F.col("source_size") * F.lit(float(most))).alias("limit"),
    )
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shared = ranked.withColumn("share", left / F.sum("weight").over(onward))
    fits = F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.col("limit") / F.col("weight"))
    level = F.min_by("share", fits).over(every)
    return shared.select(
        "source", "source_size", "start", "end",
        F.least(F.coalesce(level * F.col("weight"), F.col("limit")), F.col("limit")).alias("target"),
    )


def _uses_in_turn(sizes: Column, share: Column, most: int) -> Column:
    """Uses of each document, sizes descending, that keep the words taken closest to ``share`` of those seen."""

    def take(done: Column, size: Column) -> Column:
        seen = done["seen"] + size
        uses = F.greatest(F.lit(0), F.least(F.lit(most), F.round((share * seen - done["taken"]) / size))).cast("int")
        return F.struct(seen.alias("seen"), (done["taken"] + uses * size).alias("taken"), F.concat(done["uses"], F.array(uses)).alias("uses"))

    none = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(0).cast("long").alias("taken"), F.array().cast("array<int>").alias("uses"))
    return F.aggregate(sizes, none, take, lambda done: done["uses"])


def plan_mixture(
    docs: DataFrame,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    schedules: Sequence[tuple[float, float]] = SCHEDULES,
    most: int = MOST_REPEATS,
) -> DataFrame:
    """Each input row as struct ``row`` with its part in the mixture.

    Adds ``size``, ``source_size``, ``target``, ``copies`` (uses of the
    document) and ``times`` (training time of each use, ascending).
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), size.alias("size"), _key(F.col(source_col)).alias("source"),
        F.xxhash64(F.col(id_col).cast("string"), F.lit("mixture")).alias("place"))
    totals = docs.select(F.col(source_col).alias("source"), size.alias("size")).groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, schedules, most).withColumn("source", _key(F.col("source")))
    targets = Stage(docs.sparkSession, "mixture").put(targets, "targets")
    few = targets.count() <= FEW_SOURCES
    rows = rows.join(F.broadcast(targets) if few else targets, "source")
    large = F.col("size") * LARGE_PART > F.col("source_size")
    rows = rows.withColumn("range", F.when(large, 0).otherwise(1 + F.pmod("place", F.lit(_RANGES))))

    is_large = F.col("range") == 0
    whole = Window.partitionBy("source")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("source", "range").agg(
        F.sum("size").alias("range_size"), F.first(F.col("target") / F.col("source_size")).alias("share"),
        F.sort_array(F.collect_list(F.when(is_large, F.col("size"))), asc=False).alias("sizes"))
    ranges = ranges.withColumn("uses", _uses_in_turn(F.col("sizes"), F.col("share"), most))
    taken = F.aggregate(F.zip_with("sizes", "uses", lambda size, uses: size * uses), F.lit(0).cast("long"), lambda a, b: a + b)
    small = F.when(~is_large, F.col("range_size"))
    ranges = ranges.withColumn("taken", taken).select(
        "source", "range", "uses", F.coalesce(F.sum(small).over(earlier), F.lit(0)).alias("offset"),
        F.coalesce(F.sum(small).over(whole), F.lit(0)).alias("small_size"), F.sum("taken").over(whole).alias("large_taken"))

    within = Window.partitionBy("source", "range").orderBy(F.when(is_large, -F.col("size")), "place", F.col("row")[id_col], "size")
    rows = rows.withColumn("upto", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("turn", F.row_number().over(within)).join(ranges, ["source", "range"])

    middle = F.col("offset") + F.col("upto") - F.col("size") / 2
    left = F.col("target") - F.col("large_taken")
    copies = (
        F.when(is_large, F.try_element_at("uses", F.col("turn")))
        .when(F.col("small_size") == 0, 1)
        .otherwise(F.greatest(F.lit(0), F.least(F.lit(most), F.ceil((left - middle) / F.col("small_size")))))
    )
    # The part of the source's demand that is met when a document's first, second, ... use comes.
    chance = F.pmod("place", F.lit(1 << 20)) / (1 << 20)
    met = lambda use: (
        F.when(is_large, (use + chance) / F.col("copies"))
        .when((F.col("small_size") > 0) & (left > 0), F.least(F.lit(1.0), (use * F.col("small_size") + middle) / left))
        .otherwise(chance)
    )

    def time_of(use: Column) -> Column:
        """Invert the schedule's integral at the demand that this use meets."""
        part = met(use) * (F.col("start") + F.col("end")) / 2
        root = F.sqrt(F.greatest(F.lit(0.0), F.col("start") * F.col("start") + 2 * (F.col("end") - F.col("start")) * part))
        return 2 * part / (F.col("start") + root)

    rows = rows.withColumn("copies", copies.cast("int"))
    times = F.transform(F.slice(F.array(*[F.lit(i) for i in range(most)]), F.lit(1), F.col("copies")), time_of)
    return rows.select("row", "size", "source_size", "target", "copies", times.alias("times"))


def in_training_order(plan: DataFrame) -> DataFrame:
    """The mixture itself: one row per use of a document, sorted by training time."""
    used = plan.select("row", F.explode("times").alias("time"))
    return used.orderBy("time", F.xxhash64("row")).select("row.*")


def stored_order(docs: DataFrame, name: str = "position") -> DataFrame:
    """``docs``, read back from files that ``in_training_order`` wrote, with a number that sorts them into that order.

    Files hold consecutive parts of the order, but are not read in turn. The
    number counts rows within a file, after the number of the file, so it has gaps.
    Rows that do not come from files are numbered as they come.
    """
    try:
        # A task's rows may fill several files, whose names end in c000, c001, ...
        task, file = (F.coalesce(F.regexp_extract("_metadata.file_name", p, 1).try_cast("long"), F.lit(0)) for p in (r"^part-(\d+)", r"-c(\d+)\."))
        return docs.withColumn(name, task * (1 << 42) + file * (1 << 32) + F.col("_metadata.row_index"))
    except AnalysisException:
        return docs.withColumn(name, F.monotonically_increasing_id())
