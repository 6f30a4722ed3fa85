"""Exact duplicates by sorting document contents.

Texts without white space are partitioned by sampled range splitters and sorted,
so equal texts lie next to each other. Comparing each whole text with the one
before it cuts the sorted rows into runs of equal texts. A text with very many
copies fills several partitions: the last text of each partition is compared with
the first of the next one, and runs that go on across the border are joined.

Splitters and sort keys hold a text's first characters and its SHA-256, not the
text, so that they stay small however long texts are. They only bring equal texts
together; which texts are equal is decided by the comparison.

Of equal texts the row with the most characters in its original text stays,
then the one with the smallest id. Null texts count as empty; all texts of
white space only are equal. Rows repeated with the same id are counted each,
and ``kept`` is true for all of them when their id stays. Other columns of the
input are not read. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.operators.staging import Stage

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Characters of text that splitters hold; the hash after them splits common beginnings.
SPLITTER_CHARS = 24


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts in a sorted partition from 0.

    The partition's first text comes along in ``head`` and its last one in an
    extra row, as ``tail``, to be compared across borders.
    """
    part, run, before = TaskContext.get().partitionId(), -1, None
    names = ["part", "run", "id", "chars", "sha", "head", "tail"]
    ids = None
    for batch in batches:
        if not (n := batch.num_rows):
            continue
        text = batch.column("body")
        first = np.ones(n, dtype=bool)
        first[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        first[0] = before is None or text[0].as_py() != before
        runs = run + np.cumsum(first)
        head = pa.array([text[0].as_py() if before is None else None] + [None] * (n - 1), pa.string())
        run, before, ids = int(runs[-1]), text[-1].as_py(), batch.column("id").type
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, part)), pa.array(runs), *map(batch.column, ("id", "chars", "sha")), head, pa.nulls(n, pa.string())], names=names)
    if before is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([part]), pa.array([run]), pa.nulls(1, ids), pa.nulls(1, pa.int32()), pa.nulls(1, pa.string()), pa.nulls(1, pa.string()), pa.array([before])],
            names=names)


def _joined_runs(ends: DataFrame) -> DataFrame:
    """For each partition whose first run goes on from earlier ones, where that run began.

    ``ends`` has one row per partition: ``part``, its ``last_run`` and its texts
    ``head`` and ``tail``. Texts are joined to their neighbours, not gathered.
    """
    in_turn = Window.orderBy("part")
    places = ends.select("part", "last_run", F.lag("part").over(in_turn).alias("before"))
    tails = ends.select(F.col("part").alias("before"), "tail")
    goes_on = places.join(ends.select("part", "head"), "part").join(tails, "before", "left").select(
        "part", "last_run", F.coalesce(F.col("head") == F.col("tail"), F.lit(False)).alias("goes_on"))
    # A partition's last run began there, unless it is also its first and goes on from the one before.
    began = F.when(~F.col("goes_on") | (F.col("last_run") > 0), F.struct(F.col("part").alias("from_part"), F.col("last_run").alias("from_run")))
    found = goes_on.select("part", "goes_on", F.last(began, True).over(in_turn.rowsBetween(Window.unboundedPreceding, -1)).alias("began"))
    return found.where("goes_on").select("part", F.lit(0).cast("long").alias("run"), "began")


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``keep_id``, ``group_size``, ``kept``, ``sha``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    body = F.regexp_replace(text, WHITE_SPACE, "")
    rows = docs.select(F.col(id_col).alias("id"), F.length(text).alias("chars"), body.alias("body"))
    rows = rows.withColumn("sha", F.sha2(F.col("body").cast("binary"), 256))
    order = [F.substring("body", 1, SPLITTER_CHARS), F.col("sha"), F.col("chars").desc(), F.col("id")]
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    stage = Stage(docs.sparkSession, "equal-texts")
    found = stage.put(in_order.mapInArrow(_runs, f"part long, run long, id {id_type}, chars int, sha string, head string, tail string"), "runs")

    heads = found.where("head is not null").select("part", "head")
    ends = found.where("tail is not null").select("part", F.col("run").alias("last_run"), "tail").join(heads, "part")
    joined = stage.put(_joined_runs(ends), "joined")
    # One row per partition at most, each of a few numbers.
    runs = found.where("tail is null").select("part", "run", "id", "chars", "sha").join(F.broadcast(joined), ["part", "run"], "left")
    runs = runs.withColumn("text", F.coalesce("began", F.struct(F.col("part").alias("from_part"), F.col("run").alias("from_run")))).drop("part", "run", "began")

    best = F.min(F.struct((-F.col("chars")).alias("less"), "id"))
    groups = runs.groupBy("text").agg(best.alias("best"), F.count("*").alias("group_size"))
    shared = groups.where("group_size > 1").select("text", F.col("best.id").alias("best_id"), "group_size")
    # Written first, so that the join below can split the rows of a text with very many copies.
    shared = stage.put(shared, "shared")
    return runs.join(shared, "text", "left").select(
        "id",
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("best_id"))).alias("kept"),
        "sha",
    )
