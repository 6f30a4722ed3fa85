"""Near-duplicate documents by ProbMinHash signatures.

A document is its set of five-word shingles, weighted by how often each occurs
(one plus the logarithm). Each shingle starts a Poisson process whose rate is
its weight and whose arrivals fall on random registers; a register keeps the
shingle that arrives first. Two documents agree on a register with the
probability Jaccard similarity of their weighted shingles. A shingle is dropped
as soon as its next arrival comes too late for every register.

Documents that agree on a whole band of registers are candidates. Small buckets
yield all pairs. In a large bucket every member first meets the bucket's leader,
chosen anew in each band, and the bucket is split once more by the band after it,
which joins most of its similar members cheaply. Members of a large bucket that
are still apart are then compared with all others of it, in blocks of bounded size.
Candidates are linked when their shingle sets have a Jaccard similarity of at
least ``SIMILAR``, counted exactly. Candidates that earlier links have already
joined are not compared again. Linked documents form groups.

Texts that differ only in white space or the case of A-Z are one text from the
start. Null, empty and white-space texts have no shingles; they form one group.
Texts under five words are one shingle. Rows that repeat an id fall in one
group. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.shingles import mix, shingle_codes, step, word_codes
from tunestar.operators.components import connected_components
from tunestar.operators.staging import Stage

SIMILAR = 0.8
BANDS, BAND_REGISTERS = 24, 5
_REGISTERS = BANDS * BAND_REGISTERS
#: Buckets up to this size yield all their pairs.
SMALL_BUCKET = 16
#: Members of a large bucket in one block; two blocks are compared at a time.
BLOCK = 500


def signatures(items: np.ndarray, weights: np.ndarray, whose: np.ndarray, texts: int) -> np.ndarray:
    """The shingle that arrives first at each register, texts by registers."""
    first = np.full(texts * _REGISTERS, np.inf)
    winner = np.zeros(texts * _REGISTERS, np.uint64)
    time, turn = np.zeros(len(items)), 0
    while len(items):
        turn += 1
        chance = mix(items + step(turn))
        time = time - np.log(((chance >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / weights
        slot = whose * _REGISTERS + (mix(chance) % np.uint64(_REGISTERS)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        winner[slot[won]] = items[won]
        latest = first.reshape(texts, _REGISTERS).max(axis=1)
        alive = time < latest[whose]
        items, weights, whose, time = items[alive], weights[alive], whose[alive], time[alive]
    return winner.reshape(texts, _REGISTERS)


def describe(texts: list[str | None]) -> tuple[list[bytes], list[np.ndarray], np.ndarray]:
    """Per text: digest of its words, sorted distinct shingles (32 bits), and band codes."""
    same = [hashlib.md5(b" ".join((t or "").encode().lower().split())).digest() for t in texts]
    codes, number = shingle_codes(*word_codes(texts))
    whose = np.repeat(np.arange(len(texts)), number)
    order = np.lexsort((codes, whose))
    codes, whose = codes[order], whose[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (whose[1:] != whose[:-1])
    at = np.flatnonzero(new)
    uses = np.diff(np.append(at, len(codes)))
    items, whose = codes[at], whose[at]
    won = signatures(items, 1 + np.log(uses), whose, len(texts))
    bands = np.zeros((len(texts), BANDS), np.uint64)
    for k in range(BAND_REGISTERS):
        bands = mix(bands + won[:, k::BAND_REGISTERS] + np.uint64(k + 1))
    sets = np.split((items & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32), np.searchsorted(whose, np.arange(1, len(texts)))) if texts else []
    return same, sets, bands.view(np.int64)


def _describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            part = batch.slice(k, 500)
            same, sets, bands = describe(part.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(same, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets))),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel())),
            ], names=["id", "same", "shingles", "bands"])


def _candidates(texts: DataFrame, stage: Stage) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a`` < ``b`` that share a bucket, and the members of large buckets.

    The pairs are all of a small bucket, and every member with the leader of a large one.
    """
    after = F.expr(f"try_element_at(bands, (band + 1) % {BANDS} + 1)")
    rows = texts.where(F.size("shingles") > 0).select("id", "bands", F.posexplode("bands").alias("band", "code")).select(
        "id", "band", "code", after.alias("next"))
    found, crowded = [], None
    for level in ("one", "two"):
        leader = F.min_by("id", F.xxhash64("id", "band"))
        buckets = rows.groupBy("band", "code").agg(F.count("*").alias("n"), leader.alias("leader")).where("n > 1")
        members = stage.put(rows.join(stage.put(buckets, f"buckets-{level}"), ["band", "code"]), f"members-{level}")
        small, large = members.where(F.col("n") <= SMALL_BUCKET), members.where(F.col("n") > SMALL_BUCKET)
        ids = small.groupBy("band", "code").agg(F.array_sort(F.collect_list("id")).alias("ids"))
        later = lambda x, i: F.transform(F.slice("ids", i + 2, F.size("ids")), lambda y: F.struct(x.alias("a"), y.alias("b")))
        found.append(ids.select(F.explode(F.flatten(F.transform("ids", later))).alias("p")).select("p.a", "p.b"))
        found.append(large.where("id <> leader").select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")))
        crowded = crowded or large.select("id", "band", "code")
        rows = large.select("id", "band", F.xxhash64("code", "next").alias("code"), "next")
    return reduce(DataFrame.unionByName, found).distinct(), crowded


def _similar(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    side = lambda name: texts.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return both.where(shared >= least * (F.size("a_set") + F.size("b_set") - shared)).select("a", "b")


def joining_links(sets: list[np.ndarray], labels: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Similar pairs that join all sets which similar pairs connect; sets with one label are joined already.

    Each set is compared with those that nothing has reached yet.
    """
    size = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(size)
    mark = np.zeros(codes.max() + 1, np.int32)
    waiting, flat, todo, found = np.arange(len(sets)), codes, [], []
    while len(waiting):
        if todo:
            at = todo.pop()
            own = codes[ends[at] - size[at] : ends[at]]
            mark[own] = 1
            shared = np.add.reduceat(mark[flat], np.cumsum(size[waiting]) - size[waiting])
            mark[own] = 0
            new = waiting[shared >= least * (size[at] + size[waiting] - shared)]
            found += [(at, int(k)) for k in new]
        else:
            new = waiting[:1]
        if len(new):
            reached = np.isin(labels[waiting], labels[new])
            todo += waiting[reached].tolist()
            flat = flat[np.repeat(~reached, size[waiting])]
            waiting = waiting[~reached]
    return found


def _crowded_links(crowded: DataFrame, links: DataFrame, texts: DataFrame, stage: Stage, least: float) -> DataFrame:
    """Links between members of large buckets that ``links`` leave apart.

    Members outside the bucket's largest group meet all others of the bucket;
    those inside it do not meet each other.
    """
    known = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    members = stage.put(crowded.join(known, "id", "left").withColumn("label", F.coalesce("label", "id")), "crowded-labels")
    parts = members.groupBy("band", "code", "label").agg(F.count("*").alias("n"))
    buckets = parts.groupBy("band", "code").agg(F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("main")).where("n > main.n")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    buckets = stage.put(buckets.select(
        "band", "code", F.col("main.label").alias("main"), blocks(F.col("n") - F.col("main.n")).alias("others"), blocks(F.col("main.n")).alias("mains")), "open-buckets")
    place = F.xxhash64("id", "band")
    inside = F.col("label") == F.col("main")
    dealt = members.join(buckets, ["band", "code"]).withColumn(
        "block", F.when(inside, F.col("others") + F.pmod(place, "mains")).otherwise(F.pmod(place, "others")).cast("int"))
    meets = F.when(inside, F.sequence(F.lit(0), F.col("others") - 1)).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("others") + F.col("mains") - 1), F.col("block")))
    dealt = dealt.select("id", "label", "band", "code", "block", F.explode(meets).alias("other")).select(
        "id", "label", "band", "code", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    kind = texts.schema["id"].dataType.simpleString()

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        sets = [s.values.to_numpy() for s in block.column("shingles")]
        labels = np.unique(block.column("label").to_numpy(), return_inverse=True)[1]
        found = np.array(joining_links(sets, labels, least), np.int64).reshape(-1, 2)
        return pa.table({"a": block.column("id").take(pa.array(found[:, 0])), "b": block.column("id").take(pa.array(found[:, 1]))})

    return dealt.join(texts.select("id", "shingles"), "id").groupBy("band", "code", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILAR) -> DataFrame:
    """``id`` and ``group_id``, the smallest id among the documents linked to it."""
    stage = Stage(docs.sparkSession, "near-duplicates")
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _describe_batches, f"id {id_type}, same binary, shingles array<int>, bands array<long>")
    described = stage.put(rows, "described")
    first = stage.put(described.groupBy("same").agg(F.min("id").alias("first")), "first")
    texts = described.join(first.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    texts = stage.put(texts.drop("same"), "texts")

    buckets = Stage(docs.sparkSession, "near-duplicates-buckets")
    pairs, crowded = _candidates(texts, buckets)
    pairs, crowded = stage.put(pairs, "pairs"), stage.put(crowded, "crowded")
    buckets.drop()  # only the pairs and the members of large buckets are needed from here on
    nearest = pairs.groupBy("b").agg(F.min("a").alias("a"))
    links = stage.put(_similar(nearest, texts, least), "links")
    known = connected_components(links, "a", "b")
    label = lambda name: known.select(F.col("node").alias(name), F.col("label").alias(f"{name}_label"))
    open_pairs = pairs.join(label("a"), "a", "left").join(label("b"), "b", "left").where(
        F.coalesce("a_label", "a") != F.coalesce("b_label", "b")).select("a", "b").join(nearest, ["a", "b"], "left_anti")
    links = links.unionByName(stage.put(_similar(open_pairs, texts, least), "more-links"))
    links = links.unionByName(stage.put(_crowded_links(crowded, links, texts, stage, least), "crowded-links"))
    groups = connected_components(links, "a", "b").select(F.col("node").alias("first"), "label")
    classes = first.join(groups, "first", "left").select("same", F.coalesce("label", "first").alias("group_id"))
    return described.select("id", "same").join(classes, "same").select("id", "group_id")
