"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has one bit for each of the 64 bits of a hash: it is set if more
than half of the text's three-word shingles, repeats included, have it set.
Texts that share most shingles get fingerprints that differ in few bits.

The bits are cut into ``BLOCKS`` blocks. Two fingerprints that differ in at most
``distance`` bits agree on at least ``BLOCKS - distance`` whole blocks, so each
one is dealt to a bucket for every choice of that many blocks, and only members
of a bucket are compared. Equal fingerprints are one member. Small buckets list
their pairs; larger ones are compared in groups of bounded size, in which a
fingerprint that another has reached is not compared again.

Words are separated by ``[\\x20\\x09-\\x0D]``, with A-Z in lower case. A text of one
or two words is one shingle. Null texts and texts without words have the
fingerprint zero and are linked like all others. Very long texts are worked on in
parts. Rows that repeat an id keep a row each; ids may be null, and a component
of such rows alone has a null id. Other columns are not read, so their names may
clash. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.batches import parts_of_bytes
from tunestar.operators.components import connected_components
from tunestar.operators.staging import Stage

SHINGLE_WORDS = 3
DISTANCE = 3
BLOCKS = 6
SEED = 42
#: Buckets up to this size list all their pairs.
SMALL_BUCKET = 8
#: Members of a larger bucket in one group; two groups are compared at a time.
GROUP = 4096
#: Shingles hashed at once, and bytes of text taken from a batch at once.
_SHINGLES, _BYTES = 1 << 18, 8_000_000


def fingerprint(text: str | None) -> int:
    """The 64-bit fingerprint of a text."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(SHINGLE_WORDS))) if len(words) >= SHINGLE_WORDS else iter([words])
    set_bits, shingles = np.zeros(64, np.int64), 0
    while part := [xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in islice(runs, _SHINGLES)]:
        codes = np.array(part, "<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(codes, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        shingles += len(part)
    return int(np.packbits(2 * set_bits > shingles, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts_of_bytes(batch, "text", _BYTES):
            found = np.array([fingerprint(t.as_py()) for t in part.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found.view(np.int64))], names=["id", "code"])


def block_masks(distance: int = DISTANCE, blocks: int = BLOCKS) -> list[int]:
    """One mask for each choice of blocks that close fingerprints may agree on."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    block = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(block, blocks - distance)]


def joining_links(codes: np.ndarray, distance: int) -> np.ndarray:
    """Pairs of close codes that connect all codes which close pairs connect.

    Each code is compared only with those that nothing has reached yet.
    """
    waiting, todo, found = codes[1:], list(codes[:1]), [np.zeros((0, 2), codes.dtype)]
    while len(waiting):
        if not todo:
            todo, waiting = [waiting[0]], waiting[1:]
        one = todo.pop()
        near = np.bitwise_count(waiting ^ one) <= distance
        reached, waiting = waiting[near], waiting[~near]
        todo.extend(reached)
        found.append(np.column_stack([np.full(len(reached), one), reached]))
    return np.concatenate(found)


def close_pairs(codes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs ``a`` < ``b`` of close codes that connect whatever close pairs connect.

    ``codes`` has distinct 64-bit integers in its column ``code``.
    """
    stage = Stage(codes.sparkSession, "close-codes")
    signed = lambda mask: F.lit(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*(F.col("code").bitwiseAND(signed(m)) for m in block_masks(distance)))
    dealt = codes.select("code", F.posexplode(keys).alias("band", "key"))
    buckets = dealt.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    # Written first, so that the join can split the members of a large bucket.
    members = stage.put(dealt.join(stage.put(buckets, "buckets"), ["band", "key"]), "members")

    lists = members.where(F.col("n") <= SMALL_BUCKET).groupBy("band", "key").agg(F.array_sort(F.collect_list("code")).alias("codes"))
    later = lambda x, i: F.transform(F.slice("codes", i + 2, F.size("codes")), lambda y: F.struct(x.alias("a"), y.alias("b")))
    listed = lists.select(F.explode(F.flatten(F.transform("codes", later))).alias("p")).select("p.a", "p.b")
    listed = listed.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)

    groups = F.ceil(F.col("n") / GROUP).cast("int")
    large = members.where(F.col("n") > SMALL_BUCKET).withColumn("groups", groups).withColumn("own", F.pmod(F.xxhash64("code"), "groups").cast("int"))
    others = F.when(F.col("groups") == 1, F.array("own")).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("groups") - 1), F.col("own")))
    large = large.select("code", "band", "key", "own", F.explode(others).alias("other"))
    large = large.select("code", "band", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(group: pa.Table) -> pa.Table:
        pairs = np.sort(joining_links(group.column("code").to_numpy(), distance), axis=1)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    met = large.groupBy("band", "key", "low", "high").applyInArrow(compare, "a long, b long")
    return listed.unionByName(met).distinct()


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", distance: int = DISTANCE) -> DataFrame:
    """Per row ``id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id among the documents that links of ``distance`` bits or fewer reach."""
    stage = Stage(docs.sparkSession, "simhash")
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_fingerprints, f"id {kind}, code long")
    rows = stage.put(rows, "fingerprints")
    codes = stage.put(rows.groupBy("code").agg(F.min("id").alias("first")), "codes")
    links = stage.put(close_pairs(codes.select("code"), distance), "links")
    reached = connected_components(links, "a", "b").withColumnRenamed("node", "code")
    labelled = codes.join(reached, "code", "left").select("code", "first", F.coalesce("label", "code").alias("label"))
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    # Written first, so that the join can split the rows of a text with very many copies.
    components = stage.put(labelled.join(smallest, "label").select("code", "component_id"), "components")
    digits = F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint")
    return rows.join(components, "code").select("id", digits, "component_id")
