"""The tree of beginnings that conversations share, and what sharing them saves.

Every distinct sequence of first turns is a node; the conversations that begin
with it are its members. A trainer that runs each node once saves the text of its
last turn for all members but one.

Conversations are range-partitioned and sorted by their turns, so those with a
common beginning lie together, also when very many share it. Each run of some
thousand conversations is a shard: its turns get numbers from a dictionary, and its
sequences go into a ternary search tree, medians first, which keeps it balanced. One
pass over the nodes, children before parents, adds up members, leaves and savings.
Only the nodes above a shard's first and last conversation can continue in another
shard. These boundary nodes are summed by a digest of their path, and the sums below
them are passed up over 1, 2, 4, ... levels at a time, each time in one aggregation.

Turns are ordered by number, null first, then by a digest of role and text. Null
roles and texts are empty. Turns without a conversation id are left out. Repeated
rows are turns of their own. A conversation's digests must fit a task's memory, its
texts need not. Other columns are not read, so their names may clash. An empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.staging import Stage

_NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
    "parent binary, key binary, above array<binary>, last_bytes long, ends binary, first_end long")


def turn_lists(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id`` and its ordered ``turns``: a digest of role and text, and the text's bytes."""
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    code = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.struct(F.col(turn_col).alias("turn"), code.alias("code"), F.octet_length(text).cast("long").alias("bytes")).alias("t"))
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["code"].alias("code"), t["bytes"].alias("bytes"))).alias("turns"))


class TurnTree:
    """A ternary search tree over sequences of turn numbers; node 0 is the textless root."""

    def __init__(self):
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        self.lower, self.higher, self.child = [-1], [-1], [-1]
        self.members, self.smallest = [0], [None]

    def _find(self, parent: int, turn: int) -> int:
        """The child of ``parent`` for ``turn``, added if it is missing."""
        side, at, to = self.child, parent, self.child[parent]
        while to >= 0:
            if turn == self.turn[to]:
                return to
            side, at = (self.lower if turn < self.turn[to] else self.higher), to
            to = side[at]
        new = side[at] = len(self.turn)
        self.turn.append(turn)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        self.members.append(0)
        self.smallest.append(None)
        for links in (self.lower, self.higher, self.child):
            links.append(-1)
        return new

    def insert(self, turns: list[int], members: int, smallest: int) -> int:
        """Count ``members`` conversations along their turns; return the last node."""
        node = 0
        for turn in [None, *turns]:
            node = 0 if turn is None else self._find(node, turn)
            self.members[node] += members
            before = self.smallest[node]
            self.smallest[node] = smallest if before is None else min(before, smallest)
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        found = []
        while node >= 0:
            found.append(node)
            node = self.parent[node]
        return found[::-1]


def medians_first(n: int) -> Iterator[int]:
    """0 to ``n`` - 1 so that each comes after the middle of its neighbourhood."""
    todo = [(0, n)]
    for low, high in todo:
        if low < high:
            middle = (low + high) // 2
            yield middle
            todo += [(low, middle), (middle + 1, high)]


def shard_nodes(ids: np.ndarray, sequences: list[np.ndarray], bytes_of: np.ndarray, codes: list[bytes]) -> list[tuple]:
    """The nodes of conversations sorted by their turns, as rows of ``_NODE``.

    ``bytes_of`` and ``codes`` give the text size and the digest of each turn number.
    """
    new = [k for k in range(len(ids)) if not k or not np.array_equal(sequences[k], sequences[k - 1])]
    groups = list(zip(new, [*new[1:], len(ids)]))
    tree, ends = TurnTree(), {}
    last = [0] * len(groups)
    for k in medians_first(len(groups)):
        begin, end = groups[k]
        last[k] = tree.insert(sequences[begin].tolist(), end - begin, int(ids[begin:end].min()))
        ends[last[k]] = ids[begin:end]
    size = len(tree.turn)
    keys = {}
    for node in (*tree.path(last[0]), *tree.path(last[-1])):
        if node not in keys:
            keys[node] = hashlib.md5(keys[tree.parent[node]] + codes[tree.turn[node]]).digest() if node else b""
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    rows = []
    for node in range(size - 1, -1, -1):
        parent, own = tree.parent[node], int(bytes_of[tree.turn[node]]) if node else 0
        listed = ",".join(map(str, sorted(ends[node].tolist()))).encode() if node in ends else None
        if node in keys:
            path = tree.path(node)
            above = [keys[path[-1 - (1 << k)]] for k in range(len(path).bit_length()) if 1 << k < len(path)]
            rows.append((tree.smallest[node], tree.depth[node], None, tree.members[node], children[node], leaves[node], saved[node], None,
                         keys[parent] if node else None, keys[node], above, own, listed, int(ends[node].min()) if listed else None))
            continue
        leaves[node] = leaves[node] or 1
        saved[node] += (tree.members[node] - 1) * own
        children[parent] += 1
        leaves[parent] += leaves[node]
        saved[parent] += saved[node]
        rows.append((tree.smallest[node], tree.depth[node], None if parent in keys else tree.smallest[parent], tree.members[node], children[node], leaves[node],
                     saved[node], hashlib.sha256(listed).hexdigest() if listed else _NO_ENDS, keys.get(parent), None, None, None, None, None))
    return rows


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), *[pa.int64()] * 6, pa.string(), pa.binary(), pa.binary(), pa.list_(pa.binary()), pa.int64(), pa.binary(), pa.int64()]
    names = [part.split()[0] for part in _NODE.split(", ")]
    for batch in batches:
        if not batch.num_rows:
            continue
        turns = batch.column("turns")
        flat = turns.flatten()
        found = flat.field("code").dictionary_encode()
        order = pc.sort_indices(found.dictionary).to_numpy()
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        numbers = number[found.indices.to_numpy()]
        bytes_of = np.zeros(len(order), np.int64)
        bytes_of[numbers] = flat.field("bytes").to_numpy()
        sequences = np.split(numbers, np.cumsum(pc.list_value_length(turns).to_numpy())[:-1])
        rows = shard_nodes(batch.column("conv_id").to_numpy(), sequences, bytes_of, found.dictionary.take(pa.array(order)).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per key over its texts, joined by commas, from rows sorted by key."""
    now, digest = None, None
    for batch in batches:
        done = []
        for key, text in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if key == now:
                digest.update(b",")
            else:
                if digest:
                    done.append((now, digest.hexdigest()))
                now, digest = key, hashlib.sha256()
            digest.update(text)
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["key", "sha"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "sha"])


def _merge_boundaries(parts: DataFrame, stage: Stage) -> DataFrame:
    """The boundary nodes of all shards, each once, with the sums of their whole subtrees."""
    whole = parts.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("above").alias("above"),
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("inner"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"),
        F.first("last_bytes").alias("last_bytes"))
    whole = stage.put(whole, "boundary")
    below = whole.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("outer"))
    whole = whole.join(below, "key", "left").withColumn("n_children", F.col("inner") + F.coalesce("outer", F.lit(0)))
    whole = whole.withColumns({
        "leaves": F.col("leaves") + (F.col("n_children") == 0).cast("long"), "saved": F.col("saved") + (F.col("n_convs") - 1) * F.col("last_bytes")})
    whole = stage.put(whole.drop("inner", "outer"), "boundary-0")
    deepest, turn = whole.agg(F.max("depth")).first()[0] or 0, 0
    while 1 << turn <= deepest:
        passed = whole.select(F.try_element_at("above", F.lit(turn + 1)).alias("key"), "leaves", "saved").where("key is not null")
        passed = passed.groupBy("key").agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        whole = whole.join(passed, "key", "left").withColumns({
            "leaves": F.col("leaves") + F.coalesce("more_leaves", F.lit(0)), "saved": F.col("saved") + F.coalesce("more_saved", F.lit(0))})
        turn += 1
        whole = stage.put(whole.drop("more_leaves", "more_saved"), f"boundary-{turn}")
    lists = parts.where("ends is not null").select("key", "first_end", "ends").repartition("key").sortWithinPartitions("key", "first_end")
    return whole.join(lists.select("key", "ends").mapInArrow(_digest_lists, "key binary, sha string"), "key", "left")


def prefix_tree(lists: DataFrame) -> DataFrame:
    """One row per node, named by its smallest member ``conv_id`` and its ``depth``.

    ``lists`` is as :func:`turn_lists` returns it; ``turns`` may be empty.
    ``parent_conv_id`` is the parent's smallest member, ``n_convs`` counts members,
    ``n_children`` the next nodes, ``n_leaves`` the childless nodes of the subtree;
    ``saved_tokens`` sums, over the subtree, the bytes of each node's last text for
    all members but one. ``ends_sha256`` digests the ids of the members that end here.
    """
    stage = Stage(lists.sparkSession, "prefix-tree")
    order = [F.transform("turns", lambda t: t["code"]), F.col("conv_id")]
    nodes = stage.put(lists.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_shards, _NODE), "nodes")
    boundary = stage.put(_merge_boundaries(nodes.where("key is not null"), stage), "merged")
    shared = boundary.select(
        "conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("sha", F.lit(_NO_ENDS)).alias("ends_sha256"), "parent")
    parents = boundary.select(F.col("key").alias("parent"), F.col("conv_id").alias("above_conv_id"))
    found = nodes.where("key is null").select(*shared.columns).unionByName(shared).join(parents, "parent", "left")
    return found.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id")).drop("parent", "above_conv_id")
