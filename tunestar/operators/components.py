"""Connected components of a graph, distributed.

Every round, each component takes the smallest neighbouring component as its
parent; chains of parents are followed by doubling (the parent's parent, and so
on), and the edges are redrawn between what is left. Rounds grow with the
logarithm of the longest chain, not with its length, and end when no edge is
left. Each step is staged, so lineage stays short; all grouping is by minimum,
with partial aggregation before the shuffle, so a node of any degree is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.staging import Stage


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, label)`` for every node of an edge; the label is its component's smallest node."""
    stage = Stage(edges.sparkSession, "components")
    links = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = stage.put(nodes.select("node", F.col("node").alias("label")), "labels")
    links = stage.put(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    turn = 0
    while not links.isEmpty():
        turn += 1
        parents = stage.put(links.groupBy(F.col("b").alias("child")).agg(F.min("a").alias("parent")), f"parents-{turn}")
        jump = 0
        while True:
            above = parents.select(F.col("child").alias("parent"), F.col("parent").alias("above"))
            if parents.join(above, "parent", "left_semi").isEmpty():
                break
            jump += 1
            parents = stage.put(
                parents.join(above, "parent", "left").select("child", F.coalesce("above", "parent").alias("parent")),
                f"parents-{turn}-{jump}")
        root = lambda name: parents.select(F.col("child").alias(name), F.col("parent").alias(f"{name}_root"))
        labels = stage.put(labels.join(root("label"), "label", "left").select("node", F.coalesce("label_root", "label").alias("label")), f"labels-{turn}")
        moved = links.join(root("a"), "a", "left").join(root("b"), "b", "left")
        a, b = F.coalesce("a_root", "a"), F.coalesce("b_root", "b")
        links = stage.put(moved.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a <> b").distinct(), f"links-{turn}")
    return labels


def min_label_components(members: DataFrame, links: DataFrame, member: str, group: str) -> DataFrame:
    """Label each member with the smallest member that shared groups link it to.

    ``members`` has one column ``member`` (every member, linked or not);
    ``links`` has ``member`` and ``group`` (a member belongs to a group). Each
    member is tied to its group's smallest, never to all others. Returns
    ``(member, label)``.
    """
    belongs = links.select(F.col(member).alias("_member"), F.col(group).alias("_group")).dropna()
    smallest = belongs.groupBy("_group").agg(F.min("_member").alias("_first"))
    edges = belongs.join(smallest, "_group").where("_member <> _first").select("_member", "_first")
    labels = connected_components(edges, "_member", "_first").withColumnRenamed("node", member)
    return members.select(member).distinct().join(labels, member, "left").select(member, F.coalesce("label", member).alias("label"))
