"""Nearest neighbours by randomly rotated one-bit codes.

Vectors are centred, brought to unit length and rotated at random; the signs
are the code, one bit per dimension, kept with two scalars: the distance from
the centre and the inner product between the vector and its own code. From
these the inner product with a query is estimated within a known error. A
vector is compared exactly when the bound on its distance does not rule it out.

Vectors and queries are dealt into blocks, and each pair of blocks is one task's
work, so neither side is ever held whole. Vectors that are null, zero or hold
null or non-finite components take no part, nor do those without an id or of
another length than most. With fewer candidates than ``count`` all are returned.
Rows that repeat an id are never neighbours of each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096
#: Standard deviations that the bound on an estimate allows.
ERROR_WIDTH = 4.0
_SEED = 11


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(_SEED).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


class OneBitCodes:
    """Packed sign codes of a block of vectors, with their correction scalars."""

    def __init__(self, vectors: np.ndarray):
        self.centre = vectors.mean(axis=0)
        rest = vectors - self.centre
        self.norm = np.linalg.norm(rest, axis=1)
        self.turn = rotation(vectors.shape[1])
        turned = (rest / np.maximum(self.norm, 1e-300)[:, None]) @ self.turn
        self.bits = np.packbits(turned > 0, axis=1)
        self.size = vectors.shape[1]
        self.own = np.maximum(np.abs(turned).sum(axis=1) / np.sqrt(self.size), 1e-9)
        self.error = ERROR_WIDTH * np.sqrt(np.maximum(1 - self.own**2, 0) / max(1, self.size - 1)) / self.own

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds on squared distances, queries by vectors."""
        rest = queries - self.centre
        norm = np.linalg.norm(rest, axis=1)
        turned = (rest / np.maximum(norm, 1e-300)[:, None]) @ self.turn
        signs = np.unpackbits(self.bits, axis=1, count=self.size).astype(np.float32) * 2 - 1
        guess = (turned.astype(np.float32) @ signs.T) / np.sqrt(self.size) / self.own
        scale = 2 * norm[:, None] * self.norm
        whole = norm[:, None] ** 2 + self.norm**2
        slack = 1e-5 * whole + 1e-12
        return whole - scale * np.minimum(guess + self.error, 1) - slack, whole - scale * np.maximum(guess - self.error, -1) + slack


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, count: int) -> pd.DataFrame:
    """The block's ``count`` nearest per query, by exact distance then id."""
    codes, found = OneBitCodes(vectors), []
    for k in range(0, len(queries), 128):
        low, high = codes.bounds(queries[k : k + 128])
        for q, query_id, lo, hi in zip(queries[k : k + 128], query_ids[k : k + 128], low, high):
            other = ids != query_id
            hi = hi[other]
            limit = np.partition(hi, count - 1)[count - 1] if len(hi) > count else np.inf
            near = np.flatnonzero(other & (lo <= limit))
            exact = np.sqrt(((vectors[near] - q) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], exact))[:count]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, is_query: Column, count: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` (Euclidean distance) of each query's nearest."""
    whole = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("v") > 0) & whole & F.exists("v", lambda x: x != 0))
    sizes = rows.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries"))
    most = sizes.orderBy(F.desc("rows"), "n").first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == most["n"])
    across, down = -(-most["rows"] // BLOCK_VECTORS), max(1, -(-most["queries"] // BLOCK_QUERIES))
    place = F.xxhash64("id", F.lit("block"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = rows.select("id", "v", F.pmod(place, F.lit(across)).cast("int").alias("a"), every(down).alias("d"))
    asked = rows.where("asks").select("id", "v", every(across).alias("a"), F.pmod(place, F.lit(down)).cast("int").alias("d"))

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if block.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in_block(block["id"].to_numpy(), np.stack(block["v"]), queries["id"].to_numpy(), np.stack(queries["v"]), count)

    found = data.groupBy("a", "d").cogroup(asked.groupBy("a", "d")).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
