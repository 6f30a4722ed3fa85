"""Language-model scores by context-tree weighting over bytes.

Every byte is coded as eight binary choices. Each choice has a tree of contexts
-- the bytes before it, up to ``DEPTH`` -- with a Krichevsky-Trofimov estimate
at every node, and the weighting mixes the estimates of all depths by how well
each has coded the training texts. As those estimates depend only on counts,
the trees are built from the counts of byte sequences over the whole corpus.

Texts are scored as their words: A-Z in lower case, white space between words
as one blank, and one end mark. A plain word-frequency score over the same
tokens stands beside it.

Documents are dealt into blocks of bounded size by a hash of their id. A block
asks for the counts of its own distinct words and byte sequences only, so
neither the vocabulary nor the trees are ever held whole.

Null and empty texts are scored as the end mark alone. Rows that repeat an id
are scored each. Without training texts every choice has probability one half.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.operators.staging import Stage

#: Bytes of context; with the byte itself a sequence fits a 64-bit integer.
DEPTH = 5
BLOCK_BYTES = 16_000_000
_END = b"\n"
#: Bytes of text that are worked on at once when counting and when scoring.
_COUNT_PART, _SCORE_PART = 2_000_000, 1_000_000
_HALF = float(np.log(0.5))


def _log_gamma_half(n: np.ndarray) -> np.ndarray:
    """log Gamma(n + 1/2) by Stirling's series, shifted up for small n."""
    x = n + 0.5
    up = x + 6.0
    series = (up - 0.5) * np.log(up) - up + 0.5 * np.log(2 * np.pi) + 1 / (12 * up) - 1 / (360 * up**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to a sequence with these counts."""
    total = _log_gamma_half(zeros + ones + 0.5)
    return _log_gamma_half(zeros) + _log_gamma_half(ones) - total - np.log(np.pi)


def words_of(text: str | bytes | None) -> list[bytes]:
    return (text.encode() if isinstance(text, str) else text or b"").lower().split()


def sequences(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the bytes before it, and where each text ends.

    The nearest byte of context is the most significant, the coded byte the least.
    """
    pad = _END * DEPTH
    bodies = [b" ".join(words) + _END for words in texts]
    raw = np.frombuffer(pad + pad.join(bodies), np.uint8).astype(np.int64)
    keys = raw[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        keys |= raw[DEPTH - back : -back] << (8 * (DEPTH + 1 - back))
    sizes = np.array([len(b) for b in bodies])
    ends = np.cumsum(sizes + DEPTH) - DEPTH
    real = np.ones(len(keys), dtype=bool)
    for shift in range(DEPTH):
        real[ends[:-1] + shift] = False
    return keys[real], np.cumsum(sizes)


class ContextTrees:
    """All trees below a set of two-byte contexts, from counts of byte sequences."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.counts = keys, counts.astype(np.float64)

    def _levels(self, place: int, top: int) -> list[tuple]:
        """For one of the eight choices: from the deepest contexts up to ``top``,
        each row's node, and the nodes' counts and log weighted probabilities."""
        symbol = self.keys & 255
        choice = (1 << place) | (symbol >> (8 - place))
        bit = (symbol >> (7 - place)) & 1
        levels, below = [], None
        nodes, weighted = (self.keys >> 8 << 8) | choice, None
        node_keys, row = np.unique(nodes, return_inverse=True)
        ones = np.bincount(row, self.counts * bit, len(node_keys))
        zeros = np.bincount(row, self.counts * (1 - bit), len(node_keys))
        for depth in range(DEPTH, top - 1, -1):
            if depth < DEPTH:
                cut = 8 * (DEPTH + 1 - depth)
                parents, up = np.unique((node_keys >> cut << cut) | (node_keys & 255), return_inverse=True)
                below = np.bincount(up, weighted, len(parents))
                ones, zeros = (np.bincount(up, x, len(parents)) for x in (ones, zeros))
                node_keys, row = parents, up[row]
            own = log_kt(zeros, ones)
            weighted = own if below is None else np.logaddexp(_HALF + own, _HALF + below)
            levels.append((node_keys, row, zeros, ones, own, weighted))
        return levels

    def summary(self) -> pd.DataFrame:
        """Counts and log weighted probabilities summed by nearest byte and choice."""
        found = []
        for place in range(8):
            node_keys, _, zeros, ones, _, weighted = self._levels(place, 2)[-1]
            near = (node_keys >> (8 * DEPTH)) << 8 | (node_keys & 255)
            found.append(pd.DataFrame({"node": near, "zeros": zeros, "ones": ones, "weighted": weighted}))
        return pd.concat(found).groupby("node", as_index=False).sum()

    def log10_probabilities(self, top: "TopTrees") -> np.ndarray:
        """Per sequence, the log10 probability of its byte after its context."""
        total = np.zeros(len(self.keys))
        near = self.keys >> (8 * DEPTH) << 8
        for place in range(8):
            symbol = self.keys & 255
            choice = (1 << place) | (symbol >> (8 - place))
            is_one = ((symbol >> (7 - place)) & 1).astype(bool)
            mixed, left, last = (x[near | choice] for x in (top.mixed, top.left, top.last))
            for depth, (_, row, zeros, ones, own, weighted) in zip(range(2, DEPTH + 1), reversed(self._levels(place, 2))):
                seen = zeros + ones
                estimate = ((ones + 0.5) / (seen + 1))[row]
                share = 1.0 if depth == DEPTH else np.exp(np.minimum(_HALF + own - weighted, 0))[row]
                here = seen[row] > 0
                mixed = np.where(here, mixed + left * share * estimate, mixed)
                left = np.where(here, left * (1 - share), left)
                last = np.where(here, estimate, last)
            one = mixed + left * last
            total += np.log10(np.where(is_one, one, 1 - one))
        return total


class TopTrees:
    """The two upper levels of every tree: at most 256 contexts of 255 choices."""

    def __init__(self, summary: pd.DataFrame):
        size = 1 << 16
        node = summary["node"].to_numpy(dtype=np.int64)
        zeros, ones, below = (np.bincount(node, summary[c].astype(float), size) for c in ("zeros", "ones", "weighted"))
        own = log_kt(zeros, ones)
        weighted = np.logaddexp(_HALF + own, _HALF + below)
        choice = np.arange(size) & 255
        root_zeros, root_ones, root_below = (np.bincount(choice, x, 256) for x in (zeros, ones, weighted))
        root_own = log_kt(root_zeros, root_ones)
        root_share = np.exp(np.minimum(_HALF + root_own - np.logaddexp(_HALF + root_own, _HALF + root_below), 0))[choice]
        root_estimate = ((root_ones + 0.5) / (root_zeros + root_ones + 1))[choice]
        here, estimate = zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1)
        share = np.exp(np.minimum(_HALF + own - weighted, 0))
        self.mixed = root_share * root_estimate + np.where(here, (1 - root_share) * share * estimate, 0)
        self.left = (1 - root_share) * np.where(here, 1 - share, 1)
        self.last = np.where(here, estimate, root_estimate)


def _pieces(keys: np.ndarray) -> Iterator[slice]:
    """Slices of sorted sequences that keep two-byte contexts whole, of bounded size."""
    near = keys >> (8 * (DEPTH - 1))
    begin = 0
    while begin < len(keys):
        end = min(len(keys), begin + 500_000)
        end = int(np.searchsorted(near, near[end - 1], "right"))
        yield slice(begin, end)
        begin = end


def _whole(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """A partition of distinct sequences, sorted."""
    batches = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(batches).sort_by("gram") if batches else None


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if (table := _whole(batches)) is not None:
        keys, counts = (table.column(c).to_numpy() for c in ("gram", "n"))
        for piece in _pieces(keys):
            yield pa.RecordBatch.from_pandas(ContextTrees(keys[piece], counts[piece]).summary(), preserve_index=False)


def _count_block(table: pa.Table) -> pa.Table:
    """The distinct words and byte sequences of a block, with their training counts."""
    words: Counter = Counter()
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for texts, part in _parts(table, _COUNT_PART):
        trains = part.column("trains").to_numpy(zero_copy_only=False).astype(bool)
        for text, used in zip(texts, trains):
            if used:
                words.update(text)
                words[_END] += 1
            else:
                words.update(dict.fromkeys(text, 0))
                words[_END] += 0
        for used in (True, False):
            if (trains == used).any():
                keys, n = np.unique(sequences([t for t, u in zip(texts, trains) if u == used])[0], return_counts=True)
                found.append((keys, n if used else 0 * n))
        if sum(len(keys) for keys, _ in found) > 1_500_000:
            found = [_added(found)]
    grams, counts = _added(found)
    nothing = lambda n, kind: pa.nulls(n, kind)
    block = table.column("block")[0].as_py()
    asked = pa.concat_tables([
        pa.table({"block": pa.array(np.full(len(words), block, np.int32)), "word": pa.array(list(words), pa.binary()), "gram": nothing(len(words), pa.int64()), "n": pa.array(list(words.values()), pa.int64())}),
        pa.table({"block": pa.array(np.full(len(grams), block, np.int32)), "word": nothing(len(grams), pa.binary()), "gram": pa.array(grams), "n": pa.array(counts)}),
    ])
    return pa.Table.from_batches(asked.to_batches(max_chunksize=50_000))


def _added(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of several counts, and their sums."""
    keys, back = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    return keys, np.bincount(back, np.concatenate([n for _, n in found]), len(keys)).astype(np.int64)


def _parts(table: pa.Table, size: int) -> Iterator[tuple[list[list[bytes]], pa.Table]]:
    """A block's texts as words, a few megabytes at a time."""
    sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in table.column("text")])
    begin = 0
    while begin < table.num_rows:
        before = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, before + size, "right")))
        part = table.slice(begin, end - begin)
        yield [words_of(t) for t in part.column("text").to_pylist()], part
        begin = end


class _Lookup:
    """Values by key: a direct table, and binary search for keys that share a slot."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.slots = np.zeros(1 << 22, np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(keys), dtype=np.int32)

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = self.slots[self._slot(keys)]
        other = np.flatnonzero(self.keys[at] != keys)
        at[other] = np.searchsorted(self.keys, keys[other])
        return self.values[at]


def score_texts(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document by a model of those for which ``trains`` is true.

    Returns ``id``, ``trains``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score`` (log10 probabilities) and ``bits_per_byte``.
    """
    spark, stage = docs.sparkSession, Stage(docs.sparkSession, "context-tree")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    rows = rows.withColumn("block", F.pmod(F.xxhash64(F.col("id").cast("string"), F.lit("block")), F.lit(blocks)).cast("int"))

    asked = rows.select("block", "text", "trains").groupBy("block").applyInArrow(_count_block, "block int, word binary, gram long, n long")
    asked = stage.put(asked, "asked")
    gathered = [F.sum("n").alias("n"), F.collect_list("block").alias("blocks")]
    words = stage.put(asked.where("word is not null").groupBy("word").agg(*gathered), "words")
    totals = words.agg(F.sum("n").alias("tokens"), F.count_if(F.col("n") > 0).alias("kinds")).first()
    tokens, kinds = totals["tokens"] or 0, totals["kinds"]

    near = F.shiftright("gram", 8 * (DEPTH - 1))
    grams = stage.put(asked.where("gram is not null").groupBy("gram").agg(*gathered), "grams")
    by_context = grams.repartition(near)
    summary = by_context.select("gram", "n").mapInArrow(_summaries, "node long, zeros double, ones double, weighted double")
    top = TopTrees(summary.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "weighted")]).toPandas())
    top = spark.sparkContext.broadcast(top)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (table := _whole(batches)) is not None:
            keys, counts = (table.column(c).to_numpy() for c in ("gram", "n"))
            for piece in _pieces(keys):
                value = ContextTrees(keys[piece], counts[piece]).log10_probabilities(top.value)
                part = table.slice(piece.start, piece.stop - piece.start)
                yield from part.select(["gram", "blocks"]).append_column("value", pa.array(value)).to_batches()

    priced = by_context.mapInArrow(predict, "gram long, blocks array<int>, value double")
    answers = priced.select(F.explode("blocks").alias("block"), F.lit(None).cast("binary").alias("word"), "gram", "value").unionByName(
        words.select(F.explode("blocks").alias("block"), "word", F.lit(None).cast("long").alias("gram"), F.col("n").cast("double").alias("value")))

    def score_block(texts: pa.Table, answers: pa.Table) -> pa.Table:
        is_word = answers.column("word").is_valid().to_numpy()
        known = answers.filter(pa.array(is_word))
        count = dict(zip(known.column("word").to_pylist(), known.column("value").to_pylist()))
        priced = answers.filter(pa.array(~is_word))
        price = _Lookup(priced.column("gram").to_numpy(), priced.column("value").to_numpy())
        found = []
        for words, part in _parts(texts, _SCORE_PART):
            seen = np.array([count[w] for text in words for w in (*text, _END)])
            ends = np.cumsum([len(text) + 1 for text in words])
            starts = np.concatenate([[0], ends[:-1]])
            keys, stops = sequences(words)
            begins = np.concatenate([[0], stops[:-1]])
            score = np.add.reduceat(price(keys), begins)
            found.append(pa.table({
                "id": part.column("id"), "trains": part.column("trains"), "n_tokens": pa.array(ends - starts, pa.int64()),
                "n_known": pa.array(np.add.reduceat((seen > 0).astype(np.int64), starts)), "train_tokens": pa.array(np.full(len(words), tokens, np.int64)),
                "base_score": pa.array(np.add.reduceat(np.log10((seen + 1) / (tokens + kinds + 1)), starts)), "score": pa.array(score),
                "bits_per_byte": pa.array(-score / np.log10(2) / (stops - begins)),
            }))
        return pa.concat_tables(found)

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score_block, f"id {id_type}, trains boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")
