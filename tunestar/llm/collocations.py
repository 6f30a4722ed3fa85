"""Phrases whose words belong together, from word indexes of corpus shards.

Every shard of some megabytes of text becomes an FM-index over word ids: the
suffixes of its word sequence in order, the word before each, and for every
phrase the interval of suffixes that begin with it. A second index holds the
reversed sequence; both intervals of a phrase are kept in step, so it can be
extended by a word on either side. Extension enumerates all phrases of up to
``WORDS`` words with their counts, and the counts are summed over the shards.

A phrase can occur ``least`` times only if each word, pair and triple of neighbours
in it does. Two passes count first words and pairs, then triples of frequent pairs,
over the whole corpus, and mark the frequent ones in a filter of ``FILTER_BITS``
bits, the only thing that is sent to all tasks. A false mark, or a full filter in a
very large corpus, makes the last pass count more phrases and changes no result.

Texts are compared with A-Z in lower case. Phrases do not reach over ``.,;:!?`` or
line ends. Each language stands for itself; a null one is ``und``. Null and empty
texts hold no words. Very long texts are a shard of their own. Repeated rows count
each. Phrases of equal score and count are ranked by their UTF-8 bytes. Other
columns are not read, so their names may clash. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.batches import parts_of_bytes
from tunestar.llm.shingles import mix, step, word_codes
from tunestar.operators.staging import Stage

WORDS = 4
LEAST, TOP = 30, 2000
#: A phrase goes if a longer one holds at least this many of a hundred of its occurrences.
ABSORBED_PERCENT = 80
SCORE_SCALE = 2_000_000
FILTER_BITS = 1 << 27
_BITMAP = 1 << 15
_SHARD_BYTES = 8_000_000
#: Bits of the keys that phrases are first counted by; a shared key can only let more phrases through.
_KEY_BITS = np.uint64(40)
_IS_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IN_WORD = ~(_IS_BREAK | np.isin(np.arange(256), list(b" \t")))


def word_sequence(texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
    """The distinct words, and the texts as word numbers from 1, with 0 between pieces."""
    raw = np.frombuffer(b"\n".join([b"", *((t or "").encode().lower() for t in texts), b""]), np.uint8)
    breaks, inside = _IS_BREAK[raw], _IN_WORD[raw]
    edge = np.diff(inside.view(np.int8))
    begins, ends = np.flatnonzero(edge == 1) + 1, np.flatnonzero(edge == -1) + 1
    offsets = np.append(0, np.cumsum(ends - begins)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(raw[inside])]).dictionary_encode()
    piece = np.cumsum(breaks)[begins]
    at = np.arange(1, len(begins) + 1) + np.cumsum(np.diff(piece, prepend=piece[:1]) > 0)
    sequence = np.zeros(at[-1] + 2 if len(at) else 1, np.int64)
    sequence[at] = words.indices.to_numpy() + 1
    return words.dictionary, sequence


class WordIndex:
    """Suffixes of a word sequence, ordered by their first ``WORDS`` words."""

    def __init__(self, sequence: np.ndarray, words: int):
        self.words, self.bits = words + 1, len(sequence).bit_length()
        place = order = np.arange(len(sequence))
        padded = np.append(sequence, np.zeros(WORDS, np.int64))
        for later in reversed(range(WORDS)):  # from the last word to the first, each turn keeping the order so far
            order = order[np.sort(padded[later:][order] << self.bits | place) & ((1 << self.bits) - 1)]
        self.before = sequence[order - 1]
        self._steps = np.sort(self.before << self.bits | place)

    def extend(self, low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every phrase that begins one word before the given ones.

        Per new phrase: the old one, the new word, its occurrences, and how many
        occurrences of the old one have a smaller word before them (which moves
        the interval in the reversed index).
        """
        first = np.cumsum(size) - size
        which = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(which)) - first[which] + low[which]
        found, n = np.unique(which * self.words + self.before[place], return_counts=True)
        which, word = np.divmod(found, self.words)
        return which, word, n, np.cumsum(n) - n - first[which]

    def begin(self, word: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Where the interval begins of ``word`` before the phrase whose interval begins at ``low``."""
        return np.searchsorted(self._steps, (word << self.bits) + low)


def joined_runs(sequence: np.ndarray, joins: np.ndarray) -> np.ndarray:
    """The stretches of two and more words whose neighbours may be joined, with 0 between them.

    ``joins`` tells for each place but the last whether its word goes with the next.
    """
    after = np.append(joins, False)
    used = np.flatnonzero(after | np.append(False, joins))
    at = np.arange(1, len(used) + 1) + np.cumsum(~after[used]) - ~after[used]
    runs = np.zeros(at[-1] + 2 if len(at) else 1, np.int64)
    runs[at] = sequence[used]
    return runs


def phrases(sequence: np.ndarray, words: int, frequent=None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All phrases of two words, then of three and so on: word numbers, one row each, and counts.

    ``frequent`` tells which phrases of three words may be part of a phrase.
    """
    forward, backward = WordIndex(sequence, words), WordIndex(sequence[::-1], words)
    n = np.bincount(sequence, minlength=words + 1)
    use = np.flatnonzero(n[1:]) + 1
    rows, low, n = use[:, None], (np.cumsum(n) - n)[use], n[use]
    back = low
    for length in range(2, WORDS + 1):
        to_the_right = length % 2 == 0
        index, moved, other = (backward, back, low) if to_the_right else (forward, low, back)
        which, word, n, smaller = index.extend(moved, n)
        real = np.flatnonzero(word)
        longer = np.column_stack([rows[which[real]], word[real]] if to_the_right else [word[real], rows[which[real]]])
        if length > 2 and frequent:
            good = frequent(longer[:, -3:] if to_the_right else longer[:, :3])
            real, longer = real[good], longer[good]
        rows, which, word, n = longer, which[real], word[real], n[real]
        moved, other = index.begin(word, moved[which]), other[which] + smaller[real]
        back, low = (moved, other) if to_the_right else (other, moved)
        yield rows, n


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray, np.uint64]]:
    """Per shard and language: words, word sequence, and codes that are the same in all shards."""
    for batch in batches:
        for part in parts_of_bytes(batch, "text", _SHARD_BYTES):
            for lang in pc.unique(part.column("lang")).to_pylist():
                texts = part.filter(pc.equal(part.column("lang"), lang)).column("text").to_pylist()
                words, sequence = word_sequence(texts)
                all_words = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")
                codes = np.append(np.uint64(0), word_codes(all_words.to_pylist())[0])
                yield lang, words, sequence, codes, np.uint64(xxhash.xxh64_intdigest(lang))


class _Marks:
    """Which phrases of up to three words are frequent, by key, in a bitmap of fixed size."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @staticmethod
    def keys(parts: list[np.ndarray], lang: np.uint64) -> np.ndarray:
        """Keys of phrases whose words have the codes in ``parts``, first words first."""
        return mix(sum(codes * step(k + 1) for k, codes in enumerate(parts)) + step(9) * np.uint64(len(parts)) + lang) >> (np.uint64(64) - _KEY_BITS)

    def has(self, parts: list[np.ndarray], lang: np.uint64) -> np.ndarray:
        place = (self.keys(parts, lang) % np.uint64(FILTER_BITS)).astype(np.int64)
        return (self.bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)

    def joins(self, sequence: np.ndarray, codes: np.ndarray, lang: np.uint64) -> np.ndarray:
        """For each place but the last, whether its word and the next are a frequent pair."""
        found = (sequence[:-1] > 0) & (sequence[1:] > 0)
        found[found] = self.has([codes[sequence[:-1][found]], codes[sequence[1:][found]]], lang)
        return found


def _count_keys(lengths: tuple[int, ...], marks):
    """Counts by key of a shard's phrases of these lengths; of three words, only those made of frequent pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, sequence, codes, lang_code in _shards(batches):
            joins = marks.value.joins(sequence, codes, lang_code) if marks else (sequence[:-1] > 0) & (sequence[1:] > 0)
            for length in lengths:
                begins = sequence > 0 if length == 1 else joins if length == 2 else joins[:-1] & joins[1:]
                at = np.flatnonzero(begins)
                keys, n = np.unique(_Marks.keys([codes[sequence[at + k]] for k in range(length)], lang_code), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    return run


def _mark_frequent(rows: DataFrame, least: int) -> _Marks:
    """Mark the words, pairs and triples that occur ``least`` times, triples by the pairs' marks."""
    bits, marks = np.zeros(FILTER_BITS // 8, np.uint8), None
    place = F.pmod("key", F.lit(FILTER_BITS))
    for lengths in ((1, 2), (3,)):
        counts = rows.mapInArrow(_count_keys(lengths, marks), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        found = counts.where(F.col("n") >= least).groupBy((place / _BITMAP).cast("int").alias("part")).agg(
            F.bitmap_construct_agg(place % _BITMAP).alias("bits"))
        for row in found.collect():  # at most FILTER_BITS together
            bits[row.part * _BITMAP // 8 : (row.part + 1) * _BITMAP // 8] |= np.frombuffer(row.bits, np.uint8)
        if marks is None:
            marks = rows.sparkSession.sparkContext.broadcast(_Marks(bits.copy()))
    marks.unpersist()
    return _Marks(bits)


def _count_phrases(marks):
    """Counts of the phrases of a shard that the marks let through, and of all its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, sequence, codes, lang_code in _shards(batches):
            uses = np.bincount(sequence, minlength=len(words) + 1)
            single = np.flatnonzero(marks.value.has([codes[1:]], lang_code)) + 1
            runs = joined_runs(sequence, marks.value.joins(sequence, codes, lang_code))
            frequent = lambda triples: marks.value.has([codes[column] for column in triples.T], lang_code)
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([""]), pa.array([uses[1:].sum()])], names=["lang", "phrase", "n"])
            for rows, n in ((single[:, None], uses[single]), *phrases(runs, len(words), frequent)):
                texts = pc.binary_join_element_wise(*(words.take(pa.array(column - 1)) for column in rows.T), " ")
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), texts, pa.array(n)], names=["lang", "phrase", "n"])

    return run


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how closely their parts belong together.

    ``lang``, ``rank``, ``phrase``; ``a``, ``l`` and ``r``: occurrences of the phrase
    and of the two parts at its weakest cut; ``n``: words of the language; ``score``:
    ``a`` over ``l + r``, in parts of ``SCORE_SCALE``.
    """
    spark = docs.sparkSession
    stage = Stage(spark, "collocations")
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    marks = spark.sparkContext.broadcast(_mark_frequent(rows, least))
    counts = rows.mapInArrow(_count_phrases(marks), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    counts = stage.put(counts.where((F.col("n") >= least) | (F.col("phrase") == "")), "counts")
    marks.unpersist()

    words = F.split("phrase", " ")
    text_of = lambda begin, length: F.array_join(F.slice(words, begin, length), " ")
    grams = counts.withColumn("words", F.size(words))
    candidates = grams.where("words > 1")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"left": text_of(F.lit(1), F.col("k")), "right": text_of(F.col("k") + 1, F.col("words"))})
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    scored = cuts.withColumn("score", _ratio(F.col("n"), F.col("l"), F.col("r")))
    scored = scored.groupBy("lang", "phrase").agg(F.first("n").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # A phrase one word longer holds at least as many occurrences as one that is longer still.
    shorter = F.explode(F.array(text_of(F.lit(1), F.col("words") - 1), text_of(F.lit(2), F.col("words") - 1)))
    longer = grams.where("words > 2").select("lang", shorter.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    wide = lambda name: F.col(name).cast("decimal(20,0)")
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (wide("longer") * 100 < wide("a") * ABSORBED_PERCENT))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("words"))
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score")


def _ratio(both: Column, left: Column, right: Column) -> Column:
    """``SCORE_SCALE * both / (left + right)`` rounded down, exact beyond 64 bits."""
    wide = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", wide(both) * F.lit(SCORE_SCALE), wide(left) + wide(right))
