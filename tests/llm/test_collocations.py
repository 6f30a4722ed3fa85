"""Collocations against plain counting, on small rows made up for the tests."""

import collections
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunestar.llm import collocations


def plain_collocations(rows, least, top):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        gone = {p[i : i + size] for p, a in candidates.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                if 100 * a >= 80 * f[p[i : i + size]]}
        ranked = []
        for p in candidates.keys() - gone:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    text = lambda n: " ".join("abcdefgh"[k] + rng.choice([" ", " ", ",", "\t", "\n", "é"]) for k in rng.integers(0, 8, n))
    return [(["en", None, "fr", ""][i % 4], text(400)) for i in range(24)] + [
        ("en", None), ("en", ""), ("fr", " .,\n"), ("en", "New York City is big. " * 3000), ("en", "new\x0byork"), ("xx", "NEW york"), (None, "  x y x y")]


@pytest.mark.parametrize(("least", "top"), [(30, 2000), (3, 7)])
def test_equals_plain_counting(spark, rows, least, top):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows + rows[:2]], "lang string, text string, n int, phrase string").repartition(3)
    found = collocations.collocations(docs, least=least, top=top).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows + rows[:2], least, top)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_ratio_is_exact_beyond_64_bits(spark):
    values = [(9_007_199_254_740_993_000, 9_007_199_254_740_993_001, 9_223_372_036_854_775_807), (4_611_686_018_427_387_905, 4_611_686_018_427_387_905, 4_611_686_018_427_387_905)]
    found = spark.createDataFrame(values, "a long, l long, r long").select(collocations._ratio(F.col("a"), F.col("l"), F.col("r")).alias("score"))
    assert [r.score for r in found.collect()] == [2_000_000 * a // (left + right) for a, left, right in values]


def test_extension_counts_every_phrase():
    sequence = np.append(0, np.append(np.random.default_rng(2).integers(0, 5, 400), 0))
    plain = collections.Counter(tuple(sequence[i : i + size]) for size in (2, 3, 4) for i in range(len(sequence) - size + 1))
    found = {tuple(row): n for rows, counts in collocations.phrases(sequence, 4) for row, n in zip(rows, counts)}
    assert found == {p: n for p, n in plain.items() if 0 not in p}
