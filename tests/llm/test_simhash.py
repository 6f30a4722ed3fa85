"""Fingerprint components against all pairs, on small rows made up for the tests."""

import re

import numpy as np
import pytest
import xxhash

from tunestar.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(codes, distance=3):
    label = dict(codes)
    label = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (codes[a] ^ codes[b]).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    base = [f"w{k}" for k in rng.integers(0, 500, 300)]
    edited = {}
    for i in range(40):  # a chain: each text is the one before with one more word changed
        base = base.copy()
        base[int(rng.integers(0, 300))] = f"x{i}"
        edited[100 + i] = " ".join(base)
    return edited | {1: None, 2: "", 3: " \n", 4: "One", 5: "one", 6: "one two", 7: "É   x y", 8: " ".join(base).upper(), 9: "same words again " * 30_000}


def test_components_equal_all_pairs(spark, texts):
    rows = [(i, t, 7, "x") for i, t in texts.items()]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, code int, id string")
    found = simhash.simhash_components(docs).collect()
    codes = {i: plain_fingerprint(t) for i, t in texts.items()}
    label = plain_components(codes)
    assert len(found) == len(rows) + 3
    assert {r.id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{codes[i]:016x}", label[i]) for i in texts}


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (None, "something else altogether")], "doc_id long, text string")
    assert sorted((r.id or 0, r.component_id or 0) for r in simhash.simhash_components(docs).collect()) == [(0, 0), (0, 5), (5, 5)]
    assert simhash.simhash_components(docs.limit(0)).count() == 0


def test_large_buckets_lose_no_link(spark, monkeypatch):
    """Codes that differ only in their low bits all fall into the same buckets."""
    monkeypatch.setattr(simhash, "GROUP", 16)
    codes = [k * 37 % 1024 | 5 << 50 for k in range(0, 300)] + [1 << 63, (1 << 63) - 1]
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    pairs = simhash.close_pairs(spark.createDataFrame([(c,) for c in signed], "code long"), 1).collect()
    parent = {c: c for c in signed}

    def root(c):
        while parent[c] != c:
            c = parent[c]
        return c

    for a, b in pairs:
        assert ((a ^ b) & (1 << 64) - 1).bit_count() <= 1
        parent[max(root(a), root(b))] = min(root(a), root(b))
    want = plain_components(dict(zip(signed, codes)), 1)
    groups = lambda label: sorted(sorted(c for c in signed if label(c) == name) for name in {label(c) for c in signed})
    assert groups(root) == groups(want.get)


def test_close_codes_share_a_block_choice():
    rng = np.random.default_rng(1)
    masks = simhash.block_masks()
    for _ in range(500):
        flipped = sum(1 << int(b) for b in set(rng.integers(0, 64, 3)))
        assert any(not flipped & mask for mask in masks)
