"""Hash codes of words and word shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def step(turn: int) -> np.uint64:
    """An odd 64-bit constant for each turn."""
    return np.uint64(pow(int(_ODD), turn, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit codes."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code per word (A-Z in lower case) and the number of words per text."""
    bodies = [(t or "").encode().lower() for t in texts]
    raw = np.frombuffer(b"\n".join([*bodies, b""]), np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    word = ~_WHITE[raw]
    edge = np.diff(word.view(np.int8), prepend=np.int8(0))
    begins, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    sizes = ends - begins
    offsets = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(offsets, sizes)
    powers = np.cumprod(np.full(sizes.max(), _ODD | np.uint64(2), np.uint64))
    codes = np.add.reduceat((raw[word].astype(np.uint64) + np.uint64(1)) * powers[place], offsets)
    borders = np.cumsum([len(b) + 1 for b in bodies])
    counts = np.diff(np.searchsorted(begins, borders), prepend=0)
    return mix(codes + sizes.astype(np.uint64)), counts


def shingle_codes(codes: np.ndarray, counts: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A code for every run of ``width`` words of each text, and their number per text.

    A text of fewer words, but at least one, has one shingle of all its words.
    """
    ends = np.cumsum(counts)
    number = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    padded = np.concatenate([codes, np.zeros(width, np.uint64)])
    whose = np.repeat(np.arange(len(counts)), number)
    first = np.cumsum(number) - number
    at = (ends - counts)[whose] + np.arange(number.sum()) - first[whose]
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        inside = at + k < ends[whose]
        total += np.where(inside, padded[at + k], np.uint64(k + 1)) * step(k + 1)
    return mix(total), number
