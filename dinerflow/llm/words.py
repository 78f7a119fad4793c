"""Hashes of the words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Characters that a task works on at a time.
BATCH_CHARS = 250_000

ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * ODD
    return x ^ (x >> np.uint64(32))


def text_batches(texts: list[str], rows: int | None = None) -> Iterator[list[str]]:
    """The texts in groups of bounded size; a longer text is a group of its own."""
    group, size = [], 0
    for t in texts:
        if group and (size + len(t) > BATCH_CHARS or len(group) == rows):
            yield group
            group, size = [], 0
        group.append(t)
        size += len(t)
    if group:
        yield group


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: list[str], signs_apart: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(64-bit hash of every word in order, index of its text, number of words by text).

    Words are runs without ASCII white space, with A-Z lower-cased.  With `signs_apart`,
    runs of ASCII punctuation are words of their own.
    """
    encoded = [t.encode().lower() for t in texts]
    raw = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    ends = np.cumsum(np.fromiter((len(t) + 1 for t in encoded), np.int64, len(encoded)))
    kind = ((raw != 32) & ((raw < 9) | (raw > 13))).astype(np.uint8)
    word = kind > 0
    if signs_apart:
        signs = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
        kind[word & signs[raw]] = 2
    starts = np.flatnonzero(word & (kind != np.concatenate([[0], kind[:-1]])))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    # A word's hash is a polynomial of its bytes; the powers run through the whole batch
    # and are taken back by the inverse power at the word's start.
    values = np.where(word, raw.astype(np.uint64) + np.uint64(1), np.uint64(0)) * _powers(len(raw), _BASE)
    hashes = mix(np.add.reduceat(values, starts) * _powers(len(raw), pow(_BASE, -1, 2**64))[starts])
    owner = np.searchsorted(ends, starts, "right")
    return hashes, owner, np.bincount(owner, minlength=len(texts))
