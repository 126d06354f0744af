"""Words of UTF-8 texts as numpy arrays, for use inside Arrow functions.

A word is a maximal run of characters other than space and the five control
characters tab to carriage return. These separators are single bytes in UTF-8,
so words are found and hashed on the raw bytes of many texts at once.
Null texts count as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20   # texts are processed in groups of about this size; arrays of their words take many times that
HASH_BYTES = 1 << 18    # bytes hashed at a time; longer words are digested whole

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = _powers(_BASE, 2 * HASH_BYTES + 1)
_INVERSES = _powers(pow(_BASE, -1, 2**64), HASH_BYTES + 1)


class Words(NamedTuple):
    """``hashes`` of all words in order; text ``i`` has the words
    ``bounds[i]:bounds[i + 1]``, at bytes ``starts``:``ends`` of ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` and each text's bounds in them."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]], bounds - bounds[0]


def pieces(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Cut ``texts`` into runs of about PIECE_BYTES, with each run's position."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + PIECE_BYTES, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    cuts = np.flatnonzero(np.diff(starts // HASH_BYTES)) + 1
    for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, len(starts)]):
        if lo == hi:
            continue
        s, e = starts[lo:hi], ends[lo:hi]
        long = e - s > HASH_BYTES
        first, last = s[0], min(e[-1], s[0] + 2 * HASH_BYTES)
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[first:last]] * _POWERS[: last - first], out=sums[1:])
        e = np.minimum(e, last)
        out[lo:hi] = (sums[e - first] - sums[s - first]) * _INVERSES[s - first]
        for i in np.flatnonzero(long):
            digest = hashlib.blake2b(data[starts[lo + i]: ends[lo + i]].tobytes(), digest_size=8)
            out[lo + i] = int.from_bytes(digest.digest(), "little")
    return mix(out + (ends - starts).astype(np.uint64))


def split_words(texts: pa.Array) -> Words:
    """Find and hash the words of ``texts``."""
    data, offsets = text_bytes(texts)
    inside = ~_IS_SPACE[data]
    text_start = np.zeros(len(data) + 1, bool)
    text_start[offsets] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | text_start[1:-1]
    stops[:-1] &= ~inside[1:] | text_start[1:-1]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(stops) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), _hash_spans(data, starts, ends))


def text_of_word(words: Words) -> np.ndarray:
    """The index of the text that each word belongs to."""
    return np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one text, and the index of each
    run's first word, in order."""
    count = len(words.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = np.repeat(words.bounds[1:], np.diff(words.bounds))[:count]
    at = np.flatnonzero(np.arange(count) + n <= last)
    total = np.zeros(len(at), np.uint64)
    for i in range(n):
        total = total * np.uint64(0x2545F4914F6CDD1D) + words.hashes[at + i]
    return mix(total), at
