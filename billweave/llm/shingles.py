"""Hashed word shingles of whole texts, computed on the bytes of an Arrow column.

Words are hashed together: a running sum of byte values times powers of an
odd base gives every word's polynomial hash as a difference, without a loop
over words. All arithmetic is modulo 2^64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # text hashed at a time, so memory does not follow the batch size

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_rng = np.random.default_rng(7)
_BYTE = _rng.integers(1, 2**63, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_PLACE = _rng.integers(1, 2**63, 64, np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a public finaliser with its usual constants)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    if _powers.get("length", 0) < length:
        size = max(length, CHUNK_BYTES + 1)
        up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
        up[0] = down[0] = 1
        _powers.update(length=size, up=np.cumprod(up), down=np.cumprod(down))
    return _powers["up"], _powers["down"]


def _hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``data`` and, per text, where its words begin (``len(bounds)`` entries)."""
    up, down = _power_table(len(data) + 1)
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    inner = bounds[(bounds < len(data))]
    first[inner] = word[inner]  # a word ends with its text
    starts = np.flatnonzero(first)
    # blanks add nothing, so a word's sum ends where the next word begins
    total = np.cumsum(np.where(word, _BYTE[data], np.uint64(0)) * up[:len(data)])
    ends = np.append(starts[1:], len(data)) - 1
    before = np.where(starts > 0, total[starts - 1], np.uint64(0)) if len(starts) else np.zeros(0, np.uint64)
    return mix((total[ends] - before) * down[starts]), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, n: int):
    """For every text its sorted, distinct ``n``-word shingles as 64-bit hashes.

    Texts with fewer words, but not none, have one shingle: all their words.
    NULL, empty and blank texts have none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        bounds = offsets[at:end + 1] - offsets[at]
        words, begins = _hash_words(data[offsets[at]:offsets[end]], bounds)
        joined = np.zeros(max(0, len(words) - n + 1), np.uint64)
        for k in range(n):
            joined += words[k:len(words) - n + 1 + k] * _PLACE[k] if len(joined) else joined
        joined = mix(joined)
        for a, b in zip(begins[:-1], begins[1:]):
            if b - a >= n:
                yield np.unique(joined[a:b - n + 1])
            elif b > a:
                yield mix((words[a:b] * _PLACE[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield words[:0]
        at = end
