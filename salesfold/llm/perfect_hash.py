"""A minimal perfect hash over 64-bit keys, built and read with array operations.

Keys fall into a bit table a quarter larger than their number. A key alone on its bit
stays there; the others go on to the next, smaller table. A key's slot is the number of set
bits before its own; the counts up to each 64-bit word are stored, so finding a slot takes
as long in a large table as in a small one.
"""

from __future__ import annotations

import numpy as np

from salesfold.llm.textbytes import mix

_SEED = 0xA0761D6478BD642F


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * _SEED % 2**64)) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> bytes:
    """The tables for distinct unsigned 64-bit ``keys``: their number, each one's words, then all words and counts."""
    sizes, words = [], [np.empty(0, "<u8")]
    while len(keys):
        size = -(-len(keys) * 5 // 4 // 64) or 1
        places = _places(keys, len(sizes), 64 * size)
        alone = np.bincount(places, minlength=64 * size) == 1
        sizes.append(size)
        words.append(np.packbits(alone, bitorder="little").view("<u8"))
        keys = keys[~alone[places]]
    words = np.concatenate(words)
    before = np.cumsum(np.bitwise_count(words), dtype="<i8") - np.bitwise_count(words)
    return np.array([len(sizes), *sizes], "<i8").tobytes() + words.tobytes() + before.astype("<i8").tobytes()


def slots(tables: bytes, keys: np.ndarray) -> np.ndarray:
    """The slot of each key, from 0; -1 or any slot for a key that was not among those built."""
    levels = int(np.frombuffer(tables, "<i8", 1)[0])
    sizes = np.frombuffer(tables, "<i8", levels, 8).tolist()
    words = np.frombuffer(tables, "<u8", sum(sizes), 8 * (levels + 1))
    before = np.frombuffer(tables, "<i8", sum(sizes), 8 * (levels + 1 + sum(sizes)))
    found, left, at = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        places = _places(keys[left], level, 64 * size)
        word, bit = at + places // 64, np.uint64(1) << (places % 64).astype(np.uint64)
        here = words[word] & bit != 0
        lower = np.bitwise_count(words[word] & (bit - np.uint64(1)))
        found[left[here]] = (before[word] + lower)[here]
        left, at = left[~here], at + size
    return found
