"""Vectorised work on the UTF-8 bytes of Arrow text columns: words, hashes, shingles.

A block is the concatenated bytes of some rows plus their offsets. Blocks are cut by
bytes, so memory does not depend on how many rows an Arrow batch holds; only a single
longer text makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

BLOCK_BYTES = 2 << 20
LONG_WORD = 256

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


@dataclass
class Block:
    """``data[offsets[i]:offsets[i + 1]]`` is the text of row ``first + i`` of the batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column in blocks of about ``limit`` bytes; a null counts as an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Block(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> _HALF)) * _MIX
    x = (x ^ (x >> _HALF)) * _MIX
    return x ^ (x >> _HALF)


def eights(data: np.ndarray) -> np.ndarray:
    """For every byte, the eight bytes from it on as one little-endian number (zeros follow the end)."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    return np.ndarray((len(data) + 1,), np.dtype("<u8"), padded, strides=(1,))


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of ``data``, equal for equal bytes."""
    size = ends - starts
    found = mix(size.astype(np.uint64) * _ODD + np.uint64(1))
    words = eights(data)
    left = np.flatnonzero((size > 0) & (size <= LONG_WORD))
    at = 0
    while len(left):
        rest = np.minimum(size[left] - at, 8)
        value = words[starts[left] + at] & (~np.uint64(0) >> (np.uint64(64) - np.uint64(8) * rest.astype(np.uint64)))
        found[left] = mix(found[left] ^ value) * _ODD
        at += 8
        left = left[size[left] > at]
    for i in np.flatnonzero(size > LONG_WORD):
        found[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return found


@dataclass
class Words:
    """Words of a block in order: bytes ``starts`` to ``ends`` of row ``row``."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    counts: np.ndarray


def words(block: Block) -> Words:
    """Runs of bytes other than space and U+0009 to U+000D; none crosses a text's end."""
    inside = ~_SPACE[block.data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = block.offsets[:-1] < block.offsets[1:]
    edges = block.offsets[:-1][filled]
    opens[edges] = inside[edges]
    edges = block.offsets[1:][filled] - 1
    closes[edges] = inside[edges]
    starts = np.flatnonzero(opens)
    counts = np.diff(np.searchsorted(starts, block.offsets))
    return Words(starts, np.flatnonzero(closes) + 1, np.repeat(np.arange(len(block)), counts), counts)


def lowered(block: Block) -> Block:
    """The block with A-Z in lower case; other characters stay."""
    return Block(block.first, _LOWER[block.data], block.offsets)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` following words, also those that cross from one text to the next."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    found = hashes[: len(hashes) - size + 1] * _ODD + np.uint64(size)
    for k in range(1, size):
        found = (found ^ (found >> _HALF)) * _MIX + hashes[k : len(hashes) - size + 1 + k]
    return mix(found)


def text_shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (row, hash), sorted by both.

    A text with fewer words than ``size`` has its whole word sequence as one shingle;
    one without words has none.
    """
    found = words(block)
    hashes = slice_hashes(block.data, found.starts, found.ends)
    every = shingle_hashes(hashes, size)
    whole = found.row[: len(every)] == found.row[size - 1 :][: len(every)]
    rows, values = [found.row[: len(every)][whole]], [every[whole]]
    first = np.cumsum(found.counts) - found.counts
    for count in range(1, size):
        short = np.flatnonzero(found.counts == count)
        if len(short):
            parts = hashes[first[short][:, None] + np.arange(count)]
            value = parts[:, 0] * _ODD + np.uint64(count)
            for k in range(1, count):
                value = (value ^ (value >> _HALF)) * _MIX + parts[:, k]
            rows.append(short)
            values.append(mix(value))
    row, value = np.concatenate(rows), np.concatenate(values)
    order = np.argsort(value, kind="stable")
    order = order[np.argsort(row[order], kind="stable")]
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]
