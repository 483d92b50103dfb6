"""Suffix order of short texts by two-stage sorting, and the groups of equal long strings in it."""

from __future__ import annotations

import numpy as np

from salesfold.llm.textbytes import eights


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (bytes), ordered by their first ``depth`` bytes at least.

    Only suffixes smaller than the one after them are sorted directly. The rest follow from scans
    of the order's buckets, smallest first byte first: whoever stands in front of an
    ordered suffix with a larger byte, or with the same one, comes next in that byte's bucket.
    """
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    rises = text[change + 1] > text[change]
    run = np.searchsorted(change, np.arange(n))
    smaller = np.concatenate([rises, [False]])[run]  # after the last byte comes the end, smaller than all

    direct = np.flatnonzero(smaller)
    padded = np.zeros(n + depth, np.uint8)
    padded[:n] = text
    keys = np.ndarray((n,), f"S{depth}", padded, strides=(1,))
    direct = direct[np.argsort(keys[direct], kind="stable")]
    heads = np.searchsorted(text[direct], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        wave = np.concatenate([np.empty(0, np.int64), *waiting[byte]])
        bucket = []
        while len(wave):
            bucket.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[text[wave] == byte]
        bucket.append(direct[heads[byte] : heads[byte + 1]])
        full = np.concatenate(bucket)
        if not len(full):
            continue
        order.append(full)
        before = full[full > 0] - 1
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        edges = np.searchsorted(text[before], np.arange(byte + 1, 257))
        for larger in np.flatnonzero(np.diff(edges)):
            waiting[byte + 1 + larger].append(before[edges[larger] : edges[larger + 1]])
    return np.concatenate(order)


def equal_strings(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in suffix order, and where each run of equal ``length``-byte strings begins in it.

    ``starts`` is a mask over ``text``. Neighbours are compared by common prefix, as equal strings
    stand side by side. ``length`` is 8 or more.
    """
    order = suffix_order(text, length)
    order = order[starts[order]]
    words = eights(text)
    same = np.ones(max(len(order) - 1, 0), bool)
    for at in [*range(0, length - 8, 8), length - 8]:
        value = words[order + at]
        same &= value[1:] == value[:-1]
    return order, np.flatnonzero(np.concatenate([[True], ~same])) if len(order) else np.empty(0, np.int64)
