"""Licence notices inside texts, by MinHash over windows and then exact containment.

A notice of some words lies in a window of at most twice as many shingles, so notice and window have a
similarity of 0.4 or more even if a fifth of the notice is changed. ``BANDS`` single-value bands then miss it
once in 3,000 times. What the bands retrieve is checked shingle by shingle. Notices of related licences are
largely the same words, so of several that match one place only the fullest counts.

Marks such as ``SPDX-License-Identifier: MIT`` are too short for shingles; they are read by their label.
"""

from __future__ import annotations

import re
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.llm.license_texts import NOTICES
from salesfold.llm.textbytes import Block, blocks, lowered, mix, shingle_hashes, slice_hashes, words

SHINGLE = 5
BANDS = 16
CONTAINED = 0.8

#: Punctuation doesn't tell notices apart: only letters, digits and bytes of other scripts stay.
_PLAIN = np.full(256, 0x20, np.uint8)
for _byte in [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]:
    _PLAIN[_byte] = _byte

_LABEL = re.compile(rb"licen[cs]e")
_MARK = re.compile(rb"licen[cs]e(?:-identifier)?[ \t]*:[ \t]*[\"']?([a-z0-9.+-]+)")
#: What follows a licence's short name without changing which licence it is.
_VARIANT = re.compile(r"(-only|-or-later|\+)?\.*$")


def _marks(block: Block, names: dict[str, str]) -> list[tuple[int, str, int, int]]:
    """(row, licence, first byte, end) of each label with the short name of a known licence."""
    data, found = lowered(block).data.tobytes(), []
    for label in _LABEL.finditer(data):
        row = int(np.searchsorted(block.offsets, label.start(), "right")) - 1
        mark = _MARK.match(data, label.start(), int(block.offsets[row + 1]))
        if mark and (name := names.get(_VARIANT.sub("", mark[1].decode()))):
            found.append((row, name, mark.start(), mark.end()))
    return found


def _shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every place's shingle, its row (-1 where it would cross texts), and its word's number in the text."""
    block = lowered(block)
    found = words(Block(block.first, _PLAIN[block.data], block.offsets))
    every = shingle_hashes(slice_hashes(block.data, found.starts, found.ends), SHINGLE)
    row = found.row[: len(every)].copy()
    number = np.arange(len(row)) - (np.cumsum(found.counts) - found.counts)[row]
    row[row != found.row[SHINGLE - 1 :][: len(every)]] = -1
    return every, row, number


def _band(shingles: np.ndarray, band: int) -> np.ndarray:
    return mix(shingles ^ np.uint64(0x9E3779B97F4A7C15 * (band + 1) % 2**64))


class Templates:
    """Notices as shingle sets, with their least hash of every band, by window size."""

    def __init__(self, notices: dict[str, list[str]]) -> None:
        self.names, self.sets, self.windows = [], [], {}
        for name, texts in notices.items():
            for block in blocks(pa.array(texts)):
                every, row, _ = _shingles(block)
                for k in range(len(block)):
                    own = np.unique(every[row == k])
                    if len(own):
                        window = 1 << int(2 * len(own) - 1).bit_length() - 1
                        self.windows.setdefault(window, []).append(len(self.sets))
                        self.names.append(name)
                        self.sets.append(own)
        self.short_names = {name.lower(): name for name in notices}
        for name in {"BSD"} & set(notices):
            self.short_names |= {f"bsd-{clauses}-clause": name for clauses in (2, 3, 4)}
        self.least = np.array([[_band(own, b).min() for b in range(BANDS)] for own in self.sets], np.uint64)


def _shortest(places: np.ndarray, values: np.ndarray) -> tuple[int, int]:
    """First and last place of the shortest stretch that has every distinct value."""
    total, latest, best = len(np.unique(values)), OrderedDict(), (int(places[0]), int(places[-1]))
    for place, value in zip(places.tolist(), values.tolist(), strict=True):
        latest[value] = place
        latest.move_to_end(value)
        if len(latest) == total and place - (first := next(iter(latest.values()))) < best[1] - best[0]:
            best = first, place
    return best


def _scan(block: Block, templates: Templates) -> list[tuple[int, str, float, int, int]]:
    """(row, licence, containment, first word, words) of the notices and marks in a block, the fullest of each licence."""
    found = {(r, templates.names[t]): (r, templates.names[t], share, first, size) for r, t, share, first, size in _notices(block, templates)}
    marks = [mark for mark in _marks(block, templates.short_names) if mark[:2] not in found]
    if marks:
        starts = words(Block(block.first, _PLAIN[lowered(block).data], block.offsets)).starts
        for row, name, begin, end in marks:
            text, first, last = np.searchsorted(starts, [block.offsets[row], begin, end]).tolist()
            # The label may begin inside a longer word of letters.
            first -= first == len(starts) or starts[first] != begin
            found.setdefault((row, name), (row, name, 1.0, first - text, last - first))
    return list(found.values())


def _notices(block: Block, templates: Templates) -> list[tuple[int, int, float, int, int]]:
    """(row, template, containment, first word, words) of the notices in a block, the fullest of each licence."""
    every, row, number = _shingles(block)
    if not len(every):
        return []
    near: set[tuple[int, int, int]] = set()
    for band in range(BANDS):
        least, reach = np.where(row < 0, ~np.uint64(0), _band(every, band)), 1
        for window in sorted(templates.windows):
            while reach < window and len(least) > reach:
                least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
            fresh = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
            own = np.array(templates.windows[window])
            values = templates.least[own, band]
            order = np.argsort(values)
            at = np.minimum(np.searchsorted(values[order], least[fresh]), len(own) - 1)
            for place in fresh[values[order][at] == least[fresh]].tolist():
                near.update((place // window, int(t), window) for t in own[values == least[place]])
    matches: dict[tuple[int, int, int, int], float] = {}
    for cell, template, window in sorted(near):
        begin, end = max(0, (cell - 1) * window), min(len(every), (cell + 3) * window)
        hits = begin + np.flatnonzero(np.isin(every[begin:end], templates.sets[template]))
        for r in np.unique(row[hits][row[hits] >= 0]).tolist():
            own = hits[row[hits] == r]
            share = len(np.unique(every[own])) / len(templates.sets[template])
            if share >= CONTAINED:
                first, last = _shortest(own, every[own])
                matches[r, template, first, last + SHINGLE] = share

    def rank(match: tuple[int, int, int, int]) -> tuple[float, bool, int, int]:
        """Fullest first; of equal ones those in one piece, then the longest."""
        _, template, first, end = match
        size = len(templates.sets[template])
        return -matches[match], end - first > 1.5 * (size + SHINGLE), -size, first

    found: dict[tuple[int, str], tuple[int, int, float, int, int]] = {}
    taken, owner = [], np.full(len(every) + SHINGLE, -1)
    for match in sorted(matches, key=rank):
        r, template, first, end = match
        name, place = templates.names[template], owner[first:end]
        rivals = zip(*(x.tolist() for x in np.unique(place[place >= 0], return_counts=True)), strict=True)
        if any(taken[k][0] != name and 2 * shared > min(end - first, taken[k][1]) for k, shared in rivals):
            continue
        place[place < 0] = len(taken)
        taken.append((name, end - first))
        found.setdefault((r, name), (r, template, matches[match], int(number[first]), end - first))
    return list(found.values())


def license_notices(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A row for each document and licence whose notice it holds, anywhere in its text.

    ``license``; ``containment``, the share of the notice's five-word shingles found together (0.8 or more);
    ``first_word`` and ``n_words``, where they lie, counted in words of letters and digits. A-Z count as a-z and
    punctuation doesn't count. Notices need five words; a licence's short name counts after the label ``License:`` or
    ``SPDX-License-Identifier:``. Where notices of several licences match the same
    words, only the licence with the highest containment has a row.

    A null or empty text has no row. Null ids are kept; repeated rows give repeated results.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(notices)
        for batch in batches:
            for block in blocks(batch["text"], 1 << 20):
                found = _scan(block, templates)
                row, name, share, first, size = zip(*found, strict=True) if found else ((),) * 5
                yield pa.record_batch([batch["id"].take(pa.array([block.first + r for r in row], pa.int64())), pa.array(name, pa.string()), pa.array(share, pa.float64()), pa.array(first, pa.int64()), pa.array(size, pa.int64())], ["id", "license", "containment", "first_word", "n_words"])

    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(scan, f"id {kind}, license string, containment double, first_word long, n_words long").withColumnRenamed("id", id_column)
