"""Documents that hold benchmark items, found by greedy string tiling.

Words that a document and an item share in runs of five or more are laid on each other as tiles, the longest
first and none twice. How much of the item the tiles cover decides, so an item whose sentences
were put in another order or apart is found as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.llm.staging import staged
from salesfold.llm.textbytes import Block, blocks, lowered, shingle_hashes, slice_hashes, words

LEAST = 5
COVERAGE = 0.5
#: Words that must be covered at least; a shorter item must be there wholly, as a few common words prove nothing.
LEAST_COVERED = 12
#: Equal places of texts and items that are held at once before neighbours are joined.
PLACES_AT_ONCE = 1 << 20
#: Benchmark text that travels with the tasks at once; a larger benchmark is laid on the documents in several passes.
PASS_BYTES = 8 << 20

Seeds = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
#: Row, item, place in the item, place in the text, and how many equal places follow each other from there.
Runs = np.ndarray


def _seeds(texts: pa.Array) -> Seeds:
    """Fingerprints of all runs of ``LEAST`` words in the items, sorted, with item and place; and the items' words."""
    found, item, place, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], []
    for block in blocks(texts):
        block = lowered(block)
        seen = words(block)
        every = shingle_hashes(slice_hashes(block.data, seen.starts, seen.ends), LEAST)
        inside = np.flatnonzero(seen.row[: len(every)] == seen.row[LEAST - 1 :][: len(every)])
        found.append(every[inside])
        item.append(seen.row[inside] + block.first)
        place.append(inside - (np.cumsum(seen.counts) - seen.counts)[seen.row[inside]])
        sizes.append(seen.counts)
    found, item, place = map(np.concatenate, (found, item, place))
    order = np.argsort(found, kind="stable")
    return found[order], item[order], place[order], np.concatenate([*sizes, np.empty(0, np.int64)])


def _joined(runs: Runs) -> Runs:
    """Runs in order of row and item, those joined that continue each other."""
    row, item, place, text, size = runs
    runs = runs[:, np.lexsort([text, text - place, item, row])]
    row, item, place, text, size = runs
    follows = (np.diff(row) == 0) & (np.diff(item) == 0) & (np.diff(text - place) == 0) & (text[1:] == text[:-1] + size[:-1])
    new = np.flatnonzero(np.concatenate([[True], ~follows])[: len(row)])
    found = runs[:, new]
    if len(new):
        found[4] = np.add.reduceat(size, new)
    return found


def tiles(item: np.ndarray, text: np.ndarray, size: np.ndarray) -> list[tuple[int, int, int]]:
    """Tiles (place in the item, place in the text, words) from runs of places where ``LEAST`` words are equal.

    The longest run becomes a tile, the first in the text of several. What overlaps it is cut off the other runs, and the
    rest is searched again.
    """
    found = []
    while len(item):
        longest = np.flatnonzero(size == size.max())
        first = longest[np.lexsort([item[longest], text[longest]])[0]]
        i, j, n = int(item[first]), int(text[first]), int(size[first]) + LEAST - 1
        found.append((i, j, n))
        for axis, begin in ((0, i), (1, j)):
            at = (item, text)[axis]
            before = np.clip(begin - LEAST - at + 1, 0, size)
            after = np.clip(begin + n - at, 0, size)
            item, text = np.concatenate([item, item + after]), np.concatenate([text, text + after])
            size = np.concatenate([before, size - after])
            left = size > 0
            item, text, size = item[left], text[left], size[left]
    return found


def _laid(seeds: Seeds, coverage: float, block: Block) -> list[tuple[int, int, int, int, int]]:
    """(row, item, covered words, the item's words, tiles) where a text of the block covers enough of an item."""
    known, item, place, sizes = seeds
    if not len(known):
        return []
    lower, rows = lowered(block), []
    seen = words(lower)
    every = shingle_hashes(slice_hashes(lower.data, seen.starts, seen.ends), LEAST)
    low = np.searchsorted(known, every)
    hits = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == every)
    hits = hits[seen.row[hits] == seen.row[hits + LEAST - 1]]
    many = np.searchsorted(known, every[hits], "right") - low[hits]
    total, runs = np.cumsum(many), [np.empty((5, 0), np.int64)]
    edges = np.searchsorted(total, np.arange(0, int(many.sum()) + PLACES_AT_ONCE, PLACES_AT_ONCE), "right")
    for a, b in zip(edges, edges[1:]):
        if a < b:
            which = np.repeat(low[hits[a:b]] - np.cumsum(many[a:b]) + many[a:b], many[a:b]) + np.arange(many[a:b].sum())
            at = np.repeat(hits[a:b], many[a:b])
            runs.append(_joined(np.stack([seen.row[at], item[which], place[which], at, np.ones(len(at), np.int64)])))
    row, number, start, at, size = _joined(np.concatenate(runs, 1))
    edges = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(number) != 0), [True]])) if len(row) else []
    for a, b in zip(edges, edges[1:]):
        words_there = int(sizes[number[a]])
        found = tiles(start[a:b], at[a:b], size[a:b])
        covered = sum(n for _, _, n in found)
        if covered >= min(words_there, max(coverage * words_there, LEAST_COVERED)):
            rows.append((int(row[a]), int(number[a]), covered, words_there, len(found)))
    return rows


def _lay(seeds: Seeds, coverage: float):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(block.first + row, *rest) for block in blocks(batch["text"]) for row, *rest in _laid(seeds, coverage, block)]
            row, number, covered, size, count = (np.array(x, np.int64) for x in (zip(*rows) if rows else [[]] * 5))
            yield pa.record_batch([batch["id"].take(pa.array(row)), *map(pa.array, (number, covered, size, count))], ["id", "number", "covered_words", "item_words", "n_tiles"])

    return emit


def _leave_out(seeds: Seeds, coverage: float, text_at: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(text_at)):
                clean = np.ones(len(block), bool)
                clean[[row for row, *_ in _laid(seeds, coverage, block)]] = False
                yield batch.slice(block.first, len(block)).filter(pa.array(clean))

    return emit


def _number_of_passes(items: DataFrame) -> int:
    total = items.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    return -(-total // PASS_BYTES) or 1


def _passes(items: DataFrame) -> Iterator[pa.Table]:
    """The items (``item``, ``item_text``) in parts of about ``PASS_BYTES``."""
    passes = _number_of_passes(items)
    for k in range(passes):
        yield items.where(F.pmod(F.xxhash64("item_text"), F.lit(passes)) == k).toArrow()


def uncontaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, text_column: str = "text", item_text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``contaminated`` doesn't name, with all their columns.

    Each row is judged by its own text where it is read, so nothing is shuffled and ids don't matter. Null or empty texts stay.
    With a benchmark of several passes, checksums of the texts found are kept instead, and those texts are left out.
    """
    items = benchmark.select(F.col(item_text_column).alias("item_text")).where("item_text is not null")
    if _number_of_passes(items) > 1:
        key = F.sha2(F.col(text_column), 256)
        found = contaminated(docs.select(key.alias("key"), F.col(text_column).alias("text")), items.withColumn("item", F.lit(0)), coverage, "key", "text", "item", "item_text")
        found = found.select("key").distinct()
        return docs.join(found, key == found["key"], "left_anti")
    at = docs.columns.index(text_column)
    for some in _passes(items):
        docs = docs.mapInArrow(_leave_out(_seeds(some["item_text"].combine_chunks()), coverage, at), docs.schema)
    return docs


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Documents that hold ``coverage`` or more of a benchmark item's words, ``LEAST_COVERED`` at least, in runs of five or more.

    A row for each such document and item: their ids, ``covered_words``, ``item_words``, ``n_tiles`` and
    ``coverage``. Words are separated by white space; A-Z count as a-z. Every item is laid on every document,
    ``PASS_BYTES`` of items in each pass over the documents.

    An item of fewer words than ``LEAST_COVERED`` must be there wholly. Null or empty texts match nothing, nor do items of
    fewer than five words, which any text might hold by chance.
    Null ids are kept as they are; repeated rows give repeated results.
    """
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("item_text")).where("item_text is not null")
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    several = _number_of_passes(items) > 1
    id_kind, found = chosen.schema["id"].dataType.simpleString(), []
    for some in _passes(items):
        laid = chosen.mapInArrow(_lay(_seeds(some["item_text"].combine_chunks()), coverage), f"id {id_kind}, number long, covered_words long, item_words long, n_tiles long")
        names = docs.sparkSession.createDataFrame(list(enumerate(some["item"].to_pylist())), f"number long, item {items.schema['item'].dataType.simpleString()}")
        named = laid.join(F.broadcast(names), "number").drop("number")
        # Each pass is written before the next one's items are collected, so the driver never holds a large benchmark.
        found.append(staged(named, "contaminated") if several else named)
    result = reduce(DataFrame.unionByName, found).withColumn("coverage", F.col("covered_words") / F.col("item_words"))
    return result.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "covered_words", "item_words", "n_tiles", "coverage")
