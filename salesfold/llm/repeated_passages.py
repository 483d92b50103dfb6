"""Removal of passages that an earlier document already has, by suffix sorting.

Every string of ``length`` bytes lies around an anchor: of the 16-byte strings inside it, the one
with the smallest hash. Equal strings have equal anchors, so anchors bring together whatever
may be equal:

1. Anchors meet by hash; those that only one document has are done with.
2. The text around each remaining anchor goes to that anchor's bucket, where suffix sorting puts
   equal strings side by side and the smallest document id of each run decides.
3. The documents' own text is cut.

Copies of a whole text are recognised by a checksum first, so a text repeated by a third of
all documents takes part once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from salesfold.llm.staging import staged
from salesfold.llm.suffix_sort import equal_strings
from salesfold.llm.textbytes import Block, blocks, eights, mix, slice_hashes

GRAM = 16
#: Bytes that a task works on at once.
WORK_BYTES = 1 << 20
#: Text bytes for each bucket of anchors; a bucket's anchors fit in a task's memory many times.
BUCKET_TEXT = 4 << 20
LAST = 2**63 - 1
DIGEST = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]


def anchors(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each anchor's row and hash, and the first and last start of the strings that it stands for."""
    data, size = block.data, np.diff(block.offsets)
    window = length - GRAM + 1
    if len(data) < length or size.max(initial=0) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    words = eights(data)
    hashes = mix(words[: len(data) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15) + words[8 : len(data) - GRAM + 9])
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach < window:
        step = min(reach, window - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    full = np.flatnonzero(size >= length)
    edges = np.zeros(len(data) + 1, np.int8)
    np.add.at(edges, block.offsets[full], 1)
    np.add.at(edges, block.offsets[full + 1] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(edges[:-1], dtype=np.int8))
    place = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    first, last = starts[new], starts[np.concatenate([new[1:], [len(starts)]]) - 1]
    return np.searchsorted(block.offsets, first, "right") - 1, hashes[place[new]], first, last


def _by_bucket(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    bucket = ((hashes >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for k in np.flatnonzero(np.diff(edges)):
        yield int(k), order[edges[k] : edges[k + 1]]


def _numbers(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for chunk in column.chunks for x in chunk])


def _anchor_rows(length: int, buckets: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            rows, values, held = [], [], 0
            for block, _ in _pieces(batch["text"], length):
                row, hashes, _, _ = anchors(block, length)
                # In a run of one character, or of a few in turn, neighbours are alike.
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
                rows.append(keys[block.first + row[new]])
                values.append(hashes[new])
                held += len(block.data)
                if held >= 4 * WORK_BYTES:
                    yield packed(np.concatenate(rows), np.concatenate(values))
                    rows, values, held = [], [], 0
            if rows:
                yield packed(np.concatenate(rows), np.concatenate(values))

    def packed(keys: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        picked = list(_by_bucket(hashes, buckets))
        columns = [pa.array([k for k, _ in picked], pa.int32()), *(pa.array([x[i].tobytes() for _, i in picked], pa.binary()) for x in (hashes, keys))]
        return pa.record_batch(columns, ["bucket", "hashes", "keys"])

    return emit


def _pieces(texts: pa.Array, length: int) -> Iterator[tuple[Block, int]]:
    """The texts in blocks that suit the processor's cache, each with the place in its text where it begins.

    Only a long text is cut. Its pieces overlap, so that each string of ``length`` bytes lies in one of them.
    """
    for block in blocks(texts, WORK_BYTES):
        if len(block.data) <= 2 * WORK_BYTES:
            yield block, 0
            continue
        for at in range(0, len(block.data) - length + 1, WORK_BYTES):
            part = block.data[at : at + WORK_BYTES + length - 1]
            yield Block(block.first, part, np.array([0, len(part)])), at


def _shared_anchors(table: pa.Table) -> pa.Table:
    """(key, hash) of the anchors in a bucket that several documents have."""
    hashes, keys = _numbers(table["hashes"], "<u8"), _numbers(table["keys"], "<i8")
    order = np.argsort(hashes)
    hashes, keys = hashes[order], keys[order]
    new = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    several = np.minimum.reduceat(keys, new) < np.maximum.reduceat(keys, new)
    chosen = np.repeat(several, np.diff(np.concatenate([new, [len(keys)]])))
    return pa.table({"key": keys[chosen], "hash": hashes[chosen].view(np.int64)})


def _surroundings(length: int, buckets: int):
    """The text around each shared anchor: its document's rank and key, where it begins there, and its bytes."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ranks = batch["key"].to_numpy(), batch["rank"].to_numpy()
            for block, begin in _pieces(batch["text"], length):
                row, hashes, first, last = anchors(block, length)
                lists = batch["shared"].slice(block.first, len(block))
                wanted = mix(lists.flatten().to_numpy().view(np.uint64) ^ mix(np.repeat(np.arange(len(block)), lists.value_lengths().to_numpy()).astype(np.uint64)))
                chosen = np.flatnonzero(np.isin(mix(hashes ^ mix(row.astype(np.uint64))), wanted))
                row, hashes, first, last = row[chosen], hashes[chosen], first[chosen], last[chosen]
                size = last - first + length
                # Equal neighbours that overlap are sent once, with how far the last one lies behind the first.
                alike = slice_hashes(block.data, first, first + size)
                new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (alike[1:] != alike[:-1]) | (np.diff(first) > length)])[: len(first)])
                reach = first[np.append(new[1:], len(first))[: len(new)] - 1] - first[new]
                row, hashes, first, size = row[new], hashes[new], first[new], size[new]
                picked = list(_by_bucket(hashes, buckets))
                yield pa.record_batch(
                    [
                        pa.array([k for k, _ in picked], pa.int32()),
                        *(pa.array([x[i].tobytes() for _, i in picked], pa.binary()) for x in (keys[block.first + row], ranks[block.first + row], begin + first - block.offsets[row], reach, size.astype(np.int32))),
                        pa.array([block.data[_ranges(first[i], size[i])].tobytes() for _, i in picked], pa.binary()),
                    ],
                    ["bucket", "keys", "ranks", "starts", "reaches", "sizes", "texts"],
                )

    return emit


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _earlier(length: int):
    """For a bucket's surroundings: (key, start, end) of what a document with a smaller rank has too."""

    def decide(table: pa.Table) -> pa.Table:
        keys, ranks, starts, reaches, sizes, text = (_numbers(table[c], k) for c, k in (("keys", "<i8"), ("ranks", "<i8"), ("starts", "<i8"), ("reaches", "<i8"), ("sizes", "<i4"), ("texts", "u1")))
        sizes = sizes.astype(np.int64)
        at = np.cumsum(sizes) - sizes
        # Equal surroundings count once, for their first document; in the others all of it is repeated.
        _, which = np.unique(slice_hashes(text, at, at + sizes), return_inverse=True)
        order = np.lexsort([ranks, which])
        heads = order[np.concatenate([[True], which[order][1:] != which[order][:-1]])]
        later = ranks > ranks[heads][which]

        joined = np.zeros(int((sizes[heads] + 1).sum()), np.uint8)  # a zero byte after each
        begin = np.cumsum(sizes[heads] + 1) - sizes[heads] - 1
        joined[_ranges(begin, sizes[heads])] = text[_ranges(at[heads], sizes[heads])]
        full = np.zeros(len(joined), bool)
        full[_ranges(begin, sizes[heads] - length + 1)] = True
        places, new = equal_strings(joined, full, length)
        owner = np.searchsorted(begin, places, "right") - 1
        rank = ranks[heads][owner]
        least = np.repeat(np.minimum.reduceat(rank, new), np.diff(np.concatenate([new, [len(places)]])))
        repeated = np.zeros(len(joined) + 1, np.int8)
        repeated[places[least < rank]] = 1
        steps = np.diff(repeated, prepend=0)
        opens, closes = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
        owner = np.searchsorted(begin, opens, "right") - 1

        # The first document may have the same surroundings at several places.
        first = np.flatnonzero(~later)
        first = first[np.argsort(which[first], kind="stable")]
        low, high = np.searchsorted(which[first], owner), np.searchsorted(which[first], owner, "right")
        own = first[_ranges(low, high - low)]
        shift = np.repeat(opens - begin[owner], high - low)
        extent = np.repeat(closes - opens + length - 1, high - low)
        return pa.table({"key": np.concatenate([keys[later], keys[own]]), "start": np.concatenate([starts[later], starts[own] + shift]), "end": np.concatenate([(starts + sizes + reaches)[later], (starts + reaches)[own] + shift + extent])})

    return decide


def _cut(length: int, with_text: bool):
    """Each text without its repeated ranges; a copy of an earlier text is all repeated if it is long enough."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies, rows = batch["copy"].to_pylist(), []
            for i, copy in enumerate(copies):
                text = np.frombuffer(batch["text"][i].as_buffer(), np.uint8)
                edges = np.zeros(len(text) + 1, np.int32)
                if copy and len(text) >= length:
                    edges[0] = 1
                elif not copy and batch["ranges"][i].is_valid:
                    ranges = batch["ranges"][i].values
                    np.add.at(edges, ranges.field("start").to_numpy(), 1)
                    np.add.at(edges, ranges.field("end").to_numpy(), -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = text[~gone].tobytes()
                runs = int((gone[1:] & ~gone[:-1]).sum()) + int(gone[:1].sum())
                rows.append((kept.decode(errors="ignore") if with_text else None, len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 5
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.record_batch([batch["row"], *map(pa.array, columns, kinds)], ["row", "kept", *DIGEST])

    return emit


def without_repeats(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text", with_text: bool = True) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    Per row: its id, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed runs), ``kept_sha256`` of the
    remaining bytes and, if ``with_text``, all columns of ``docs`` with the remaining text in ``text_column`` (where a
    cut falls inside a character, its broken bytes go too). Strings are compared as UTF-8
    bytes of the unchanged texts and never cross texts; overlaps count. ``length`` is 24 or more.

    A null text counts as empty. A null id counts as the largest. Rows with the same id are one
    document in parts: they remove nothing from each other. A column of ``docs`` that has the name of a
    result stays and hides that result. An empty table gives an empty result.
    """
    own = [c for c in docs.columns if c != text_column] if with_text else [id_column]
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.struct(*own).alias("row")).withColumn("sha", F.sha2("text", 256))
    rows = rows.withColumns({"key": F.xxhash64("id", "sha"), "rank": F.coalesce(F.col("id").cast("long"), F.lit(LAST))})
    info = staged(rows.select("key", "rank", "sha", F.octet_length("text").cast("long").alias("n_bytes")), "texts")
    firsts = info.groupBy("sha").agg(F.min(F.struct("rank", "key")).alias("first")).select("sha", "first.*").withColumnsRenamed({"rank": "first_rank", "key": "first_key"})
    total = info.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // BUCKET_TEXT))

    # All three joins below read the same columns, so that one exchange of the texts serves them.
    columns = ["key", "rank", "text", "row"]
    texts = rows.select(columns).repartition("key")
    distinct = texts.join(firsts.select(F.col("first_key").alias("key")), "key")
    met = distinct.select(columns).mapInArrow(_anchor_rows(length, buckets), "bucket int, hashes binary, keys binary")
    shared = met.groupBy("bucket").applyInArrow(_shared_anchors, "key long, hash long").groupBy("key").agg(F.collect_set("hash").alias("shared"))
    around = texts.join(shared, "key").select(*columns, "shared").mapInArrow(_surroundings(length, buckets), "bucket int, keys binary, ranks binary, starts binary, reaches binary, sizes binary, texts binary")
    ranges = around.groupBy("bucket").applyInArrow(_earlier(length), "key long, start long, end long").groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    copies = info.join(firsts, "sha").groupBy("key").agg(F.max(F.col("rank") > F.col("first_rank")).alias("copy"))
    marked = texts.join(copies, "key").join(ranges, "key", "left").select(*columns, "copy", "ranges")
    result = StructType([rows.schema["row"], StructField("kept", StringType()), *(StructField(c, StringType() if c == "kept_sha256" else LongType()) for c in DIGEST)])
    cut = marked.mapInArrow(_cut(length, with_text), result)
    kept = [F.col("kept").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in (docs.columns if with_text else own)]
    return cut.select(*kept, *(c for c in DIGEST if c not in own))
