"""Token id files with keyed access.

A corpus is a Parquet folder with one row per shard of about ``SHARD_TOKENS`` ids:

* ``payload``: the ids of all its documents, little-endian unsigned, ``width`` bytes each
* ``keys``, ``ends``: each document's id and where its ids end, in order (64-bit numbers)
* ``slots``: a minimal perfect hash of the keys; ``fingerprints`` and ``places`` have, at a
  key's slot, 32 bits of another hash of it and its position in the shard
* ``first_key``, ``last_key``: which shard may hold a key
* ``part``, ``part_start``: where the shard stands in the whole stream
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfold.llm import perfect_hash
from salesfold.llm.stream_positions import with_stream_start
from salesfold.llm.textbytes import blocks, mix
from salesfold.llm.tokenizing import encoder

SHARD_TOKENS = 1 << 20
SHARDS = "part int, part_start long, n_tokens long, first_key long, last_key long, width int, keys binary, ends binary, slots binary, fingerprints binary, places binary, payload binary"


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype("<u4")


def _shard(part: int, start: int, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> dict:
    distinct, first = np.unique(keys, return_index=True)
    distinct = distinct.view(np.uint64)
    tables = perfect_hash.build(distinct)
    order = np.argsort(perfect_hash.slots(tables, distinct))
    return {
        "part": part, "part_start": start, "n_tokens": len(ids), "first_key": int(keys[0]), "last_key": int(keys[-1]), "width": ids.itemsize,
        "keys": keys.astype("<i8").tobytes(), "ends": np.cumsum(sizes).astype("<i8").tobytes(), "slots": tables,
        "fingerprints": _fingerprints(distinct[order]).tobytes(), "places": first[order].astype("<u4").tobytes(), "payload": ids.tobytes(),
    }


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the ids in ascending order of the ids of ``docs``.

    Texts are range-partitioned and sorted by id first, so a shard covers a range of ids. A
    null or empty text is its end id alone. Of rows with the same id all are written and
    the first is found by its key. Ids are whole numbers; a null id raises an error, as
    nothing could find that row again. An existing ``path`` raises an error and stays.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, held = TaskContext.get().partitionId(), 0, []
        kind = "<u2" if encoder(tokenizer).size <= 1 << 16 and end_id < 1 << 16 else "<u4"

        def shard() -> pa.RecordBatch:
            keys, sizes, ids = (np.concatenate(x) for x in zip(*held, strict=True))
            return pa.RecordBatch.from_pylist([_shard(part, start, keys, sizes, ids)], schema)

        for batch in batches:
            for block in blocks(batch["text"], 2 << 20):
                ids, begins = encoder(tokenizer).tokens(block)
                ids = np.insert(ids, begins[1:], end_id).astype(kind)
                held.append((batch["key"].slice(block.first, len(block)).to_numpy(), np.diff(begins) + 1, ids))
                if sum(len(x[2]) for x in held) >= SHARD_TOKENS:
                    yield shard()
                    start += sum(len(x[2]) for x in held)
                    held.clear()
        if held:
            yield shard()

    binary, number = pa.binary(), pa.int64()
    schema = pa.schema([(n, {"int": pa.int32(), "long": number, "binary": binary}[t]) for n, t in (x.split() for x in SHARDS.split(", "))])
    key = F.coalesce(F.col(id_column).cast("long"), F.raise_error(F.lit(f"{id_column} is null: the row could not be found again")).cast("long"))
    ordered = docs.select(key.alias("key"), F.col(text_column).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(encode, SHARDS).write.option("parquet.block.size", 32 << 20).parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of the files: key, start, n_tokens, ids, ids_crc32.

    Each shard's keys are looked up in its index like any others, which also proves that every document can be found.

    ``start`` counts the ids of all documents before it. ``ids`` (little-endian unsigned
    32-bit) are left out if ``with_ids`` is false.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                keys, copies = np.unique(np.frombuffer(shard["keys"], "<i8"), return_counts=True)
                here, place = _located(shard, keys)
                if not here.all():
                    raise ValueError("the index of a shard lacks some of its keys")
                # Documents with the same key follow each other.
                place = np.repeat(place - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
                ends = np.concatenate([[0], np.frombuffer(shard["ends"], "<i8")])
                ids = np.frombuffer(shard["payload"], f"<u{shard['width']}").astype("<u4")
                starts, sizes = ends[place], ends[place + 1] - ends[place]
                kept = [ids[a : a + n] for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
                yield pa.record_batch(
                    [pa.array(np.repeat(keys, copies)), pa.array(shard["stream_start"] + starts), pa.array(sizes), pa.array([x.tobytes() if with_ids else None for x in kept], pa.binary()), pa.array([zlib.crc32(x) for x in kept], pa.int64())],
                    ["key", "start", "n_tokens", "ids", "ids_crc32"],
                )

    shards = with_stream_start(spark.read.parquet(path)).select("stream_start", "width", "keys", "ends", "slots", "fingerprints", "places", "payload")
    found = shards.mapInArrow(documents, "key long, start long, n_tokens long, ids binary, ids_crc32 long")
    return found if with_ids else found.drop("ids")


def look_up(spark: SparkSession, path: str, keys: Sequence[int]) -> DataFrame:
    """The ids of the documents with the given keys: key, n_tokens, ids; keys that are not there give no row.

    Only shards whose key range holds one of them are opened. There the perfect hash takes
    each key straight to its place in the payload. ``keys`` is a request, not a corpus: it
    travels with every task.
    """
    asked = np.unique(np.array(keys, np.int64))
    near = F.exists(F.lit(asked.tolist()).cast("array<long>"), lambda k: k.between(F.col("first_key"), F.col("last_key")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                yield from_shard(shard, asked[(asked >= shard["first_key"]) & (asked <= shard["last_key"])])

    shards = spark.read.parquet(path).where(near)
    found = shards.select("first_key", "last_key", "width", "ends", "slots", "fingerprints", "places", "payload")
    return found.mapInArrow(fetch, "key long, n_tokens long, ids binary")


def _located(shard: dict, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the keys a shard row has, told by their fingerprints, and those documents' places in it."""
    at = perfect_hash.slots(shard["slots"], keys.view(np.uint64))
    stored = np.frombuffer(shard["fingerprints"], "<u4")
    here = (at >= 0) & (stored[at] == _fingerprints(keys.view(np.uint64)))
    return here, np.frombuffer(shard["places"], "<u4")[at[here]].astype(np.int64)


def from_shard(shard: dict, keys: np.ndarray) -> pa.RecordBatch:
    """The documents of one shard row that have the given keys."""
    here, place = _located(shard, keys)
    ends, ids = np.frombuffer(shard["ends"], "<i8"), np.frombuffer(shard["payload"], f"<u{shard['width']}")
    begins = np.where(place > 0, ends[place - 1], 0)
    kept = [ids[a:b].astype("<u4").tobytes() for a, b in zip(begins, ends[place])]
    return pa.record_batch([pa.array(keys[here]), pa.array(ends[place] - begins), pa.array(kept, pa.binary())], ["key", "n_tokens", "ids"])
