"""Packing of token streams into sequences of equal length: concatenate and cut."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.llm.staging import staged
from salesfold.llm.stream_positions import with_stream_start
from salesfold.llm.textbytes import blocks
from salesfold.llm.tokenizing import ENCODED_BYTES, encoder, release_encoders

PIECES = "start long, length long, ids binary, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def tokenized(docs: DataFrame, tokenizer: str, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """Rows (id, part, part_start, n_tokens, ids): each text's ids and end id, and its place in its partition.

    ``ids`` are little-endian unsigned numbers of 16 bits, or of 32 where the
    vocabulary needs them.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in blocks(batch["text"], ENCODED_BYTES):
                ids, begins = encoder(tokenizer).tokens(block)
                ids = np.insert(ids, begins[1:], end_id)
                begins = begins + np.arange(len(begins))
                width = 2 if encoder(tokenizer).size <= 1 << 16 and end_id < 1 << 16 else 4
                ids = ids.astype(f"<u{width}")
                packed = pa.Array.from_buffers(pa.large_binary(), len(block), [None, pa.py_buffer(begins * width), pa.py_buffer(ids)])
                yield pa.record_batch(
                    [batch["id"].slice(block.first, len(block)), pa.array(np.full(len(block), part, np.int32)), pa.array(at + begins[:-1]), pa.array(np.diff(begins)), packed.cast(pa.binary()), pa.array(np.full(len(block), width, np.int32))],
                    ["id", "part", "part_start", "n_tokens", "ids", "width"],
                )
                at += int(begins[-1])

    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(encode, f"id {kind}, part int, part_start long, n_tokens long, ids binary, width int")


def packed_sequences(docs: DataFrame, tokenizer: str, end_id: int, length: int = 1024, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = True) -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` tokens, all but the last one completely.

    Every text is encoded once, ``end_id`` follows it, and the ids go to the shared folder.
    Sums of each partition's tokens give every document its place in one long stream, which
    is cut every ``length`` tokens. A piece has its document's id, ``start`` (its first token
    there), ``length``, ``ids`` (little-endian unsigned 32-bit; left out if ``with_ids`` is
    false), their ``ids_crc32``, ``doc_tokens`` (the whole document's), ``sequence_id`` and
    ``offset`` in that sequence.

    A null or empty text is its end id alone. Null and repeated ids are kept, a document
    each. An empty table gives no pieces. Other columns are ignored.
    """
    stream = with_stream_start(staged(tokenized(docs, tokenizer, end_id, id_column, text_column), "token-ids"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()  # all texts are encoded by now
        for batch in batches:
            if not len(batch):
                continue
            place, size = batch["stream_start"].to_numpy(), batch["n_tokens"].to_numpy()
            first = place // length
            pieces = (place + size - 1) // length - first + 1
            row = np.repeat(np.arange(len(batch)), pieces)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = np.maximum(sequence * length, place[row])
            end = np.minimum((sequence + 1) * length, place[row] + size[row])
            ids, last, crcs, kept = None, -1, [], []
            for i, a, b in zip(row.tolist(), (begin - place[row]).tolist(), (end - place[row]).tolist(), strict=True):
                if i != last:
                    ids, last = np.frombuffer(batch["ids"][i].as_buffer(), f"<u{batch['width'][i].as_py()}").astype("<u4"), i
                crcs.append(zlib.crc32(ids[a:b]))
                kept.append(ids[a:b].tobytes() if with_ids else None)
            yield pa.record_batch(
                [batch["id"].take(pa.array(row)), pa.array(begin - place[row]), pa.array(end - begin), pa.array(kept, pa.binary()), pa.array(crcs, pa.int64()), pa.array(size[row]), pa.array(sequence), pa.array(begin - sequence * length)],
                ["id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

    kind = stream.schema["id"].dataType.simpleString()
    pieces = stream.select("id", "stream_start", "n_tokens", "ids", "width").mapInArrow(cut, f"id {kind}, {PIECES}")
    return (pieces if with_ids else pieces.drop("ids")).withColumnRenamed("id", id_column)
