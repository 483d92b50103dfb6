"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.llm.textbytes import blocks
from salesfold.llm.tokenizing import ENCODED_BYTES, encoder


def token_counts(docs: DataFrame, tokenizer: str, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, UTF-8 bytes, tokens, and whether they exceed ``limit``.

    ``tokenizer`` is a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file that the
    executors can read. No begin, end or other special token is added. Arrow batches are
    cut into blocks of equal bytes and texts into stretches at boundaries that no token
    crosses, so a long text costs no more memory than many short ones; only lengths
    leave the tasks.

    A null or empty text has 0 bytes and 0 tokens. Null and repeated ids are kept as they
    are, a row each. Other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], ENCODED_BYTES):
                tokens = encoder(tokenizer).counts(block)
                yield pa.record_batch(
                    [batch["id"].slice(block.first, len(block)), pa.array(np.diff(block.offsets)), pa.array(tokens), pa.array(tokens > limit)],
                    ["id", "n_bytes", "n_tokens", "over_limit"],
                )

    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    counted = chosen.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean")
    return counted.withColumnRenamed("id", id_column)
