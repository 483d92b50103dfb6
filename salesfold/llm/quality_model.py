"""Quality scores from compression: does a text compress better beside good or beside bad text?

Two zstandard dictionaries are built from labelled good and bad text. A text's pieces are
compressed with each. The normalised difference of the sizes, and what else those sizes
tell, go through a logistic curve fitted to other labelled texts, which makes it a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.llm.textbytes import Block, blocks

PIECE_BYTES = 4096
DICTIONARY_BYTES = 1 << 16
LEVEL = 3
#: Labelled rows of each class that the dictionaries are built from, and as many that the curve is fitted to.
SAMPLE = 1500
SAMPLE_CHARS = 4000


@dataclass(frozen=True)
class QualityModel:
    """Dictionary contents and the fitted curve; small, so it travels with the tasks."""

    good: bytes
    bad: bytes
    centre: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]

    def scores(self, features: np.ndarray) -> np.ndarray:
        x = (features - np.array(self.centre)) / np.array(self.scale)
        return 1 / (1 + np.exp(-np.clip(_terms(x) @ np.array(self.weights), -30, 30)))


def _terms(x: np.ndarray) -> np.ndarray:
    x = np.clip(x, -6, 6)
    return np.column_stack([np.ones(len(x)), x, x**2])


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=False)


def size_features(block: Block, good: bytes, bad: bytes) -> np.ndarray:
    """Per text: the normalised size difference, its mean and lowest value over pieces, and how far the text compresses.

    All bytes of all texts are compressed, ``PIECE_BYTES`` at a time.
    """
    beside_good, beside_bad = _compressor(good), _compressor(bad)
    data, found = block.data.tobytes(), np.zeros((len(block), 4))
    for i, (a, b) in enumerate(zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True)):
        if a == b:
            continue
        count = -(-(b - a) // PIECE_BYTES)
        edges = [a + (b - a) * k // count for k in range(count + 1)]
        sizes = np.array([(len(beside_good.compress(data[x:y])), len(beside_bad.compress(data[x:y])), y - x) for x, y in zip(edges, edges[1:])], float)
        gap = (sizes[:, 1] - sizes[:, 0]) / (sizes[:, 0] + sizes[:, 1])
        whole = sizes.sum(0)
        found[i] = (whole[1] - whole[0]) / (whole[0] + whole[1]), gap.min(), np.log(whole[0] / whole[2]), np.log(whole[1] / whole[2])
    return found


def _dictionary(texts: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: all of it is the dictionary
        return b"\n".join(texts)[-DICTIONARY_BYTES:] or b"\n" * 8


def fit(texts: DataFrame, id_column: str, text_column: str, label_column: str, totals: dict[int, int] | None = None) -> QualityModel:
    """Build the dictionaries and fit the curve from labelled texts (label 1: good, 0: bad).

    ``SAMPLE`` rows of each class, chosen by a hash of the id, give a stretch of ``SAMPLE_CHARS``
    characters each to the dictionaries; as many others are compressed whole for the curve. Rows with a null
    text or label don't count. With one class only, every text gets about that class's score.

    ``totals`` has the number of labelled texts of each class where ``texts`` is only a sample of them; else the rows
    are counted. Each class weighs by it, so scores mean the same however few of the rows are sampled.
    """
    rows = texts.select(F.xxhash64(F.col(id_column)).alias("order"), F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label")).where("text is not null and label in (0, 1)")
    start = F.pmod(F.shiftright("order", 8), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))) + 1
    taught = F.pmod("order", F.lit(2)) == 0
    chosen = {}
    for label in (0, 1):
        own = rows.where((F.col("label") == label) & taught).select("order", F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text"))
        chosen[label] = [r["text"].encode() for r in own.orderBy("order", "text").limit(SAMPLE).collect()]
    good, bad = _dictionary(chosen[1]), _dictionary(chosen[0])
    if totals is None:
        totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    rest = rows.where(~taught)
    held = rest.where("label = 0").orderBy("order").limit(SAMPLE).unionByName(rest.where("label = 1").orderBy("order").limit(SAMPLE))
    kept = _featured(held.select(F.col("label").alias("id"), "text"), good, bad).collect()
    x, y = np.array([r["features"] for r in kept]).reshape(-1, 4), np.array([r["id"] for r in kept], float)
    if not len(x):
        x, y = np.zeros((1, 4)), np.array([0.5])
    weight = _class_weights(y, totals)
    centre = np.average(x, 0, weight)
    scale = np.maximum(np.sqrt(np.average((x - centre) ** 2, 0, weight)), 1e-3)
    return QualityModel(good, bad, tuple(centre), tuple(scale), tuple(_logistic(_terms((x - centre) / scale), y, weight)))


def _class_weights(y: np.ndarray, totals: dict[int, int]) -> np.ndarray:
    """A weight for each sampled row, 1 on average, that gives each class its share of ``totals``."""
    weight = np.ones(len(y))
    for label, total in totals.items():
        own = y == label
        weight[own] = total / max(1, own.sum())
    return weight / weight.mean()


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.3) -> np.ndarray:
    """Newton's method for a penalised logistic regression of weighted rows."""
    w = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (weight * (y - p)) - penalty * w)
        w = w + step * min(1, 5 / max(1e-9, np.abs(step).max()))
    return w


def _featured(texts: DataFrame, good: bytes, bad: bytes) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                features = size_features(block, good, bad)
                yield pa.record_batch([batch["id"].slice(block.first, len(block)), pa.array(features.tolist(), pa.list_(pa.float64()))], ["id", "features"])

    return texts.mapInArrow(measure, f"id {texts.schema['id'].dataType.simpleString()}, features array<double>")


def quality_scores(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher for texts like the good ones) of every row, from its whole text alone.

    A null or empty text is scored like one that compresses equally beside both. Null and repeated ids are
    kept as they are.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                scores = model.scores(size_features(block, model.good, model.bad))
                yield pa.record_batch([batch["id"].slice(block.first, len(block)), pa.array(scores)], ["id", "score"])

    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(score, f"id {chosen.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_column)


def good_texts(docs: DataFrame, model: QualityModel, least: float, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score is ``least`` or more, with all their columns.

    Each row is judged by its own text where it is read, so nothing is shuffled and ids don't matter.
    """
    at = docs.columns.index(text_column)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(at)):
                scores = model.scores(size_features(block, model.good, model.bad))
                yield batch.slice(block.first, len(block)).filter(pa.array(scores >= least))

    return docs.mapInArrow(choose, docs.schema)
