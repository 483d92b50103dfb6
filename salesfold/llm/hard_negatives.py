"""Hard negatives: rows of another label whose vectors lie almost as close to an anchor as its own label's best.

The best rows of an anchor's own label are its positives. For each positive, negatives may score from a
share of the positive's score up to the score itself, so the windows of one anchor overlap. The positives'
scores, as upper limits, split all scores into disjoint slots. Each task keeps the best few rows of each slot;
a window's answer is then found among the slots from its own limit downwards, so each row is kept once
however many windows it lies in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesfold.llm.staging import staged

#: Anchors that one pass over the rows serves: with 1,000 components each, 80 MB in each task.
ANCHORS_AT_ONCE = 10_000
ROWS_AT_ONCE = 2048
SCORES_AT_ONCE = 1 << 20
#: Components become ``floor(SCALE * x)``; beyond LARGEST, either way, they count as LARGEST, so that sums stay exact.
SCALE = 256
LARGEST = 1 << 20
NOTHING = np.iinfo(np.int64).min


@dataclass
class Vectors:
    """Rows with whole-number components; missing ones are 0."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray


def _vectors(batch: pa.RecordBatch, width: int | None = None) -> Vectors:
    """The rows of a batch in ascending order of id."""
    lists = batch["vector"]
    sizes = np.diff(lists.offsets.to_numpy())
    row = np.repeat(np.arange(len(lists)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    width = int(sizes.max(initial=0)) if width is None else width
    known = place < width
    values = np.zeros((len(lists), width))
    values[row[known], place[known]] = np.clip(np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False)[known]), -LARGEST, LARGEST)
    ids = batch["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    return Vectors(ids[order], batch["label"].to_numpy()[order], values[order])


class Best:
    """The ``k`` highest scores of each anchor, ties by smaller id."""

    def __init__(self, anchors: int, k: int) -> None:
        self.scores = np.full((anchors, k), NOTHING)
        self.ids = np.full((anchors, k), np.iinfo(np.int64).max)

    def add(self, part: slice, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Take in ``scores`` (anchors of ``part`` by rows) where ``allowed``; ``ids`` ascend."""
        k, n = self.scores.shape[1], len(ids)
        hopeful = np.flatnonzero((allowed & (scores >= self.scores[part, -1:])).any(0))
        if not len(hopeful):
            return
        keys = np.where(allowed[:, hopeful], scores[:, hopeful] * n + (n - 1 - hopeful), NOTHING)
        if len(hopeful) > k:
            keys = np.partition(keys, len(hopeful) - k, axis=1)[:, -k:]
        found, place = np.divmod(keys, n)
        filled = keys != NOTHING
        both = np.concatenate([self.scores[part], np.where(filled, found, NOTHING)], 1)
        named = np.concatenate([self.ids[part], np.where(filled, ids[n - 1 - place], np.iinfo(np.int64).max)], 1)
        order = np.lexsort((named, -np.maximum(both, NOTHING + 1)), axis=1)[:, :k]
        self.scores[part], self.ids[part] = np.take_along_axis(both, order, 1), np.take_along_axis(named, order, 1)


def _best_rows(rows: DataFrame, anchors: Vectors, k: int, limits: np.ndarray | None) -> DataFrame:
    """``anchor_id, slot, id, score``: the ``k`` best rows of each anchor and slot.

    Without ``limits`` the one slot holds the anchor's own label. ``limits`` has, for each anchor, its
    positives' scores in descending order: slot ``j`` then holds other labels' scores up to the ``j``-th limit that
    exceed the next one.
    """
    sent = rows.sparkSession.sparkContext.broadcast((anchors, limits))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, limits = sent.value
        best = [Best(len(anchors.ids), k) for _ in range(1 if limits is None else limits.shape[1])]
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                own = _vectors(batch.slice(at, ROWS_AT_ONCE), anchors.values.shape[1])
                step = max(1, SCORES_AT_ONCE // ROWS_AT_ONCE)
                for first in range(0, len(anchors.ids), step):
                    part = slice(first, first + step)
                    scores = (anchors.values[part] @ own.values.T).astype(np.int64)
                    alike = anchors.labels[part, None] == own.labels
                    if limits is None:
                        best[0].add(part, scores, own.ids, alike & (anchors.ids[part, None] != own.ids))
                        continue
                    under = ~alike & (scores <= limits[part, :1])
                    for slot, kept in enumerate(best):
                        below = scores <= limits[part, slot + 1, None] if slot + 1 < len(best) else np.zeros_like(under)
                        kept.add(part, scores, own.ids, under & ~below)
                        under &= below
        for slot, kept in enumerate(best):
            anchor, place = np.nonzero(kept.scores != NOTHING)
            columns = [anchors.ids[anchor], np.full(len(anchor), slot, np.int32), kept.ids[anchor, place], kept.scores[anchor, place]]
            yield pa.record_batch([pa.array(c) for c in columns], ["anchor_id", "slot", "id", "score"])

    found = rows.mapInArrow(search, "anchor_id long, slot int, id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _mined(rows: DataFrame, anchors: Vectors, positives: int, negatives: int, least_percent: int) -> DataFrame:
    nearest = _best_rows(rows, anchors, positives, None).select("anchor_id", "place", "id", "score").toPandas()
    limits = np.full((len(anchors.ids), positives), NOTHING)
    limits[np.searchsorted(anchors.ids, nearest["anchor_id"]), nearest["place"] - 1] = nearest["score"]
    places = rows.sparkSession.createDataFrame(nearest, "anchor_id long, place int, id long, score long")
    slots = _best_rows(rows, anchors, negatives, limits)
    # Slots descend, so one list in order of score holds each window's rows as an unbroken run of it.
    listed = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(-F.col("score"), "id", "slot"))).alias("slots"))
    inside = lambda x: (x["slot"] >= F.col("place") - 1) & (-100 * x["col1"] >= least_percent * F.col("score"))
    windows = places.join(listed, "anchor_id").select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.posexplode(F.slice(F.filter("slots", inside), 1, negatives)).alias("rank", "found"),
    )
    return windows.select("anchor_id", "positive_id", (F.col("rank") + 1).alias("rank"), F.col("found.id").alias("negative_id"), "positive_score", (-F.col("found.col1")).alias("negative_score"))


def hard_negatives(
    rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, least_percent: int = 80,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score close below the positive.

    ``is_anchor`` is an SQL condition on ``rows``. A score is the inner product with the anchor, each component being
    ``floor(256 * x)``; ties go to the smaller id. An anchor's ``positives`` are the best other rows of its label.
    Negatives score from ``least_percent`` of the positive's score up to that score. Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.

    Every anchor is compared with every row, exactly: anchors go out in blocks of a fixed size, and each block is one
    pass over the rows for its positives and one for its negatives. Tasks return a few rows for each anchor.

    Rows with a null id, label or vector, or a null or non-finite component, take no part. Components that a vector lacks
    count as 0. Of several anchors with one id, that with the smallest label and vector counts; other repeated rows count
    each time, but rows with the anchor's own id are never its positives. An anchor without positives, or a positive
    without fitting negatives, gives no row. Other columns are ignored.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"), F.expr(is_anchor).alias("anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    anchors = valid.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first")).select("id", "first.*")
    blocks = -(-anchors.count() // ANCHORS_AT_ONCE)
    found = []
    for block in range(blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks().to_batches()
        if chosen:
            mined = _mined(valid.drop("anchor"), _vectors(chosen[0]), positives, negatives, least_percent)
            found.append(staged(mined, "hard-negatives") if blocks > 1 else mined)
    if not found:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    while len(found) > 1:
        found = [a.unionByName(b) for a, b in zip(found[::2], found[1::2])] + found[len(found) & ~1 :]
    return found[0]
