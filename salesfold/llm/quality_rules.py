"""Quality rules for texts: fixed limits, then robust outliers among texts of the same kind.

Each text becomes a few counts. The counts, made comparable, are points; for every language
and source a minimum-covariance-determinant estimate gives the centre and spread of its
most concentrated points, and texts far from it by Mahalanobis distance are rejected. The fewer texts
a source has, the more the estimates of its language and of all texts count in its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfold.llm.staging import staged
from salesfold.llm.textbytes import blocks, mix, shingle_hashes, slice_hashes, words

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Share of a group's texts that the estimate rests on, and rounds of choosing them anew.
CORE = 0.75
ROUNDS = 4
#: A group's estimate counts the wider group's as this many texts beside its own.
WIDER_TEXTS = 200
#: A table of so many groups (some 300 bytes each) is sent to all tasks; a larger one is joined by key.
SENT_GROUPS = 50_000
#: Squared distance beyond which a text goes: a normal point in four dimensions exceeds it once in 100,000.
CUTOFF = 28.5
#: Spread that each statistic has at least, so that a group of nearly equal texts rejects none for a trifle.
#: Where texts commonly scatter more around their group's median, that is the least instead.
LEAST_SPREAD = (0.05, 0.08, 0.08, 0.08)
#: Typical words added to each text, so that a short one doesn't stand out by chance.
ADDED_WORDS = 20

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_counts(docs: DataFrame, keep: list[str], text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of every row and five counts of its whole text.

    ``n_words``: runs of bytes other than space and U+0009 to U+000D. ``word_chars``: code points in
    them. ``n_symbols``: characters of ``#*$%&|<>``. ``n_dup_lines``: lines with a word that equal an
    earlier line. ``n_repeat_words``: words inside five-word windows that occur twice or more in the
    text. All are 0 for a null or empty text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["_text"]):
                counts = block_counts(block)
                own = [batch.column(i).slice(block.first, len(block)) for i in range(len(keep))]
                yield pa.record_batch(own + [pa.array(x.astype(np.int64)) for x in counts], names)

    names = [f"_{i}" for i in range(len(keep))] + COUNTS
    chosen = docs.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate(keep)), F.col(text_column).alias("_text"))
    kinds = [f"_{i} {chosen.schema[i].dataType.simpleString()}" for i in range(len(keep))] + [f"{c} long" for c in COUNTS]
    return chosen.mapInArrow(count, ", ".join(kinds)).toDF(*keep, *COUNTS)


def block_counts(block) -> list[np.ndarray]:
    data, n = block.data, len(block)
    found = words(block)
    sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[block.offsets])
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = np.bincount(found.row, heads[found.ends] - heads[found.starts], n)

    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.concatenate([starts[1:], [len(data)]])[: len(starts)]
    ends = ends - (data[ends - 1] == 0x0A)  # without the line feed; an empty line keeps start == end
    row = np.searchsorted(block.offsets, starts, "right") - 1
    filled = np.searchsorted(found.starts, starts) < np.searchsorted(found.starts, ends)
    starts, ends, row = starts[filled], ends[filled], row[filled]
    repeated = ~_first_in_row(row, slice_hashes(data, starts, ends))

    every = shingle_hashes(slice_hashes(data, found.starts, found.ends), WINDOW)
    inside = np.flatnonzero(found.row[: len(every)] == found.row[WINDOW - 1 :][: len(every)])
    twice = inside[_in_row_twice(found.row[inside], every[inside])]
    covered = np.zeros(len(found.row) + 1, np.int64)
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + WINDOW, -1)
    covered = np.cumsum(covered[:-1]) > 0
    return [found.counts, chars, sums(_SYMBOL[data]), np.bincount(row, repeated, n), np.bincount(found.row, covered, n)]


def _runs(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal values of a row side by side, earlier ones first, and where each run starts."""
    key = mix(value + mix(row.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    new = np.ones(len(key) + 1, bool)
    new[1:-1] = key[order][1:] != key[order][:-1]
    return order, new


def _first_in_row(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    order, new = _runs(row, value)
    found = np.empty(len(row), bool)
    found[order] = new[:-1]
    return found


def _in_row_twice(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    order, new = _runs(row, value)
    found = np.empty(len(row), bool)
    found[order] = ~(new[:-1] & new[1:])
    return found


def statistics() -> list[Column]:
    """Word length, symbols, repeated lines and repeated words per word, on scales where typical texts scatter evenly."""
    n = F.col("n_words") + ADDED_WORDS
    return [F.log((F.col("word_chars") + 5 * ADDED_WORDS) / n), *(F.sqrt(F.col(c) / n) for c in ("n_symbols", "n_dup_lines", "n_repeat_words"))]


def _estimate(least: np.ndarray):
    """Centre and inverse covariance of each group from its means and covariances; in no direction is the spread below ``least``."""
    p = len(least)

    def emit(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            rows = []
            for cell, moments in zip(table["cell"], table["moments"], strict=True):
                centre, spread = np.array(moments[:p]), np.zeros((p, p))
                spread[np.triu_indices(p)] = moments[p:]
                # The core holds only the inner points; a normal group's covariance is about 1.6 times the core's.
                spread = 1.6 * (spread + np.triu(spread, 1).T)
                size, axes = np.linalg.eigh(spread / np.outer(least, least))
                inverse = (axes / np.maximum(size, 1)) @ axes.T / np.outer(least, least)
                rows.append((cell, centre.tolist(), inverse.ravel().tolist()))
            yield pd.DataFrame(rows, columns=["cell", "centre", "inverse"])

    return emit


def _blended(cores: DataFrame, groups: DataFrame, levels: list[str]) -> DataFrame:
    """``cell`` and ``moments`` of the narrowest groups, each mixed with those of the groups around it by its size.

    Means and covariances are mixed apart: how far a group lies from those around it doesn't count as spread.
    """
    for i, level in enumerate(levels):
        groups = groups.join(cores.select(F.col("cell").alias(level), F.col("n").alias(f"n{i}"), F.col("moments").alias(f"own{i}")), level)

    def mix_in(wider: Column, i: int) -> Column:
        share = F.col(f"n{i}") / (F.col(f"n{i}") + WIDER_TEXTS)
        return F.zip_with(f"own{i}", wider, lambda own, around: share * own + (1 - share) * around)

    mixed = reduce(mix_in, reversed(range(len(levels) - 1)), F.col(f"own{len(levels) - 1}"))
    return groups.select(F.col(levels[0]).alias("cell"), mixed.alias("moments"))


def outlier_distances(points: DataFrame, levels: list[str], dims: list[str]) -> DataFrame:
    """Add ``distance``: squared Mahalanobis distance to the core of the point's group.

    The columns ``levels`` name the groups that a point belongs to, from the narrowest to the widest, each inside the next;
    no two groups have the same name. A core begins as the points nearest to the group's medians. Then, ``ROUNDS`` times, its
    mean and covariance are taken from sums over all tasks and the nearest ``CORE`` of the group become
    the new core: each round lowers the covariance's determinant. No group is gathered anywhere.

    Distances are taken from the narrowest group's core, mixed with those around it. Its own part grows smoothly
    with its size, so no single text decides what a group is compared with.
    """
    p = len(dims)
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    groups = staged(points.select(levels).distinct(), "text-groups")
    sent = F.broadcast if groups.count() <= SENT_GROUPS else lambda table: table
    members = points.select(F.explode(F.array(*levels)).alias("cell"), *dims)
    middle = staged(members.groupBy("cell").agg(*(F.percentile_approx(d, 0.5, 1000).alias(f"m{i}") for i, d in enumerate(dims))), "medians")
    near = members.join(sent(middle), "cell")
    # 1.48 times the median distance from the median is a normal group's standard deviation.
    usual = near.agg(*(1.48 * F.percentile_approx(F.abs(F.col(d) - F.col(f"m{i}")), 0.5, 1000) for i, d in enumerate(dims))).first()
    least = np.array([max(s, u or 0) for s, u in zip(LEAST_SPREAD, usual, strict=True)])
    near = near.withColumn("distance", reduce(Column.__add__, [F.pow((F.col(d) - F.col(f"m{i}")) / s, F.lit(2)) for i, (d, s) in enumerate(zip(dims, least.tolist(), strict=True))]))
    off = [F.col(d) - F.col("centre")[i] for i, d in enumerate(dims)]
    distance = reduce(Column.__add__, [off[i] * off[j] * F.col("inverse")[i * p + j] * (1 if i == j else 2) for i, j in pairs])
    moments = F.array(*(F.avg(d) for d in dims), *(F.covar_pop(dims[i], dims[j]) for i, j in pairs))
    for left in reversed(range(ROUNDS)):
        edges = staged(near.groupBy("cell").agg(F.percentile_approx("distance", CORE, 1000).alias("edge")), "edges")
        cores = staged(near.join(sent(edges), "cell").where("distance <= edge").groupBy("cell").agg(F.count("*").alias("n"), moments.alias("moments")), "cores")
        chosen = cores.select("cell", "moments") if left else _blended(cores, groups, levels)
        fitted = staged(chosen.mapInPandas(_estimate(least), "cell string, centre array<double>, inverse array<double>"), "fitted")
        near = members.join(sent(fitted), "cell").withColumn("distance", distance)
    return points.join(sent(fitted.withColumnRenamed("cell", levels[0])), levels[0]).withColumn("distance", distance).drop("centre", "inverse")


def judged(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Every row's id, counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEATED_PERCENT`` of them repeated.
    ``kept``: passed that and lies within ``CUTOFF`` of the core of its group. Groups are pairs of the two
    ``groups`` columns (a null is a value like any other); the smaller one is, the more all texts that share
    the first column's value, and all texts, count in its core. A null or empty text has no words and fails. Null and repeated
    ids are kept as they are. An empty table gives an empty result.
    """
    counted = staged(text_counts(docs, [id_column, *groups], text_column).toDF("id", "outer", "inner", *COUNTS), "text-counts")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    pair, first = (F.to_json(F.struct(*(F.col(c).cast("string").alias(c) for c in cs))) for cs in (["outer", "inner"], ["outer"]))
    # The marks keep names of different levels apart: of a row with two nulls, both are "{}".
    levels = {"pair": F.concat(F.lit("2"), pair), "first": F.concat(F.lit("1"), first), "every": F.lit("0")}
    dims = [f"x{i}" for i in range(4)]
    points = counted.withColumns(levels | dict(zip(dims, statistics(), strict=True)))
    measured = outlier_distances(points.where("not base_failed"), list(levels), dims).withColumn("kept", F.col("distance") <= CUTOFF)
    rest = points.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    columns = ["id", *COUNTS, "base_failed", "kept", "distance"]
    return measured.select(columns).unionByName(rest.select(columns)).withColumnRenamed("id", id_column)
