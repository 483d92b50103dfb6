"""Positions in one long token stream that many tasks write piece by piece."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_stream_start(pieces: DataFrame, size: str = "n_tokens") -> DataFrame:
    """Add ``stream_start``: tokens in all partitions before ``part``, plus ``part_start`` in this one.

    The first pass is a sum per partition, one number each, so the driver holds as many
    numbers as the table has partitions and the lookup map is just as small.
    """
    totals = sorted((r["part"], r["total"]) for r in pieces.groupBy("part").agg(F.sum(size).alias("total")).collect())
    before, rows = 0, []
    for part, total in totals:
        rows.append((part, before))
        before += total
    starts = pieces.sparkSession.createDataFrame(rows, "part int, tokens_before long")
    return pieces.join(F.broadcast(starts), "part").withColumn("stream_start", F.col("tokens_before") + F.col("part_start")).drop("tokens_before")
