"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.llm.staging import Scratch, staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node reachable, for every node of ``links`` (longs ``a``, ``b``).

    Each round hangs every node's larger neighbours on its smallest one, then its smaller ones; the graph
    turns into stars in a number of rounds that grows with the logarithm of its longest path.
    Rounds are sums and joins over all tasks; the driver sees one checksum of each.
    """
    with Scratch() as scratch:
        links = scratch(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
        before = None
        while True:
            both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
            far = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
            least = far.groupBy("a").agg(F.min("b").alias("m"))
            near = far.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x")).select("x.*")
            links = scratch(near.where("a != b").distinct(), "links")
            now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
            if now == before:
                ends = links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
                return staged(links.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(ends), "components")
            before = now
