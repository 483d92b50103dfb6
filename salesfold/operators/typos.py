"""Category names that are probably typing errors of a far more common one."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesfold.functions.text import java_trim

# Names at most so many edits apart are compared.
EDITS = 2


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Accented letters as single characters (NFC); only distinct names pass through."""
    return names.str.normalize("NFC")


def _piece(size: Column, i: int) -> tuple[Column, Column]:
    """Start (from 1) and length of the ``i``-th of ``EDITS + 1`` pieces of a name of ``size`` characters."""
    edge = lambda k: F.floor(size * k / (EDITS + 1))
    return edge(i) + 1, edge(i + 1) - edge(i)


def category_typos(sales: DataFrame, times: int = 100) -> DataFrame:
    """Pairs of names one or two edits apart of which one has at least ``times`` the other's lines.

    Returns ``category`` (the rare name), ``suggested``, ``distance``, ``lines`` and ``suggested_lines``.  Names are compared
    in lower case, with composed accents and without spaces around them; empty ones don't count.

    Two edits leave one of three pieces of a name unchanged, and move it by two places at most.  Names therefore
    meet by piece, not all with all, and long names need no more rows than short ones.
    """
    spellings = sales.groupBy("category").agg(F.count(F.lit(1)).alias("lines"))
    names = spellings.groupBy(java_trim(composed(F.lower("category"))).alias("name")).agg(F.sum("lines").alias("lines")).where("name != ''")
    pieces, size = range(EDITS + 1), F.length("name")
    cut = [F.struct(size.alias("size"), F.lit(i).alias("piece"), F.substring(F.col("name"), *_piece(size, i)).alias("text")) for i in pieces]
    common = names.select(F.col("name").alias("suggested"), F.col("lines").alias("suggested_lines"), F.explode(F.array(*cut)).alias("key"))
    sizes = names.withColumn("size", F.explode(F.sequence(F.greatest(size - EDITS, F.lit(1)), size + EDITS)))
    moved = sizes.withColumn("by", F.explode(F.sequence(F.lit(-EDITS), F.lit(EDITS))))
    found = []
    for i in pieces:
        start, length = _piece(F.col("size"), i)
        inside = (start + F.col("by") >= 1) & (start + F.col("by") + length <= size + 1)
        found.append(F.when(inside, F.struct("size", F.lit(i).alias("piece"), F.substring(F.col("name"), start + F.col("by"), length).alias("text"))))
    rare = moved.select(F.col("name").alias("category"), "lines", F.explode(F.array(*found)).alias("key")).where("key is not null").distinct()
    met = rare.join(common, "key").where(F.col("suggested_lines") >= times * F.col("lines")).drop("key").distinct()
    near = met.withColumn("distance", F.levenshtein("category", "suggested", EDITS).cast("bigint")).where("distance > 0")
    return near.select("category", "suggested", "distance", "lines", "suggested_lines")
