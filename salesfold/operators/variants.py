"""Finding category spellings that split one category into several report rows.

Category is an exact key, so ``household basics``, ``HOUSEHOLD BASICS``,
`` household basics`` and the same word in another Unicode form are separate
rows of the report.  This report lists such spellings so they can be fixed at
the source before anyone reads the totals as complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.functions.text import java_trim

# Case-insensitive ICU collation: equal strings differ at most in case or in
# Unicode form (composed or decomposed accents); accents themselves still count.
VARIANT_COLLATION = "UNICODE_CI"


def category_variants(sales: DataFrame) -> DataFrame:
    """Spellings of a category that differ only by case, surrounding spaces or Unicode form.

    ``sales`` holds parsed lines (``category`` verbatim).  Returns one row per
    spelling in a group of at least two: ``category`` (the exact spelling),
    ``n_lines`` (its lines), ``main_spelling`` (the group's spelling with the
    most lines, ties to the larger in byte order) and ``n_spellings``.

    Lines are first counted per exact spelling (partially aggregated in every
    task); only that small table is grouped by the collated key.
    """
    spellings = sales.groupBy("category").agg(F.count(F.lit(1)).alias("n_lines"))
    keyed = spellings.withColumn("_key", F.collate(java_trim(F.col("category")), VARIANT_COLLATION))
    groups = keyed.groupBy("_key").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.max_by("category", F.struct("n_lines", "category")).alias("main_spelling"),
    )
    return (
        keyed.join(groups.where(F.col("n_spellings") > 1), "_key")
        .select("category", "n_lines", "main_spelling", "n_spellings")
    )
