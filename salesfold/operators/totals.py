"""Per-category totals: one pass, per-batch partials, merging and collapsing.

Sums use map-side partial aggregation, so a hot category (a tenth of all lines or
more) costs one partial row per task in the shuffle, not one row per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesfold.functions.money import round_cents


def category_totals(line_totals: DataFrame, keys: Sequence[str] = ("category",)) -> DataFrame:
    """Sum ``revenue`` (double) and ``quantity`` (64-bit) per key in one pass.

    Revenue is NaN if any term is NaN or both infinities occur.  No input rows
    give no output rows.
    """
    return line_totals.groupBy(*keys).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("quantity"),
    )


def file_category_totals(line_totals: DataFrame) -> DataFrame:
    """Partial totals per (file_name, category): the per-batch inputs of a merge."""
    return category_totals(line_totals, keys=("file_name", "category"))


def merge_totals(*partials: DataFrame, keys: Sequence[str] = ("category",)) -> DataFrame:
    """Merge unrounded partial totals from separate batches into one row per key.

    Equal to totalling all lines at once (up to floating-point summation order),
    however the lines were split into batches.  Extra columns of the partials
    (such as ``file_name``) are ignored.
    """
    if not partials:
        raise ValueError("merge_totals needs at least one input")
    cols = [*keys, "revenue", "quantity"]
    union = partials[0].select(*cols)
    for part in partials[1:]:
        union = union.unionByName(part.select(*cols))
    return category_totals(union, keys=keys)


def collapse_totals(totals: DataFrame) -> DataFrame:
    """Merge rows with the same category and the same revenue rounded to cents.

    Revenue becomes that rounded value (it is not summed); quantity is summed.
    NaN revenues group together.  After ``category_totals`` categories are
    unique, so this changes nothing but the rounding.
    """
    return totals.groupBy("category", round_cents(F.col("revenue")).alias("revenue")).agg(
        F.sum("quantity").alias("quantity")
    )


# A sales file is named for its business day: ``sales-YYYYMMDD-...`` (an
# unfinished upload may carry a leading '.' or '_').
BUSINESS_DAY_PATTERN = "sales-([0-9]{8})-"


def business_day(file_name):
    """The business day a file name carries (NULL when the name has none)."""
    digits = F.regexp_extract(file_name, BUSINESS_DAY_PATTERN, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def business_day_totals(line_totals: DataFrame) -> DataFrame:
    """Unrounded totals per (business_day, category).

    ``line_totals`` carries ``file_name``; files whose names carry no valid date
    go to a NULL day.  Partially aggregated per task like every total.
    """
    dated = line_totals.withColumn("business_day", business_day(F.col("file_name")))
    return category_totals(dated, keys=("business_day", "category"))


# A file counts as late when it lands so many hours or more after its business day began (UTC).
LATE_HOURS = 48


def late_file_restatements(line_totals: DataFrame, files: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Daily category figures that late files changed: as published without them, and restated.

    ``files`` gives ``landed_at`` per file.  Files it doesn't list and files
    without a date in their name are left out.  Lines are totalled per file
    before the join, so only partial totals meet the listing.
    """
    day = business_day(F.col("file_name"))
    dated = file_category_totals(line_totals).withColumn("business_day", day).where("business_day is not null")
    due = F.unix_date("business_day") * F.lit(86400).cast("bigint") + late_hours * 3600
    known = dated.join(files.where("landed_at is not null").select("file_name", "landed_at"), "file_name")
    known = known.withColumn("late", F.unix_seconds("landed_at") >= due)
    in_time = ~F.col("late")
    return (
        known.groupBy("business_day", "category")
        .agg(
            round_cents(F.coalesce(F.sum(F.when(in_time, F.col("revenue"))), F.lit(0.0))).alias("published_revenue"),
            round_cents(F.sum("revenue")).alias("restated_revenue"),
            F.coalesce(F.sum(F.when(in_time, F.col("quantity"))), F.lit(0).cast("bigint")).alias("published_quantity"),
            F.sum("quantity").alias("restated_quantity"),
            F.max("late").alias("late"),
        )
        .where("late")
        .drop("late")
    )


def best_sellers(line_totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with most revenue in each category, ``pos`` 1 to ``n``.

    ``line_totals`` carries ``product_id``.  Revenue is rounded to cents before
    ranking and ties go by product.  Each task drops what can't be among its first
    ``n`` before the shuffle, so a category of many products doesn't load one task.
    """
    products = category_totals(line_totals, keys=("category", "product_id"))
    products = products.withColumn("revenue", round_cents(F.col("revenue")))
    place = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("revenue"), "product_id"))
    ranked = products.withColumn("pos", place).where(F.col("pos") <= n)
    return ranked.select("category", F.col("pos").cast("bigint").alias("pos"), "product_id", "revenue", "quantity")


def sales_rollup(line_totals: DataFrame, files: DataFrame) -> DataFrame:
    """Revenue and units by business day, source and category, with subtotals for every combination of them.

    ``files`` gives ``source`` per file.  ``by_day``, ``by_source`` and ``by_category`` tell what a row is split by; a column
    that it isn't split by is NULL, as are unknown days and sources.  Lines are totalled by all three first, so only those
    totals are multiplied by the eight combinations.  Revenue is rounded to cents after summing.
    """
    keys = {"by_day": "business_day", "by_source": "source", "by_category": "category"}
    known = file_category_totals(line_totals).join(files.select("file_name", "source"), "file_name", "left")
    finest = category_totals(known.withColumn("business_day", business_day(F.col("file_name"))), keys=tuple(keys.values()))
    split = [(F.grouping(key) == 0).alias(flag) for flag, key in keys.items()]
    cube = finest.cube(*keys.values()).agg(*split, round_cents(F.sum("revenue")).alias("revenue"), F.sum("quantity").alias("quantity"))
    return cube.select(*keys, *keys.values(), "revenue", "quantity")
