"""Report order: revenue rounded to cents, descending, then category ascending."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesfold.functions.money import round_cents

# Bits monotonically_increasing_id keeps for the row index inside a partition.
_ROW_BITS = 33


def report_order() -> list[Column]:
    """Sort keys of the report: NaN first, then larger revenue; ties by UTF-8 bytes."""
    return [F.col("revenue").desc(), F.col("category").asc()]


def number_in_order(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add a 1-based row number in ``order`` without moving all rows to one task.

    1. A global sort range-partitions the rows over all tasks, and the sorted
       table is checkpointed to the shared checkpoint folder.  That fixes the
       partitions and the row order inside each, so every later read (and any
       recomputation after a lost executor) sees the same layout.
    2. Rows are counted per partition; the running offsets come from that tiny
       table (one row per partition, so broadcasting it is bounded by the
       partition count, not by the data).
    3. Each row's number is its partition's offset plus its index inside the
       partition.

    ``order`` must be a total order on the rows (the report keys include the
    category, which is unique per row), so the numbering is deterministic.
    When the sorted table fits one partition (adaptive execution merges small
    sort outputs), every offset is zero and steps 2 and 3 reduce to the index.
    """
    ordered = df.orderBy(*order).checkpoint(eager=True)
    if ordered.rdd.getNumPartitions() == 1:
        return ordered.select(
            *[F.col(c) for c in df.columns],
            (F.monotonically_increasing_id() + 1).cast("bigint").alias(name),
        )
    located = ordered.select(
        "*",
        F.spark_partition_id().alias("__pos_part"),
        F.monotonically_increasing_id().alias("__pos_id"),
    )
    counts = located.groupBy("__pos_part").agg(F.count(F.lit(1)).alias("__pos_rows"))
    before = Window.orderBy("__pos_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pos_part", F.coalesce(F.sum("__pos_rows").over(before), F.lit(0)).alias("__pos_offset"))
    index = F.col("__pos_id") - F.shiftleft(F.col("__pos_part").cast("bigint"), _ROW_BITS)
    numbered = located.join(F.broadcast(offsets), "__pos_part").select(
        *[F.col(c) for c in df.columns],
        (F.col("__pos_offset") + index + 1).cast("bigint").alias(name),
    )
    return numbered


def sort_by_revenue(totals: DataFrame) -> DataFrame:
    """Round revenue to cents, then add ``pos``, the 1-based place in report order.

    Rounding comes before sorting, so totals equal to the cent tie and are
    ordered by category.  Spark's string order is UTF-8 byte order and its
    descending double order puts NaN first, as the report requires.  The sort
    and the numbering are distributed (see ``number_in_order``), so a table of
    many (category, revenue) rows, such as merged saved totals, is never
    funnelled through one task.
    """
    rounded = totals.withColumn("revenue", round_cents(F.col("revenue")))
    return number_in_order(rounded, report_order())


def skip_rows(ordered: DataFrame, n: int = 1) -> DataFrame:
    """Drop the first ``n`` rows of a report-ordered table; ``pos`` stays as it was."""
    if n < 0:
        raise ValueError("n must not be negative")
    return ordered.where(F.col("pos") > n)
