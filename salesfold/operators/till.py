"""Till transactions with re-sent and corrected rows, and the two sales feeds side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.functions.money import round_cents


def latest_rows(rows: DataFrame, key: str = "transaction_id", batch: str = "batch_id") -> DataFrame:
    """The distinct rows of each key from the last batch that has it.

    Merging is idempotent and order-free: ``latest_rows`` of an earlier result and
    more rows equals that of all rows at once.  Rows sent very often collapse in
    each task before any shuffle.
    """
    distinct = rows.distinct()
    last = distinct.groupBy(key).agg(F.max(batch).alias(batch))
    return distinct.join(last, [key, batch]).select(rows.columns)


def current_rows(latest: DataFrame, key: str = "transaction_id") -> DataFrame:
    """The row of each key in ``latest_rows`` that has only one."""
    grouped = latest.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct(*latest.columns)).alias("_row"))
    return grouped.where("_n = 1").select("_row.*")


def conflicting_rows(latest: DataFrame, key: str = "transaction_id") -> DataFrame:
    """All rows of the keys whose last batch holds different rows: nothing tells which is right."""
    several = latest.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return latest.join(several, key, "left_semi")


def reconcile_feeds(file_revenue: DataFrame, till_revenue: DataFrame) -> DataFrame:
    """Rows, revenue and units per category in both feeds, with file minus till.

    Both inputs have a row per sale: ``category, revenue, quantity``.  A category that
    one feed lacks counts as 0 there.  Revenue is rounded to cents after summing.
    """
    sides = []
    for name, sales in (("file", file_revenue), ("till", till_revenue)):
        sides.append(
            sales.groupBy("category").agg(
                F.count(F.lit(1)).alias(f"{name}_rows"),
                round_cents(F.sum("revenue")).alias(f"{name}_revenue"),
                F.sum("quantity").alias(f"{name}_quantity"),
            )
        )
    both = sides[0].join(sides[1], "category", "full").na.fill(0, ["file_rows", "till_rows", "file_quantity", "till_quantity"])
    # Only a missing revenue becomes 0; NaN is a total like any other.
    both = both.withColumns({c: F.coalesce(c, F.lit(0.0)) for c in ("file_revenue", "till_revenue")})
    return both.select(
        "category", "file_rows", "till_rows", "file_revenue", "till_revenue",
        round_cents(F.col("file_revenue") - F.col("till_revenue")).alias("revenue_diff"),
        "file_quantity", "till_quantity",
        (F.col("file_quantity") - F.col("till_quantity")).alias("quantity_diff"),
    )


def match_feed_lines(file_sales: DataFrame, till_sales: DataFrame) -> DataFrame:
    """Single sales of both feeds paired off by product, category, price and quantity.

    Both inputs have these four columns, a row per sale.  Each sale has one partner at most, so of ``n`` and ``m`` equal
    ones the smaller number is ``matched``; the rest is ``file_only`` or ``till_only``.  Equal sales are counted in each
    task before the shuffle, so one that is repeated a million times is one row there.
    """
    key = ["product_id", "category", "price", "quantity"]
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = file_sales.select(*key, one.alias("f"), none.alias("t")).unionByName(till_sales.select(*key, none.alias("f"), one.alias("t")))
    counts = both.groupBy(*key).agg(F.sum("f").alias("f"), F.sum("t").alias("t"))
    matched = F.least("f", "t")
    return counts.select(*key, matched.alias("matched"), (F.col("f") - matched).alias("file_only"), (F.col("t") - matched).alias("till_only"))
