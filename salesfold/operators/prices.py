"""Prices: slips far from a product's usual price, and quantiles from small daily summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesfold.operators.totals import business_day

# A sketch of this size errs by about 0.2 percent of the rank, however many days are merged.
SKETCH_SIZE = 2000
QUANTILES = (0.1, 0.5, 0.9)


def usual_prices(sales: DataFrame) -> DataFrame:
    """The middle price of each product (the lower of two): ``product_id, usual_price``.

    Only finite prices above 0 count.  Sales are first counted per product and price, so a product that a third of all
    lines sell takes as many rows as it has prices.
    """
    counts = sales.where("price > 0 and price < double('infinity')").groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("product_id")
    so_far = F.sum("_n").over(whole.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.select("product_id", "price", (2 * so_far >= F.sum("_n").over(whole)).alias("_upper"))
    return ranked.where("_upper").groupBy("product_id").agg(F.min("price").alias("usual_price"))


def price_slips(sales: DataFrame, factor: int = 5) -> DataFrame:
    """Sales priced ``factor`` times their product's usual price or more, or that fraction of it or less.

    Keeps all columns of ``sales`` and adds ``usual_price``.  Prices that aren't numbers, and products without a usual price,
    give no row.
    """
    priced = sales.where(~F.isnan("price")).join(usual_prices(sales), "product_id")
    far = (F.col("price") >= factor * F.col("usual_price")) | (factor * F.col("price") <= F.col("usual_price"))
    return priced.where(far).select(*sales.columns, "usual_price")


def daily_price_summaries(sales: DataFrame) -> DataFrame:
    """One small quantile sketch of the prices of each business day and category: ``business_day, category, n, sketch``.

    ``sales`` carries ``file_name``.  Files without a date and prices that aren't numbers are left out.
    """
    dated = sales.where(~F.isnan("price")).withColumn("business_day", business_day(F.col("file_name"))).where("business_day is not null")
    return dated.groupBy("business_day", "category").agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("sketch"))


def price_spread(summaries: DataFrame, first: date | None = None, last: date | None = None, keys: tuple[str, ...] = ("category",)) -> DataFrame:
    """Lines and the 10, 50 and 90 percent prices per key over a range of days, from the summaries alone."""
    days = summaries
    if first is not None:
        days = days.where(F.col("business_day") >= F.lit(first))
    if last is not None:
        days = days.where(F.col("business_day") <= F.lit(last))
    merged = days.groupBy(*keys).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    prices = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(100 * q)}") for q in QUANTILES]
    return merged.select(*keys, "n", *prices)
