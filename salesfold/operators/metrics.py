"""Selectable per-category metric over valid sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error of the approximate median: at most 1/1000 of a category's line
# count, well inside a 1% promise, with a small mergeable sketch per category.
MEDIAN_ACCURACY = 1000


def _sum_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy("category").agg(F.sum(F.col("price") * F.col("quantity")).alias("value"))


# Prices are averaged exactly as decimals when they all fit this type.
EXACT_PRICE = "decimal(38,10)"


def _avg_price(sales: DataFrame) -> DataFrame:
    """Mean price, exact when possible.

    A double sum depends on the order of its terms, so two categories whose
    means are equal in decimal could compare either way.  When every price of a
    category converts to ``decimal(38,10)`` and back unchanged (and the decimal
    sum does not overflow), the mean is taken in decimal and then converted;
    otherwise (NaN, infinities, extreme values) the double mean is used.
    """
    price = F.col("price")
    exact = price.try_cast(EXACT_PRICE)
    exact = F.when(exact.cast("double") == price, exact)
    stats = sales.groupBy("category").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(exact).alias("_n_exact"),
        F.try_avg(exact).alias("_exact"),
        F.avg(price).alias("_double"),
    )
    use_exact = (F.col("_n_exact") == F.col("_n")) & F.col("_exact").isNotNull()
    value = F.when(use_exact, F.col("_exact").cast("double")).otherwise(F.col("_double"))
    return stats.select("category", value.alias("value"))


def _median_price(sales: DataFrame) -> DataFrame:
    return (
        sales.where(~F.isnan("price"))
        .groupBy("category")
        .agg(F.percentile_approx("price", 0.5, MEDIAN_ACCURACY).alias("value"))
    )


# Metric name -> aggregation over parsed sales (category, price, quantity).
METRICS = {
    "sum": _sum_revenue,
    "avg_price": _avg_price,
    "median_price": _median_price,
}


def category_metric(sales: DataFrame, metric: str = "sum") -> DataFrame:
    """One ``value`` per category.

    * ``sum``: total revenue, ``sum(price * quantity)``, unrounded.
    * ``avg_price``: plain mean of the unit price over lines, not weighted by
      quantity; NaN if any price is NaN.
    * ``median_price``: approximate median unit price, NaN prices left out;
      categories whose prices are all NaN give no row.

    All three are partially aggregated per task (the median as a mergeable
    quantile sketch), so a hot category does not land whole on one task.
    """
    try:
        build = METRICS[metric]
    except KeyError:
        raise ValueError(f"unknown metric {metric!r}; choose one of {sorted(METRICS)}") from None
    return build(sales)
