"""Report text: ``category<TAB>revenue<TAB>quantity`` with revenue at two decimals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfold.functions.money import money_text


def report_line(category: Column, revenue: Column, quantity: Column) -> Column:
    """One report line; no header, quoting, escaping, grouping or exponent."""
    return F.concat_ws("\t", category, money_text(revenue), quantity.cast("string"))


def format_report(totals: DataFrame) -> DataFrame:
    """Render totals as report lines in ``value``; a ``pos`` column is kept."""
    keep = ["pos"] if "pos" in totals.columns else []
    return totals.select(
        *keep,
        report_line(F.col("category"), F.col("revenue"), F.col("quantity")).alias("value"),
    )
