"""Revenue of single sales lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def line_revenue(sales: DataFrame) -> DataFrame:
    """Replace ``price`` by ``revenue = price * quantity``, unrounded.

    Zero and negative quantities (refunds) pass; a NaN or infinite price gives a
    NaN or infinite revenue.  Other columns are carried through.
    """
    carried = [c for c in sales.columns if c not in ("category", "price", "quantity")]
    return sales.select(
        *carried,
        "category",
        (F.col("price") * F.col("quantity")).alias("revenue"),
        "quantity",
    )


def typed_line_revenue(
    rows: DataFrame, keep: Sequence[str] = ("transaction_id", "batch_id")
) -> DataFrame:
    """Revenue of typed till-feed rows, with missing values handled.

    Typed rows can hold NULL where parsed text cannot: a row with NULL price or
    NULL quantity is left out (as an empty number rejects a text line) and a
    NULL category becomes ``''`` (as an empty category field does).  Repeats count.
    """
    return rows.where(F.col("price").isNotNull() & F.col("quantity").isNotNull()).select(
        *keep,
        F.coalesce(F.col("category"), F.lit("")).alias("category"),
        (F.col("price") * F.col("quantity")).alias("revenue"),
        "quantity",
    )
