"""Money rounding and its text form in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(col: Column) -> Column:
    """Round half-up to two decimals, as ``%.2f`` does on the shortest decimal form.

    NaN and infinities pass through; a tiny negative rounds to positive zero.
    """
    return F.round(col, 2)


def money_text(col: Column) -> Column:
    """Plain decimal text with exactly two places; NaN and Infinity spelled out.

    The input must be a non-null double (``format_string`` prints NULL oddly).
    """
    return F.format_string("%.2f", round_cents(col))
