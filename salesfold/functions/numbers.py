"""Number parsing with the exact acceptance rules of the sales files.

Both parsers return NULL where the text is not a valid number and never raise,
so Catalyst may evaluate them in any order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesfold.functions.text import java_trim

# Spark's cast also reads "inf", "infinity" and "nan" in any case; a Java double
# literal only spells the specials as NaN and Infinity, optionally signed.
_SPECIAL_WORDS = "(?i)inf|nan"
_JAVA_SPECIALS = "^[+-]?(NaN|Infinity)$"



def java_double(text: Column) -> Column:
    """Parse a Java double literal: padding, exponents, ``d``/``f`` suffixes,
    hex floats, ``NaN`` and ``Infinity`` are accepted; ``nan`` and ``inf`` are not.

    Only a NaN or infinite result can come from a special spelling, so the
    spelling check runs on those rows alone (an overflowing ``1e999`` is a valid
    Infinity and carries no letters).
    """
    value = text.try_cast("double")
    special = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    spelled_ok = ~text.rlike(_SPECIAL_WORDS) | java_trim(text).rlike(_JAVA_SPECIALS)
    return F.when(~special | spelled_ok, value)


def strict_long(text: Column) -> Column:
    """Parse a signed 64-bit integer with no padding, no decimals and no overflow.

    Spark's cast to bigint already accepts only a sign and ASCII digits within
    64 bits, but it first trims control characters and spaces; so the text must
    also begin with a sign or digit and end with a digit.  (This matches
    ``^[+-]?[0-9]+$`` without running a regular expression on every line.)
    """
    signed = text.startswith("+") | text.startswith("-")
    bare = (((text >= "0") & (text < ":")) | signed) & F.substring(text, -1, 1).between("0", "9")  # ":" follows "9"
    return F.when(bare, text.try_cast("bigint"))
