"""Line validation: which sales lines are skipped, valid or rejected, and why.

A sales line is meant to be ``transaction_id,product_id,category,price,quantity``.
The rules, applied to each line:

1. Trim U+0000..U+0020 from both ends.
2. Skip the line if it is then empty or starts with ``transaction_id`` (a header,
   which may repeat anywhere in a file; the match is case-sensitive).
3. Split on commas with no quoting; trailing empty fields do not count.
   Fewer than five fields: rejected as ``too_few_fields``.  Extra fields are ignored.
4. Field 4 must be a Java double literal and field 5 a signed 64-bit integer
   written in ASCII digits; otherwise rejected as ``bad_number``.
5. Otherwise valid: category is field 3 verbatim (``''`` included), plus price and
   quantity.  The two ids are never checked.

All outcomes come from one classification expression, so the valid, rejected and
skipped sets always partition the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.functions.numbers import java_double, strict_long
from salesfold.functions.text import java_trim, split_fields

# Outcomes of classify_lines.
SKIPPED = "skipped"
VALID = "valid"
TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"
REJECT_REASONS = (TOO_FEW_FIELDS, BAD_NUMBER)

# A line starting with this text is a header line.
HEADER_PREFIX = "transaction_id"

# Columns classify_lines adds; everything else on the input is carried through.
_ADDED = ("line", "outcome", "category", "price", "quantity")


def classify_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``line`` (trimmed text), ``outcome`` and the typed fields of valid lines.

    ``outcome`` is one of ``skipped``, ``valid``, ``too_few_fields`` or
    ``bad_number``.  ``category``, ``price`` and ``quantity`` are NULL unless the
    line is valid.  Other input columns (file name, line number) are kept.

    The parsed fields are produced by ``inline`` over a one-element array.  A
    filter on ``outcome`` (every consumer has one) then stays above the parse:
    Catalyst cannot push it through the generator and inline the whole parse into
    the filter condition, so each line is split and parsed once.
    """
    carried = [c for c in lines.columns if c != value_col and c not in _ADDED]
    line = java_trim(F.col(value_col))
    fields = split_fields(line, ",")
    typed = lines.select(
        *carried,
        line.alias("line"),
        F.size(fields).alias("_n"),
        F.get(fields, 2).alias("_category"),
        java_double(F.get(fields, 3)).alias("_price"),
        strict_long(F.get(fields, 4)).alias("_quantity"),
    )
    line = F.col("line")
    outcome = (
        F.when((line == "") | line.startswith(HEADER_PREFIX), F.lit(SKIPPED))
        .when(F.col("_n") < 5, F.lit(TOO_FEW_FIELDS))
        .when(F.col("_price").isNull() | F.col("_quantity").isNull(), F.lit(BAD_NUMBER))
        .otherwise(F.lit(VALID))
    )
    is_valid = outcome == VALID
    parsed = F.struct(
        line.alias("line"),
        outcome.alias("outcome"),
        F.when(is_valid, F.col("_category")).alias("category"),
        F.when(is_valid, F.col("_price")).alias("price"),
        F.when(is_valid, F.col("_quantity")).alias("quantity"),
    )
    return typed.select(*carried, F.inline(F.array(parsed)))


def _classified(lines: DataFrame) -> DataFrame:
    return lines if "outcome" in lines.columns else classify_lines(lines)


def _carried(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in _ADDED]


def clean_lines(lines: DataFrame) -> DataFrame:
    """Trimmed lines that are neither blank nor headers, as ``value``."""
    df = _classified(lines)
    return df.where(F.col("outcome") != SKIPPED).select(*_carried(df), F.col("line").alias("value"))


def parse_sales(lines: DataFrame) -> DataFrame:
    """Valid lines as typed ``category``, ``price`` (double) and ``quantity`` (bigint)."""
    df = _classified(lines)
    return df.where(F.col("outcome") == VALID).select(
        *_carried(df),
        "category",
        "price",
        "quantity",
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine table: each rejected line with ``reason`` too_few_fields or bad_number."""
    df = _classified(lines)
    return df.where(F.col("outcome").isin(*REJECT_REASONS)).select(
        *_carried(df),
        "line",
        F.col("outcome").alias("reason"),
    )


def reject_reason_counts(lines: DataFrame) -> DataFrame:
    """Number of rejected lines per reason (only reasons that occur).

    The count is partially aggregated in every task, so the two hot keys never
    move more than two rows per task through the shuffle.
    """
    return (
        rejected_lines(lines)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def file_line_accounting(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per listed file: lines read, skipped, valid and rejected.

    ``files`` lists the landing folder (``file_name`` plus any other columns, kept).
    Files with no lines get zero counts; n_lines = n_skipped + n_valid + n_rejected.
    """
    outcome = F.col("outcome")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    counts = (
        _classified(lines)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            n(outcome == SKIPPED).alias("n_skipped"),
            n(outcome == VALID).alias("n_valid"),
            n(outcome.isin(*REJECT_REASONS)).alias("n_rejected"),
        )
    )
    count_cols = ["n_lines", "n_skipped", "n_valid", "n_rejected"]
    joined = files.join(counts, on="file_name", how="left")
    return joined.select(
        *files.columns,
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in count_cols],
    )


def source_line_quality(accounting: DataFrame) -> DataFrame:
    """Line quality per uploading source (till group), from ``file_line_accounting``.

    ``accounting`` has one row per file with a ``source`` column (NULL when the
    listing does not know the sender).  Returns ``source, n_files, n_lines,
    n_skipped, n_valid, n_rejected`` and ``reject_share``, the rejected share of
    the lines that are not skipped (NULL when a source sent none), so the senders
    of malformed files can be found.  The input is one row per file, so this is a
    small aggregation whatever the number of lines.
    """
    counted = ["n_lines", "n_skipped", "n_valid", "n_rejected"]
    totals = accounting.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_files"),
        *[F.sum(c).cast("bigint").alias(c) for c in counted],
    )
    parsed = F.col("n_valid") + F.col("n_rejected")
    return totals.withColumn(
        "reject_share", F.when(parsed > 0, F.col("n_rejected") / parsed)
    )
