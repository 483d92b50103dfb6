"""Finding re-sent files: uploads whose counted lines repeat another file's.

A till may upload the same file twice (with other line ends or a byte order
mark), and every line of both copies would count in the totals.  Files are
compared on their counted lines (trimmed, blank and header lines left out) as
a multiset, so line order, CRLF and a BOM make no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesfold.operators.ordering import number_in_order
from salesfold.operators.validation import clean_lines

# Per-line hashes are summed as exact decimals, so the sum never overflows.
_HASH_SUM = "decimal(38,0)"


def duplicate_files(lines: DataFrame) -> DataFrame:
    """One row per file whose counted lines equal another file's.

    Columns: ``file_name``, ``n_lines`` (its counted lines), ``first_file``
    (the first file name in byte order with the same content, which need not be
    the earlier upload) and ``n_copies`` (files with that content, itself
    included).  Files with no counted lines are left out.

    Each file gets an order-free fingerprint: its line count and two sums of
    independent 64-bit and 32-bit line hashes.  The sums are partial
    aggregates, so no file's lines are ever gathered in one place, and the
    grouping by fingerprint works on one row per file.
    """
    counted = clean_lines(lines)
    prints = counted.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.xxhash64("value").cast(_HASH_SUM)).alias("_h64"),
        F.sum(F.hash("value").cast(_HASH_SUM)).alias("_h32"),
    )
    key = ["n_lines", "_h64", "_h32"]
    copies = prints.groupBy(*key).agg(
        F.min("file_name").alias("first_file"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    return (
        prints.join(copies, key)
        .where(F.col("n_copies") > 1)
        .select("file_name", "n_lines", "first_file", "n_copies")
    )


def resent_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Files to leave out of totals: ``file_name`` and ``first_file``, its copy that landed first.

    Copies have the same counted lines in the same order.  ``files`` gives
    ``landed_at`` per file; files it doesn't list count as landed last, ties go by name.
    Only lines of files that ``duplicate_files`` finds are put in order, all tasks together.
    """
    suspects = duplicate_files(lines).select("file_name")
    counted = clean_lines(lines).join(suspects, "file_name", "left_semi")
    placed = number_in_order(counted, [F.col("file_name"), F.col("line_no")], "_place")
    starts = placed.groupBy("file_name").agg(F.min("_place").alias("_start"))
    place = F.col("_place") - F.col("_start")
    prints = placed.join(starts, "file_name").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.xxhash64("value", place).cast(_HASH_SUM)).alias("_h64"),
        F.sum(F.hash("value", place).cast(_HASH_SUM)).alias("_h32"),
    )
    key = ["_n", "_h64", "_h32"]
    landed = prints.join(files.select("file_name", "landed_at"), "file_name", "left")
    order = F.struct(F.col("landed_at").isNull(), "landed_at", "file_name")
    firsts = landed.groupBy(*key).agg(F.min_by("file_name", order).alias("first_file"))
    return prints.join(firsts, key).where("file_name != first_file").select("file_name", "first_file")


def repeated_transactions(rows: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Transaction ids that occur more than once in a typed feed.

    Returns ``transaction_id, n_rows`` (rows with the id) and ``n_versions``
    (distinct rows among them).  One version means the same row was re-sent;
    several mean a correction (e.g. another quantity).  The report counts every
    row, so this shows where its totals include repeats.

    The first grouping is by the whole row, so a row re-sent very often collapses
    in each task before any shuffle; the second works on distinct rows only.
    """
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct_rows.groupBy(key)
        .agg(F.sum("_copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )
