"""Saved totals text: ``category<TAB>revenue<TAB>quantity`` lines, no header.

``write_totals`` saves totals as part files; ``write_report`` saves the ordered
report as exactly one file; ``read_totals`` reads either back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfold.functions.numbers import java_double, strict_long
from salesfold.functions.text import split_fields
from salesfold.operators.formatting import report_line
from salesfold.operators.ordering import number_in_order
from salesfold.sources.text_lines import read_value


def parse_totals_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse totals text lines into ``(category, revenue, quantity)``.

    The category is the text before the first tab (all of it when there is no
    tab).  The rest is split on tabs, trailing empty fields dropped; lines
    without exactly two fields there are dropped silently.  A kept line whose
    revenue is not a double or whose quantity is not a 64-bit integer fails the
    job, because a saved total that cannot be read must not vanish.
    """
    value = F.col(value_col)
    tab_at = F.instr(value, "\t")
    category = F.substring_index(value, "\t", 1)
    rest = F.when(tab_at > 0, value.substr(tab_at + 1, F.length(value))).otherwise(F.lit(""))
    fields = lines.select(
        value.alias("_line"),
        category.alias("category"),
        split_fields(rest, "\t").alias("_fields"),
    ).where(F.size("_fields") == 2)

    def checked(parsed, what):
        message = F.concat(F.lit(f"saved totals line has a bad {what}: "), F.col("_line"))
        return F.when(parsed.isNull(), F.raise_error(message)).otherwise(parsed)

    return fields.select(
        "category",
        checked(java_double(F.get("_fields", 0)), "revenue").cast("double").alias("revenue"),
        checked(strict_long(F.get("_fields", 1)), "quantity").cast("bigint").alias("quantity"),
    )


def read_totals(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Read saved totals text (a file, a folder, or a folder of run folders).

    One row per kept line with no merging; repeated lines give repeated rows.
    ``recursive`` reads part files in nested run folders as one table.
    """
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    lines = reader.text(path).select(read_value().alias("value"))
    return parse_totals_lines(lines)


def totals_text(totals: DataFrame) -> DataFrame:
    """Totals as text lines in ``value``, revenue rounded half-up to two places."""
    return totals.select(report_line(F.col("category"), F.col("revenue"), F.col("quantity")).alias("value"))


def write_totals(totals: DataFrame, path: str) -> None:
    """Save totals as headerless tab-separated part files, one per task.

    Fails if ``path`` exists and leaves it untouched.  Part files keep whatever
    partitioning the totals have; no single task sees all categories.
    """
    totals_text(totals).write.mode("errorifexists").text(path)


def write_report(ordered: DataFrame, path: str) -> None:
    """Write a report-ordered table (with ``pos``) as exactly one text file.

    Categories that contain a tab cannot be read back from this format, so they
    are left out of the file (they stay in the DataFrame).  Fails if ``path``
    exists and leaves it untouched.
    """
    lines = (
        ordered.where(~F.col("category").contains("\t"))
        .repartition(1)
        .sortWithinPartitions("pos")
        .select(report_line(F.col("category"), F.col("revenue"), F.col("quantity")).alias("value"))
    )
    lines.write.mode("errorifexists").text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a one-file report back as ``(line_no, value)`` in file order.

    Rows of a text scan come out in file order, split by split and line by line,
    and ``monotonically_increasing_id`` follows that order; the ids are then
    turned into consecutive 1-based line numbers by a distributed numbering.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.monotonically_increasing_id().alias("_order"),
        read_value().alias("value"),
    )
    return number_in_order(raw, [F.col("_order")], "line_no").select("line_no", "value")
