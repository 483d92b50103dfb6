"""Jobs over the exported landing tables.

A tables folder holds one Parquet table per name: ``txn_lines`` (the lines of
every landed sales file: ``file_name, line_no, value``), ``landed_files`` (the
folder listing: ``file_name, source, landed_at``), ``totals_lines`` (lines of
saved totals files) and ``pos_sales`` (the typed till feed).  Each function here
takes ``(spark, tables_dir)`` and returns a lazy DataFrame.

Reading the line table instead of the files keeps ``line_no`` and sees every
file, hidden uploads included; jobs that must read a landing folder as files
live in ``report_job``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesfold.operators.duplicates import duplicate_files, repeated_transactions
from salesfold.operators.variants import category_variants
from salesfold.operators.formatting import format_report
from salesfold.operators.metrics import category_metric
from salesfold.operators.ordering import skip_rows, sort_by_revenue
from salesfold.operators.revenue import line_revenue, typed_line_revenue
from salesfold.operators.totals import (
    business_day_totals,
    category_totals,
    collapse_totals,
    file_category_totals,
    merge_totals,
)
from salesfold.operators.validation import (
    classify_lines,
    clean_lines,
    file_line_accounting,
    parse_sales,
    source_line_quality,
    reject_reason_counts,
    rejected_lines,
)
from salesfold.session import shared_path
from salesfold.sources.tables import read_table
from salesfold.sources.text_lines import lines_from_table
from salesfold.sources.totals_text import read_report, write_report, write_totals


def table_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lines, normalised as a file reader would see them."""
    return lines_from_table(read_table(spark, tables_dir, "txn_lines"))


def classified_table_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_lines(table_lines(spark, tables_dir))


def clean_table_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed, non-blank, non-header lines: ``file_name, line_no, value``."""
    return clean_lines(classified_table_lines(spark, tables_dir))


def parsed_table_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines typed: ``file_name, line_no, category, price, quantity``."""
    return parse_sales(classified_table_lines(spark, tables_dir))


def rejected_table_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: ``file_name, line_no, line, reason``."""
    return rejected_lines(classified_table_lines(spark, tables_dir))


def table_line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each valid line: ``file_name, line_no, category, revenue, quantity``."""
    return line_revenue(parsed_table_sales(spark, tables_dir))


def table_reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``reason, n_lines`` over all landed lines."""
    return reject_reason_counts(classified_table_lines(spark, tables_dir))


def table_file_line_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed file: ``file_name, landed_at, n_lines, n_skipped, n_valid, n_rejected``."""
    files = read_table(spark, tables_dir, "landed_files").select("file_name", "landed_at")
    return file_line_accounting(classified_table_lines(spark, tables_dir), files)


def table_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded ``category, revenue, quantity`` over all valid lines, one pass."""
    return category_totals(table_line_revenue(spark, tables_dir))


def table_file_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded partial totals per ``file_name, category``."""
    return file_category_totals(table_line_revenue(spark, tables_dir))


def table_merged_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file partials merged into one total per category."""
    return merge_totals(table_file_category_totals(spark, tables_dir))


def table_collapsed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file partials collapsed by category and revenue rounded to cents."""
    return collapse_totals(table_file_category_totals(spark, tables_dir))


def table_sorted_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category totals in report order with ``pos``."""
    return sort_by_revenue(table_category_totals(spark, tables_dir))


def table_skipped_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report order without its first row (the exported form); ``pos`` unchanged."""
    return skip_rows(table_sorted_totals(spark, tables_dir), 1)


def table_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report text lines ``pos, value``."""
    return format_report(table_sorted_totals(spark, tables_dir))


def table_metric_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_metric(parsed_table_sales(spark, tables_dir), "sum")


def table_metric_avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_metric(parsed_table_sales(spark, tables_dir), "avg_price")


def table_metric_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_metric(parsed_table_sales(spark, tables_dir), "median_price")


def typed_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Till-feed revenue per usable row: ``transaction_id, batch_id, category, revenue, quantity``."""
    return typed_line_revenue(read_table(spark, tables_dir, "pos_sales"))


def typed_batch_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Till-feed totals per ``batch_id, category``, unrounded."""
    return category_totals(typed_revenue(spark, tables_dir), keys=("batch_id", "category"))


def typed_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category report from the typed till feed: ``category, revenue, quantity, pos``."""
    return sort_by_revenue(category_totals(typed_revenue(spark, tables_dir)))


def saved_totals_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of all landed lines saved as part files, then read back as ``value``.

    The part files go to a fresh folder under the shared checkpoint folder.
    """
    out = shared_path(spark, "totals")
    write_totals(table_category_totals(spark, tables_dir), out)
    return spark.read.option("lineSep", "\n").text(out)


def saved_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-file report of all landed lines, written and read back as ``line_no, value``."""
    out = shared_path(spark, "report")
    write_report(table_sorted_totals(spark, tables_dir), out)
    return read_report(spark, out)


def table_duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose counted lines repeat another file's (re-sent uploads)."""
    return duplicate_files(table_lines(spark, tables_dir))


def table_category_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category spellings that differ only by case, surrounding spaces or Unicode form."""
    return category_variants(parsed_table_sales(spark, tables_dir))


def table_business_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded ``business_day, category, revenue, quantity`` over all landed lines."""
    return business_day_totals(table_line_revenue(spark, tables_dir))


def table_source_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per till group: files, lines read, skipped, valid, rejected and the reject share."""
    files = read_table(spark, tables_dir, "landed_files").select("file_name", "source")
    return source_line_quality(file_line_accounting(classified_table_lines(spark, tables_dir), files))


def typed_repeated_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Till-feed transaction ids seen more than once: ``transaction_id, n_rows, n_versions``."""
    return repeated_transactions(read_table(spark, tables_dir, "pos_sales"))
