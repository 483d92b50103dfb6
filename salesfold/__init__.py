"""salesfold: sales-file analytics on Spark.

The package turns raw comma-separated till files into per-category revenue
reports.  Every step is a plain function over DataFrames built from Spark's
built-in expressions, so the same code runs on a laptop or a large cluster:

* ``sources``   read landing folders and saved totals text; write totals and reports
* ``functions`` column expressions: Java-compatible trimming, number parsing, money text
* ``operators`` line validation, revenue, totals, merging, ordering, metrics
* ``plans``     whole jobs: the report job, its two stages, upserts, incremental runs
* ``streaming`` the same totals and quarantine as Structured Streaming queries
"""

from salesfold.operators.validation import (
    classify_lines,
    clean_lines,
    parse_sales,
    rejected_lines,
    reject_reason_counts,
    file_line_accounting,
)
from salesfold.operators.revenue import line_revenue, typed_line_revenue
from salesfold.operators.totals import (
    business_day_totals,
    category_totals,
    file_category_totals,
    merge_totals,
    collapse_totals,
)
from salesfold.operators.ordering import number_in_order, sort_by_revenue, skip_rows
from salesfold.operators.duplicates import duplicate_files
from salesfold.operators.variants import category_variants
from salesfold.operators.formatting import format_report
from salesfold.operators.metrics import category_metric, METRICS
from salesfold.sources.text_lines import scan_lines, lines_from_table
from salesfold.sources.totals_text import read_totals, write_totals, write_report

__all__ = [
    "classify_lines",
    "clean_lines",
    "parse_sales",
    "rejected_lines",
    "reject_reason_counts",
    "file_line_accounting",
    "line_revenue",
    "typed_line_revenue",
    "category_totals",
    "file_category_totals",
    "merge_totals",
    "collapse_totals",
    "business_day_totals",
    "number_in_order",
    "sort_by_revenue",
    "skip_rows",
    "format_report",
    "duplicate_files",
    "category_variants",
    "category_metric",
    "METRICS",
    "scan_lines",
    "lines_from_table",
    "read_totals",
    "write_totals",
    "write_report",
]
