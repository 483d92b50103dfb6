"""The sales report job and its two stages.

The job reads every sales file of a landing folder, sets malformed lines aside
with a reason, totals revenue and units per category, saves the totals as text
part files and writes one revenue-ordered report file.  In Spark the first
stage is one plan: scan, parse, filter and partial aggregation in one
code-generated stage, a hash exchange on category and the final aggregation.
Its small result is checkpointed; the ordering is a range-partitioned sort with
distributed row numbering, and only the final one-file write runs in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfold.operators.metrics import METRICS, category_metric
from salesfold.operators.ordering import number_in_order, skip_rows, sort_by_revenue
from salesfold.operators.revenue import line_revenue
from salesfold.operators.totals import category_totals, collapse_totals
from salesfold.operators.validation import REJECT_REASONS, SKIPPED, VALID, classify_lines, parse_sales
from salesfold.session import path_exists
from salesfold.sources.text_lines import scan_lines
from salesfold.sources.totals_text import read_report, read_totals, write_report, write_totals


def totals_from_lines(lines: DataFrame) -> DataFrame:
    """Unrounded per-category totals of the valid lines in ``lines``."""
    return category_totals(line_revenue(parse_sales(lines)))


def line_summary(lines: DataFrame, by_file: bool = False) -> DataFrame:
    """One aggregation that holds both the totals and the rejected lines of ``lines``.

    Valid lines group by category (by file and category with ``by_file``) and are
    partially aggregated in every task.  Each rejected line forms a group of its
    own, keyed by a per-line id with its text and reason in the grouping key, so
    it comes out whole.  With ``by_file`` skipped lines are kept as well and only
    counted, so every line of every file is accounted for.

    Columns: ``file_name, _reject_id, category, line, reason, n_lines, revenue,
    quantity``.  Totals rows have a category; rejected-line rows have a
    ``_reject_id``.  The result is small (categories, files and rejected lines),
    so callers checkpoint it and derive all their outputs from it, reading the
    input once.
    """
    classified = classify_lines(lines)
    if not by_file:
        classified = classified.where(F.col("outcome") != SKIPPED)
    valid = F.col("outcome") == VALID
    rejected = F.col("outcome").isin(*REJECT_REASONS)

    def only(cond, col):
        return F.when(cond, col)

    file_name = F.col("file_name") if by_file else only(rejected, F.col("file_name"))
    keyed = classified.select(
        file_name.alias("file_name"),
        only(rejected, F.monotonically_increasing_id()).alias("_reject_id"),
        only(valid, F.col("category")).alias("category"),
        only(rejected, F.col("line")).alias("line"),
        only(rejected, F.col("outcome")).alias("reason"),
        only(valid, F.col("price") * F.col("quantity")).alias("revenue"),
        only(valid, F.col("quantity")).alias("quantity"),
    )
    return keyed.groupBy("file_name", "_reject_id", "category", "line", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("revenue").alias("revenue"),
        F.sum("quantity").alias("quantity"),
    )


def summary_totals(summary: DataFrame) -> DataFrame:
    """Unrounded per-category totals from a ``line_summary`` (merged over files)."""
    return category_totals(summary.where(F.col("category").isNotNull()))


def summary_rejects(summary: DataFrame) -> DataFrame:
    """The rejected lines of a ``line_summary``: ``file_name, line, reason``."""
    return summary.where(F.col("_reject_id").isNotNull()).select("file_name", "line", "reason")


def totals_and_rejects(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-category totals and the rejected lines from a single pass over ``lines``.

    Writing a quarantine and a report are two outputs, and computing them
    separately would scan and parse the whole input twice.  Instead one
    aggregation (``line_summary``) produces both; its small result is
    checkpointed to the shared folder and both outputs read it.

    Returns ``(totals, rejects)``: ``category, revenue, quantity`` unrounded and
    ``file_name, line, reason`` (one row per rejected line, repeats kept).
    """
    summary = line_summary(lines).checkpoint(eager=True)
    return summary_totals(summary), summary_rejects(summary)


def sales_report(
    spark: SparkSession,
    input_path: str,
    report_path: str,
    totals_path: str | None = None,
    rejects_path: str | None = None,
) -> DataFrame:
    """Run the whole job and return the report table ``(category, revenue, quantity, pos)``.

    * ``input_path``: landing folder (or file or glob) of sales files.
    * ``report_path``: folder for the one ordered report file.
    * ``totals_path``: optional folder for the unordered totals part files.
    * ``rejects_path``: optional folder for the rejected lines as Parquet
      (``file_name, line, reason``).

    Output folders must not exist; the job fails before writing anything if one
    does.  The input is scanned once.  The per-category totals (and the rejected
    lines, when asked for) are checkpointed to the shared checkpoint folder, so
    every output and the returned table come from one aggregation and survive
    executor loss.
    """
    fs_paths = [p for p in (report_path, totals_path, rejects_path) if p]
    _fail_if_exists(spark, fs_paths)

    lines = scan_lines(spark, input_path)
    if rejects_path:
        totals, rejects = totals_and_rejects(lines)
        rejects.write.mode("errorifexists").parquet(rejects_path)
    else:
        totals = totals_from_lines(lines).checkpoint(eager=True)
    if totals_path:
        write_totals(totals, totals_path)
    ordered = sort_by_revenue(totals)
    write_report(ordered, report_path)
    return ordered


def aggregation_stage(spark: SparkSession, input_path: str, totals_path: str) -> DataFrame:
    """First stage alone: landing folder to a folder of unordered totals text.

    Returns the totals as saved, revenue rounded to cents.
    """
    _fail_if_exists(spark, [totals_path])
    totals = totals_from_lines(scan_lines(spark, input_path)).checkpoint(eager=True)
    write_totals(totals, totals_path)
    return totals.withColumn("revenue", F.round("revenue", 2))


def sort_stage(spark: SparkSession, totals_path: str, report_path: str) -> DataFrame:
    """Second stage alone: saved totals text to the one ordered report file.

    Lines with the same category and the same revenue to the cent become one
    row with their quantities summed; the same category with different revenue
    stays separate.  Returns ``(category, revenue, quantity, pos)``.
    """
    _fail_if_exists(spark, [report_path])
    ordered = sort_by_revenue(collapse_totals(read_totals(spark, totals_path)))
    write_report(ordered, report_path)
    return ordered


def saved_totals_report(spark: SparkSession, totals_root: str) -> DataFrame:
    """Merge totals saved by many separate runs into one report row per category.

    Revenue is the double sum of the saved revenues, then rounded to cents.
    """
    return sort_by_revenue(category_totals(read_totals(spark, totals_root, recursive=True)))


def export_report(spark: SparkSession, report_path: str, export_path: str, skip: int = 1) -> None:
    """Copy a report file without its first ``skip`` lines, as one file."""
    _fail_if_exists(spark, [export_path])
    lines = read_report(spark, report_path).where(F.col("line_no") > skip)
    lines.repartition(1).sortWithinPartitions("line_no").select("value").write.mode("errorifexists").text(export_path)


def exported_report(
    spark: SparkSession, input_path: str, report_path: str, export_path: str, totals_path: str | None = None
) -> DataFrame:
    """The end-to-end run as exported: full report file, then a copy without line 1.

    Returns the report table without its first row, ``pos`` renumbered from 1.
    """
    ordered = sales_report(spark, input_path, report_path, totals_path)
    export_report(spark, report_path, export_path, skip=1)
    return skip_rows(ordered, 1).withColumn("pos", F.col("pos") - 1)


# Job setting that selects the metric of ``metric_report`` when none is passed.
METRIC_SETTING = "salesfold.metric"


def metric_report(spark: SparkSession, input_path: str, report_path: str, metric: str | None = None) -> DataFrame:
    """The job with a selectable metric: one ``category<TAB>value`` file, value at 2 places.

    The metric is ``metric`` or else the session setting ``salesfold.metric``
    (default ``sum``).  Rows are ordered by value descending (NaN first), then
    category.  An unknown metric name fails before any data is read.  Returns
    ``(category, value, pos)``.
    """
    if metric is None:
        metric = spark.conf.get(METRIC_SETTING, "sum")
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose one of {sorted(METRICS)}")
    _fail_if_exists(spark, [report_path])
    sales = parse_sales(scan_lines(spark, input_path))
    values = category_metric(sales, metric)
    ranked = number_in_order(values, [F.col("value").desc(), F.col("category").asc()])
    line = F.concat_ws("\t", F.col("category"), F.format_string("%.2f", F.round("value", 2)))
    (
        ranked.repartition(1)
        .sortWithinPartitions("pos")
        .select(line.alias("value"))
        .write.mode("errorifexists")
        .text(report_path)
    )
    return ranked


def _fail_if_exists(spark: SparkSession, paths: list[str]) -> None:
    """Fail before any work if an output folder already exists (it stays untouched)."""
    for path in paths:
        if path_exists(spark, path):
            raise FileExistsError(f"output path already exists: {path}")
