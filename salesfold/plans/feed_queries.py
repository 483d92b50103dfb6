"""Jobs that set files, uploads and feeds against each other, over the landing tables.

Same tables and conventions as ``table_queries``.  Files whose names start with
``_`` or ``.`` are unfinished uploads and don't count here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfold.operators.duplicates import resent_files
from salesfold.operators.ordering import sort_by_revenue
from salesfold.operators.revenue import line_revenue, typed_line_revenue
from salesfold.operators.prices import daily_price_summaries, price_slips, price_spread
from salesfold.operators.till import conflicting_rows, current_rows, latest_rows, match_feed_lines, reconcile_feeds
from salesfold.operators.totals import best_sellers, category_totals, late_file_restatements, sales_rollup
from salesfold.operators.typos import category_typos
from salesfold.operators.uploads import missing_uploads
from salesfold.operators.validation import VALID, classify_lines, parse_sales
from salesfold.plans import sales_table, versions
from salesfold.plans.table_queries import table_lines
from salesfold.session import shared_path
from salesfold.sources.tables import read_table
from salesfold.sources.totals_text import write_report


def finished_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of finished uploads: ``file_name, line_no, value``."""
    return table_lines(spark, tables_dir).where(~F.col("file_name").rlike("^[_.]"))


def finished_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of each valid line of finished uploads."""
    return line_revenue(parse_sales(finished_lines(spark, tables_dir)))


def report_without_resends(lines: DataFrame, files: DataFrame, report_path: str, left_out_path: str) -> DataFrame:
    """The category report over ``lines`` with re-sent files counted once.

    Writes the report as one text file and the files left out, each with the
    copy that landed first, as Parquet.  Fails if either path exists.
    """
    resent_files(lines, files).write.mode("errorifexists").parquet(left_out_path)
    left_out = lines.sparkSession.read.parquet(left_out_path)
    counted = lines.join(left_out, "file_name", "left_anti")
    report = sort_by_revenue(category_totals(line_revenue(parse_sales(counted))))
    write_report(report, report_path)
    return report


def table_report_without_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category report without copies of files that had already landed."""
    files = read_table(spark, tables_dir, "landed_files")
    return report_without_resends(finished_lines(spark, tables_dir), files, shared_path(spark, "report"), shared_path(spark, "left-out"))


def table_feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-file totals against till-feed totals per category, with the differences."""
    return reconcile_feeds(finished_revenue(spark, tables_dir), typed_line_revenue(read_table(spark, tables_dir, "pos_sales")))


def table_late_file_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily category figures that late files changed, before and after."""
    return late_file_restatements(finished_revenue(spark, tables_dir), read_table(spark, tables_dir, "landed_files"))


def table_best_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products that bring in most revenue in each category."""
    return best_sellers(line_revenue(finished_product_sales(spark, tables_dir).drop("file_name", "line_no")))


def finished_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines of finished uploads with their ``product_id``, the second field as written."""
    valid = classify_lines(finished_lines(spark, tables_dir)).where(F.col("outcome") == VALID)
    product = F.substring_index(F.substring_index("line", ",", 2), ",", -1)
    return valid.select("file_name", "line_no", product.alias("product_id"), "category", "price", "quantity")


def table_sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and units by day, till group and category, with all subtotals."""
    return sales_rollup(finished_revenue(spark, tables_dir), read_table(spark, tables_dir, "landed_files"))


def table_missing_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of business days for which a till group sent nothing."""
    return missing_uploads(read_table(spark, tables_dir, "landed_files"))


def table_feed_line_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which single sales both feeds have, and which only one."""
    till = read_table(spark, tables_dir, "pos_sales").where("price is not null and quantity is not null")
    named = till.withColumns({"product_id": F.coalesce(F.col("product_id").cast("string"), F.lit("")), "category": F.coalesce("category", F.lit(""))})
    return match_feed_lines(finished_product_sales(spark, tables_dir), named)


def table_price_slips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales priced far from their product's usual price."""
    return price_slips(finished_product_sales(spark, tables_dir).select("file_name", "line_no", "product_id", "price"))


def table_daily_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price spread of each category and month, from stored daily summaries."""
    path = shared_path(spark, "price-summaries")
    daily_price_summaries(parse_sales(finished_lines(spark, tables_dir))).write.parquet(path)
    monthly = spark.read.parquet(path).withColumn("month", F.trunc("business_day", "month"))
    return price_spread(monthly, keys=("month", "category"))


def table_category_typos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category names that are probably typing errors of a common one."""
    return category_typos(parse_sales(finished_lines(spark, tables_dir)))


def table_sales_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All finished sales files loaded into a new sales table, read back from it."""
    path = shared_path(spark, "sales")
    sales_table.load_sales(finished_lines(spark, tables_dir), read_table(spark, tables_dir, "landed_files"), path)
    return sales_table.read_sales(spark, path)


def table_sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every past state of the daily category figures, from a history that all finished files extend."""
    path = shared_path(spark, "history")
    sales_table.extend_history(finished_revenue(spark, tables_dir), read_table(spark, tables_dir, "landed_files"), path)
    return sales_table.known_figures(spark, path)


def update_till_table(spark: SparkSession, table_path: str, rows: DataFrame) -> DataFrame:
    """Merge uploaded till rows into the kept table and return its latest rows.

    Batches can come in any order and more than once.  Each update writes a new
    version of the table (see ``versions``), so an interrupted one changes nothing.
    ``current_rows`` of the result are the sales; ``conflicting_rows`` need a decision.
    """
    before = versions.latest_version(spark, table_path)
    kept = versions.read_version(spark, table_path, before, rows.schema)
    versions.write_version(latest_rows(kept.unionByName(rows)), table_path, (before or 0) + 1)
    return versions.read_version(spark, table_path)


def typed_current_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per till transaction; conflicting rows are written beside the table."""
    path = shared_path(spark, "till-sales")
    latest = update_till_table(spark, f"{path}/latest", read_table(spark, tables_dir, "pos_sales"))
    conflicting_rows(latest).write.parquet(f"{path}/conflicts")
    return current_rows(latest)
