"""Typed sales kept by business day, and the history of the daily figures.

Each load adds a version (see ``versions``) with a folder for each business day that it has sales files of.  A file
belongs to the day in its name.  Readers take every file's rows from the last load that had it, so loading a file again
replaces its rows and no others, at once for all readers, and loads can be repeated and come in any order.  A table takes
one load at a time.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesfold.functions.money import round_cents
from salesfold.operators.totals import business_day
from salesfold.operators.validation import REJECT_REASONS, VALID, classify_lines
from salesfold.plans import versions

SALES_COLUMNS = "file_name string, line_no bigint, source string, landed_at timestamp, transaction_id string, product_id string, category string, price double, quantity bigint, line string, reason string"
STATE_COLUMNS = "file_name string, landed_at timestamp, category string, revenue double, quantity bigint"
FOLDER_COLUMNS = "v bigint, kind string, business_day date"
SALES = ["file_name", "line_no", "business_day", "source", "landed_at", "transaction_id", "product_id", "category", "price", "quantity"]


def _add_load(rows: DataFrame, path: str) -> None:
    """Write ``rows``, which have a ``kind`` and a ``business_day``, as the table's next load.

    Rows are dealt out by day, and a day with many of them to several tasks: so there are few files, however many were loaded.
    """
    load = (versions.latest_version(rows.sparkSession, path) or 0) + 1
    rows.hint("rebalance", "business_day").write.mode("overwrite").partitionBy("kind", "business_day").parquet(versions.version_path(path, load))


def load_sales(lines: DataFrame, files: DataFrame, table_path: str) -> None:
    """Load the sales files in ``lines`` (``file_name, line_no, value``) into the table at ``table_path``.

    Valid lines and rejected ones are parsed once and written together, to ``kind=sales`` and ``kind=rejected``.
    ``files`` gives ``source`` and ``landed_at`` per file; both are NULL for files it doesn't list.

    ``kind=file`` lists the loaded files: so a file that no longer has a valid (or rejected) line still replaces its former rows.
    """
    outcome = F.col("outcome")
    parsed = classify_lines(lines).where(outcome.isin(VALID, *REJECT_REASONS))
    line, valid = F.col("line"), outcome == VALID
    typed = parsed.select(
        "file_name", "line_no",
        F.when(valid, F.substring_index(line, ",", 1)).alias("transaction_id"),
        F.when(valid, F.substring_index(F.substring_index(line, ",", 2), ",", -1)).alias("product_id"),
        "category", "price", "quantity",
        F.when(~valid, line).alias("line"),
        F.when(~valid, outcome).alias("reason"),
        F.when(valid, "sales").otherwise("rejected").alias("kind"),
    )
    loaded = lines.select("file_name").distinct().withColumn("kind", F.lit("file"))
    known = typed.unionByName(loaded, allowMissingColumns=True).join(files.select("file_name", "source", "landed_at"), "file_name", "left")
    _add_load(known.withColumn("business_day", business_day(F.col("file_name"))), table_path)


def _read(spark: SparkSession, path: str, kind: str, columns: str, day: date | None) -> DataFrame:
    """The rows of one kind in all loads, of one business day or of all."""
    # A day is read by its own folders, so no other day's files are even listed.
    depth = "" if day is None else f"/business_day={day.isoformat()}"
    fs, pattern = versions.file_system(spark, f"{path}/v=*/kind={kind}{depth}")
    there = {status.getPath().toString().split("/v=")[-1].split("/")[0] for status in fs.globStatus(pattern) or []}
    folders = [versions.version_path(path, v) for v in versions.committed_versions(spark, path)]
    found = [f"{folder}/kind={kind}{depth}" for folder in folders if folder.rpartition("/v=")[2] in there]
    schema = f"{columns}, {FOLDER_COLUMNS}"
    return spark.read.schema(schema).option("basePath", path).parquet(*found) if found else spark.createDataFrame([], schema)


def _last_loads(rows: DataFrame, loaded: DataFrame) -> DataFrame:
    """``rows`` without those of files that a later load in ``loaded`` has again."""
    loads = loaded.groupBy("file_name").agg(F.min("v").alias("first"), F.max("v").alias("last"))
    again = loads.where("first < last").select("file_name", "last")
    return rows.join(F.broadcast(again), "file_name", "left").where("last is null or v = last").drop("last")


def _read_lines(spark: SparkSession, path: str, kind: str, day: date | None) -> DataFrame:
    return _last_loads(_read(spark, path, kind, SALES_COLUMNS, day), _read(spark, path, "file", SALES_COLUMNS, day))


def read_sales(spark: SparkSession, table_path: str, day: date | None = None) -> DataFrame:
    """The table's sales, a row for each valid line, of one business day or of all."""
    return _read_lines(spark, table_path, "sales", day).select(SALES)


def read_rejected(spark: SparkSession, table_path: str, day: date | None = None) -> DataFrame:
    """The quarantine: each rejected line of the loaded files with its reason."""
    return _read_lines(spark, table_path, "rejected", day).select("file_name", "line_no", "business_day", "source", "line", "reason")


def extend_history(line_totals: DataFrame, files: DataFrame, history_path: str) -> None:
    """Add what landed files contribute to the daily category figures to the history at ``history_path``.

    ``line_totals`` has ``file_name, category, revenue, quantity`` per valid line.  Files without a date in their name or
    without ``landed_at`` in ``files`` are left out.  One row per file and category is kept, unrounded.
    """
    totals = line_totals.groupBy("file_name", "category").agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"))
    landed = totals.join(files.where("landed_at is not null").select("file_name", "landed_at"), "file_name")
    dated = landed.withColumn("business_day", business_day(F.col("file_name"))).where("business_day is not null")
    _add_load(dated.withColumn("kind", F.lit("figures")), history_path)


def known_figures(spark: SparkSession, history_path: str, day: date | None = None) -> DataFrame:
    """Every state of the daily category figures with the time span in which it was the known one.

    ``known_until`` is NULL for the state that still holds.  Revenue is rounded to cents after summing.
    """
    figures = _read(spark, history_path, "figures", STATE_COLUMNS, day)
    landed = _last_loads(figures, figures).groupBy("business_day", "category", "landed_at").agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"))
    order = Window.partitionBy("business_day", "category").orderBy("landed_at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return landed.select(
        "business_day", "category", F.col("landed_at").alias("known_from"), F.lead("landed_at").over(order).alias("known_until"),
        round_cents(F.sum("revenue").over(so_far)).alias("revenue"), F.sum("quantity").over(so_far).alias("quantity"),
    )


def figures_as_known_at(figures: DataFrame, moment: datetime) -> DataFrame:
    """The ``known_figures`` that held at ``moment``, one row per business day and category."""
    held = (F.col("known_from") <= moment) & (F.col("known_until").isNull() | (F.col("known_until") > moment))
    return figures.where(held).select("business_day", "category", "revenue", "quantity")
