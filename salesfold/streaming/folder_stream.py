"""Streaming jobs over a landing folder that keeps receiving sales files.

* ``start_category_totals`` keeps running per-category totals in checkpointed
  streaming state (one row per category, partially aggregated before the state
  shuffle) and publishes the whole totals table after every micro-batch.
* ``start_rejects`` appends every rejected line, with its reason, to a Parquet
  quarantine folder.  The file sink's own log makes the output exactly-once:
  a restart from the checkpoint neither repeats nor loses rows.

Both queries read the same folder and apply the same line rules as the batch
report, so once every file has arrived the totals equal the batch totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesfold.operators.revenue import line_revenue
from salesfold.operators.totals import category_totals
from salesfold.operators.validation import classify_lines, parse_sales, rejected_lines
from salesfold.plans import versions
from salesfold.plans.incremental import KEPT_VERSIONS, TOTALS_SCHEMA
from salesfold.sources.text_lines import ANY_AGE, stream_lines


def start_category_totals(
    spark: SparkSession,
    landing_path: str,
    totals_path: str,
    checkpoint_path: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> StreamingQuery:
    """Start the running-totals query.

    After micro-batch ``b`` the complete totals table (category, revenue
    unrounded, quantity) is committed as version ``b + 1`` under ``totals_path``;
    ``latest_totals`` reads the newest one, and a running query keeps the last
    ``KEPT_VERSIONS`` it has written.  The aggregation state lives in the
    checkpoint, so restarting with the same ``checkpoint_path`` continues where
    the last committed batch ended.
    """
    lines = stream_lines(spark, landing_path, max_files_per_trigger, max_file_age)
    totals = category_totals(line_revenue(parse_sales(classify_lines(lines))))

    written: list[int] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        versions.write_version(batch, totals_path, batch_id + 1)
        written.append(batch_id + 1)
        versions.keep_newest(spark, totals_path, written, KEPT_VERSIONS)

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_rejects(
    spark: SparkSession,
    landing_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> StreamingQuery:
    """Start the quarantine query: ``file_name, line, reason`` appended as Parquet."""
    lines = stream_lines(spark, landing_path, max_files_per_trigger, max_file_age)
    rejects = rejected_lines(classify_lines(lines))
    writer = (
        rejects.select("file_name", "line", "reason")
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", checkpoint_path)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_report_stream(
    spark: SparkSession,
    landing_path: str,
    totals_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> list[StreamingQuery]:
    """Start the streaming report job: running totals plus the quarantine.

    Both queries read the landing folder with their own checkpoints under
    ``checkpoint_root``, so each can be restarted on its own without repeating
    or losing files.
    """
    root = checkpoint_root.rstrip("/")
    return [
        start_category_totals(
            spark, landing_path, totals_path, f"{root}/totals", processing_time, max_files_per_trigger, max_file_age
        ),
        start_rejects(
            spark, landing_path, quarantine_path, f"{root}/rejects", processing_time, max_files_per_trigger, max_file_age
        ),
    ]


def latest_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The newest totals table the running-totals query has committed."""
    return versions.read_version(spark, totals_path, schema=TOTALS_SCHEMA)


def quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Every rejected line the quarantine query has committed."""
    return spark.read.parquet(quarantine_path)
