"""Daily figures published once, when the day closes.

A business day stays open for some hours after it began.  What lands in time counts; what lands later
is listed instead, so published figures never change.  Each micro-batch writes its own versions of all
tables from its own input and earlier versions, so a batch that is replayed after a failure writes the same again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesfold.functions.money import round_cents
from salesfold.operators.revenue import line_revenue
from salesfold.operators.totals import LATE_HOURS, business_day
from salesfold.operators.validation import parse_sales
from salesfold.plans import versions

TOTALS = "business_day date, category string, revenue double, quantity bigint"
LATE = "file_name string, line_no bigint, business_day date, category string, price double, quantity bigint, landed_at timestamp"


def _closes(hours: int) -> Column:
    """When a business day closes, in seconds."""
    return F.unix_date("business_day") * F.lit(86400).cast("bigint") + hours * 3600


def _read(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    written = [v for v in versions.committed_versions(spark, path) if before is None or v < before]
    if not written:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(versions.version_path(path, v) for v in written))


def _totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("business_day", "category").agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"))


def mark_late(sales: DataFrame, published: DataFrame, hours: int) -> DataFrame:
    """``sales`` with ``late``: whether a line landed after its day's end or when the day's figures were published.

    Every task gets all published days, which are few. So sales aren't gathered and sorted by day to meet them.
    """
    known = sales.join(F.broadcast(published.select("business_day").distinct().withColumn("done", F.lit(True))), "business_day", "left")
    return known.withColumn("late", (F.unix_seconds("landed_at") >= _closes(hours)) | F.col("done").isNotNull())


def dated_sales(lines: DataFrame, published: DataFrame, hours: int) -> DataFrame:
    """Valid lines that have a day in their file name and a landing time, with ``business_day`` and ``late``.

    Without a day ``late`` is NULL.  Such lines are dropped by that: for a filter on the day itself, Spark would
    search the file name and parse the date of each line twice.
    """
    sales = parse_sales(lines.where("landed_at is not null")).withColumn("business_day", business_day(F.col("file_name")))
    return mark_late(sales, published, hours).where("late is not null")


def start_daily_close(lines: DataFrame, state_path: str, checkpoint_path: str, hours: int = LATE_HOURS, trigger: dict | None = None) -> StreamingQuery:
    """Follow ``lines`` (a stream of ``file_name, line_no, value, landed_at`` in landing order) and publish closed days.

    A day closes ``hours`` after its 00:00 UTC, as soon as a file has landed then or later.  Lines without a day in their
    file name or without ``landed_at`` are left out.  Read the results with ``published_totals`` and ``late_lines``.
    """
    spark = lines.sparkSession

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        landed = Observation()  # filled in while the lines are read, so the newest landing time takes no second reading
        observed = batch.observe(landed, F.max(F.unix_micros("landed_at")).alias("newest"))
        marked = dated_sales(observed, _read(spark, f"{state_path}/published", TOTALS, batch_id), hours).checkpoint()
        versions.write_version(marked.where("late").selectExpr(*(c.split()[0] for c in LATE.split(", "))), f"{state_path}/late", batch_id)
        versions.write_version(_totals(line_revenue(marked.where("not late"))), f"{state_path}/open", batch_id)
        newest = F.timestamp_micros(F.lit(landed.get["newest"]).cast("bigint"))
        versions.write_version(spark.range(0, 1, numPartitions=1).select(newest.alias("landed_at")), f"{state_path}/clock", batch_id)
        clock = _read(spark, f"{state_path}/clock", "landed_at timestamp", batch_id + 1).agg(F.max(F.unix_seconds("landed_at"))).first()[0]
        versions.write_version(_closing(spark, state_path, batch_id, clock, hours), f"{state_path}/published", batch_id)

    return lines.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_path).trigger(**(trigger or {"processingTime": "1 minute"})).start()


def _closing(spark: SparkSession, state_path: str, batch_id: int | None, clock: int | None, hours: int) -> DataFrame:
    """Totals of the days that have closed by ``clock`` and weren't published before batch ``batch_id``."""
    closed = _read(spark, f"{state_path}/open", TOTALS, None if batch_id is None else batch_id + 1).where(_closes(hours) <= F.lit(clock))
    return _totals(closed.join(F.broadcast(_read(spark, f"{state_path}/published", TOTALS, batch_id).select("business_day").distinct()), "business_day", "left_anti"))


def published_totals(spark: SparkSession, state_path: str, now: datetime | None = None, hours: int = LATE_HOURS) -> DataFrame:
    """The figures of all closed days, revenue rounded to cents.

    ``now`` (with a time zone) also counts days as closed that ended their time by then though no file has landed since.
    """
    published = _read(spark, f"{state_path}/published", TOTALS)
    if now is not None:
        published = published.unionByName(_closing(spark, state_path, None, int(now.timestamp()), hours))
    return published.withColumn("revenue", round_cents(F.col("revenue")))


def late_lines(spark: SparkSession, state_path: str) -> DataFrame:
    """Every valid line that came after its day had closed."""
    return _read(spark, f"{state_path}/late", LATE)
