"""Business days for which a till group sent no sales file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesfold.operators.totals import business_day


def missing_uploads(files: DataFrame) -> DataFrame:
    """Unbroken stretches of days without a file, per source: ``source, first_day, last_day, days``.

    ``files`` lists the landing folder (``file_name, source``).  Unfinished uploads and files without a source or a date
    don't count.  All sources are held to one period, from the first to the last day that any file is for.
    """
    named = files.where(~F.col("file_name").rlike("^[_.]") & F.col("source").isNotNull())
    sent = named.select("source", business_day(F.col("file_name")).alias("day")).where("day is not null").distinct()
    period = sent.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    # A made-up upload on each side of the period turns its ends into gaps like any other.
    edges = F.array(F.date_sub(F.lit(period.first), 1), F.date_add(F.lit(period.last), 1))
    fenced = sent.unionByName(sent.select("source").distinct().select("source", F.explode(edges).alias("day")))
    after = F.lead("day").over(Window.partitionBy("source").orderBy("day"))
    gaps = fenced.withColumn("after", after).withColumn("days", F.datediff("after", "day").cast("bigint") - 1).where("days > 0")
    return gaps.select("source", F.date_add("day", 1).alias("first_day"), F.date_sub("after", 1).alias("last_day"), "days")
