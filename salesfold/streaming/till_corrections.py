"""Corrections that later till uploads make to known transactions, as uploads arrive in any order.

The stream keeps each transaction's distinct rows in keyed state.  When an upload has rows of a transaction,
all its corrections are written again under the next revision number, and readers take the last one.  So an
upload that arrives late puts earlier results right, and one that is sent again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesfold.plans import versions

VALUES = ["product_id", "category", "price", "quantity"]
VALUE_TYPES = "product_id bigint, category string, price double, quantity bigint"
CORRECTION, CONFLICT = "correction", "conflict"
FOUND = "kind string, batch_id bigint, previous_batch_id bigint, old string, new string"
FINDINGS = f"array<struct<{FOUND}>>"
REVISIONS = f"transaction_id bigint, revision bigint, {FOUND}"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def findings(rows: list[tuple[int, str]]) -> list[tuple]:
    """``kind, batch_id, previous_batch_id, old, new`` for the distinct ``(batch, row)`` of one transaction.

    A batch with different rows is a conflict and otherwise ignored; each remaining row is compared with that of the batch
    before it.
    """
    batches: dict[int, list[str]] = {}
    for batch, row in sorted(rows):
        batches.setdefault(batch, []).append(row)
    found = [(CONFLICT, batch, batch, row, row) for batch, own in batches.items() if len(own) > 1 for row in own]
    clear = [(batch, own[0]) for batch, own in batches.items() if len(own) == 1]
    found += [(CORRECTION, batch, before, old, new) for (before, old), (batch, new) in zip(clear, clear[1:]) if old != new]
    return found


def start_till_corrections(rows: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Follow ``rows`` (a stream of till rows) and write the revisions of each transaction's findings to ``output_path``.

    A transaction's state holds its distinct rows, few for real sales; it is kept on disk, as there are many transactions.
    Values travel as JSON text, which keeps NULL, NaN and 64-bit numbers apart and makes equal rows equal texts.
    """
    spark = rows.sparkSession
    price = F.when(F.col("price") == 0, F.lit(0.0)).otherwise(F.col("price")).alias("price")  # -0.0 equals 0.0
    values = F.struct(*(price if c == "price" else F.col(c) for c in VALUES))
    known = rows.select("transaction_id", F.struct("batch_id", F.to_json(values).alias("row")).alias("row")).groupBy("transaction_id").agg(F.collect_set("row").alias("rows"))
    found = F.udf(findings, FINDINGS, useArrow=False)

    def revise(changed: DataFrame, batch_id: int) -> None:
        # A single row is no finding, and a transaction that has findings never loses all of them.
        several = changed.where(F.size("rows") > 1).select("transaction_id", F.lit(batch_id).cast("bigint").alias("revision"), F.explode(found("rows")).alias("found"))
        versions.write_version(several.select("transaction_id", "revision", "found.*"), output_path, batch_id)

    writer = known.writeStream.outputMode("update").foreachBatch(revise).option("checkpointLocation", checkpoint_path).trigger(**(trigger or {"processingTime": "1 minute"}))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def _last_revisions(spark: SparkSession, output_path: str, kind: str) -> DataFrame:
    written = [versions.version_path(output_path, v) for v in versions.committed_versions(spark, output_path)]
    revisions = spark.read.schema(REVISIONS).parquet(*written) if written else spark.createDataFrame([], REVISIONS)
    last = revisions.groupBy("transaction_id").agg(F.max("revision").alias("revision"))
    current = revisions.where(F.col("kind") == kind).join(last, ["transaction_id", "revision"])
    return current.withColumns({c: F.from_json(c, VALUE_TYPES) for c in ("old", "new")})


def till_corrections(spark: SparkSession, output_path: str) -> DataFrame:
    """Each correction by all rows so far: the batch that made it, the one before, and the old and new values."""
    pairs = [F.col(f"{side}.{c}").alias(f"{prefix}{c}") for c in VALUES for side, prefix in (("old", "old_"), ("new", ""))]
    return _last_revisions(spark, output_path, CORRECTION).select("transaction_id", "batch_id", "previous_batch_id", *pairs)


def till_conflicts(spark: SparkSession, output_path: str) -> DataFrame:
    """The rows of batches that are ignored for a transaction because they hold different ones for it."""
    return _last_revisions(spark, output_path, CONFLICT).select("transaction_id", "batch_id", "new.*")
