"""Reading sales files as a bag of text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesfold.functions.text import strip_bom, strip_line_end


def file_name() -> Column:
    """The name of the file a row was read from, exactly as it is on disk.

    The file metadata carries the name percent-encoded as in a URI; it is
    decoded here.  A URI never writes a space as ``+``, so literal plus signs are
    protected before decoding.
    """
    encoded = F.col("_metadata.file_name")
    decoded = F.url_decode(F.regexp_replace(encoded, "\\+", "%2B"))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)


def read_value() -> Column:
    """The line text as read: invalid UTF-8 bytes replaced by U+FFFD, the CR of
    a CRLF line end removed.  Valid text is otherwise unchanged."""
    return strip_line_end(F.make_valid_utf8(F.col("value")))


def scan_lines(spark: SparkSession, path: str, with_path: bool = False) -> DataFrame:
    """Read a file, folder or glob of sales files as rows ``(file_name, value)``.

    * One row per line; repeated lines all appear.  Empty files add nothing.
    * ``value`` is the line without its LF or CRLF terminator and without a
      U+FEFF that opens a file.  Bytes that are not valid UTF-8 become U+FFFD.
      Nothing else is changed: no trimming and no decoding of quotes (the files
      are not real CSV, so ``read.csv`` would change their meaning).
    * Names starting with ``_`` or ``.`` are unfinished uploads and are skipped,
      as are subfolders of the landing folder.

    The files are split by bytes (``spark.sql.files.maxPartitionBytes``), so one
    large file is read by many tasks.  ``with_path`` adds the full ``file_path``.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    cols = [
        file_name().alias("file_name"),
        read_value().alias("value"),
    ]
    if with_path:
        cols.append(F.col("_metadata.file_path").alias("file_path"))
    return raw.select(*cols)


# How much older than the newest file a new file may be: a hundred years, so every file is read.
ANY_AGE = "36500d"

# How many tasks list new files at most.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Schema of the text source: one string column per line.
LINES_SCHEMA = StructType([StructField("value", StringType())])


def stream_lines(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> DataFrame:
    """A landing folder as a stream of new files, rows ``(file_name, value)``.

    Same line rules as ``scan_lines``.  Files are taken oldest first by
    modification time; names starting with ``_`` or ``.`` are not read.

    Every new file is read, whatever its modification time.  The source therefore
    remembers all file names it has read.  A folder whose old files are certain
    never to change can set ``max_file_age`` (e.g. ``"30d"``) to keep fewer;
    files older than that are then not read.

    Spark lists the files of a micro-batch once more before reading them, with up to 10,000 tasks of a file each.
    That takes longer than the reading, so the session is set to list files with no more tasks than it has cores.
    """
    cores = spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > cores:
        spark.conf.set(LISTING_TASKS, str(cores))
    reader = spark.readStream.schema(LINES_SCHEMA).option("lineSep", "\n").option("latestFirst", "false").option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path).select(
        file_name().alias("file_name"),
        read_value().alias("value"),
    )


def lines_from_table(table: DataFrame) -> DataFrame:
    """Normalise a table of file lines ``(file_name, line_no, value)`` as a file
    reader would: drop a U+FEFF opening line 1 and a CR left from CRLF."""
    return table.select(
        "file_name",
        "line_no",
        strip_line_end(strip_bom(F.col("value"), F.col("line_no"))).alias("value"),
    )
