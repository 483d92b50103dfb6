"""Versioned Parquet tables: every commit writes a whole new version folder.

``<path>/v=00000001/`` holds version 1, and so on.  A version counts once Spark's
job commit has written its ``_SUCCESS`` marker, so readers never see a half
written table, and rewriting a version with the same number (after a failed run)
is idempotent.  Older versions stay readable for audit and rollback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "v="


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{version:08d}"


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers under ``path`` whose write has committed, ascending (one listing call)."""
    fs, marker = file_system(spark, f"{path.rstrip('/')}/{_PREFIX}*/_SUCCESS")
    return sorted(int(s.getPath().getParent().getName()[len(_PREFIX):]) for s in fs.globStatus(marker) or [])


def file_system(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as its API takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def latest_version(spark: SparkSession, path: str) -> int | None:
    versions = committed_versions(spark, path)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, path: str, version: int | None = None, schema: StructType | None = None) -> DataFrame:
    """Read one committed version (the latest by default).

    With no committed version, an empty table of ``schema`` is returned if given.
    """
    if version is None:
        version = latest_version(spark, path)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {path}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version_path(path, version))


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write ``df`` as version ``version``, replacing any earlier attempt at it."""
    df.write.mode("overwrite").parquet(version_path(path, version))


def keep_newest(spark: SparkSession, path: str, written: list[int], kept: int) -> None:
    """Delete all but the last ``kept`` of the versions that the caller has ``written`` itself, and forget them."""
    for version in written[:-kept]:
        fs, folder = file_system(spark, version_path(path, version))
        fs.delete(folder, True)
    del written[:-kept]
