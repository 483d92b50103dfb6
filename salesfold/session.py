"""Session and shared-folder helpers.

Jobs that must survive the loss of executors cut long lineages by writing to the
shared folder the cluster names in ``spark.checkpoint.dir``.  That setting is
read from the session; ``ensure_checkpoint_dir`` only fills it in where it is
unset, as in local test sessions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or None when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only if none is set."""
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def shared_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared checkpoint folder, for job outputs.

    Raises if the session has no checkpoint folder: a machine-local temporary
    folder is not visible to other executors of a cluster.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
    return f"{base.rstrip('/')}/salesfold-{name}-{uuid.uuid4().hex}"


def local_session(app_name: str = "salesfold", cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with the settings the jobs are written for (AQE on, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    return builder.getOrCreate()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
