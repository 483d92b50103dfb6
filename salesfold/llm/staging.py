"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from types import TracebackType

from pyspark.sql import DataFrame

from salesfold.session import shared_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new path under ``spark.checkpoint.dir`` and read it back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    The files stay, like checkpoints, until the folder is cleaned.
    """
    path = shared_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Staged tables that are deleted at the end of a ``with`` block, when what needed them has been written.

    Only folders that this object has made are removed.
    """

    def __init__(self) -> None:
        self.paths: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Scratch:
        return self

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        path = shared_path(df.sparkSession, name)
        self.paths.append((df, path))
        df.write.option("compression", "zstd").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def __exit__(self, kind: type[BaseException] | None, error: BaseException | None, trace: TracebackType | None) -> None:
        for df, path in self.paths:
            context = df.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
