"""Intermediate tables of jobs with several steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from txnguard.session import new_job_dir

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made inside remove their shuffle files when they end.

    Otherwise the files of all steps stay on the executors' disks until the driver
    happens to collect garbage.
    """
    before = spark.conf.get(_REMOVE_SHUFFLES, None)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_REMOVE_SHUFFLES)
        else:
            spark.conf.set(_REMOVE_SHUFFLES, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and free the disk space of the shuffles that led to it."""
    with _short_lived_shuffles(df.sparkSession):
        return df.select("*").checkpoint()  # the setting counts when a query is made


def stored_in(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a new folder in shared storage; return it as read back, and the folder."""
    folder = new_job_dir(df.sparkSession, name)
    with _short_lived_shuffles(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder), folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Like a checkpoint it cuts lineage; and its size is that of its files, where a
    checkpoint keeps the estimate of its plan, which grows without bound in a loop of joins.
    """
    return stored_in(df, name)[0]


class Latest:
    """The newest state of a table that a loop replaces; files of the state before are removed."""

    def __init__(self, name: str):
        self.name, self.spark, self.folder = name, None, None

    def replace(self, df: DataFrame) -> DataFrame:
        new, folder = stored_in(df, self.name)
        self.remove()
        self.spark, self.folder = df.sparkSession, folder
        return new

    def remove(self) -> None:
        """Remove the files, which this object wrote, once nothing reads them any more."""
        if self.folder:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.folder = None
