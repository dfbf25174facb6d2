"""Tables that change in one step: versioned folders behind a small commit file.

A table set is a folder. Every write puts its tables in a new folder of their own. A
numbered file in ``_commits``, which lists the folders that count from then on, makes them
visible, all at once. Readers take the latest such file; a write that breaks off before it
leaves them with what they had. Older folders are kept, so running readers finish; remove
them by your own retention rule.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txnguard.session import new_job_dir


class ConflictError(RuntimeError):
    """Another writer has committed since this one started."""


class TableSet:
    """Tables under ``root`` that are replaced or extended together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def _files(self):
        return self._path("").getFileSystem(self._conf)

    def _latest(self) -> tuple[int, list[str]]:
        """Number of the last commit (0 for none) and the folders it lists."""
        fs, commits = self._files(), self._path("_commits")
        if not fs.exists(commits):
            return 0, []
        numbers = [int(s.getPath().getName()) for s in fs.listStatus(commits) if s.getPath().getName().isdigit()]
        if not numbers:
            return 0, []
        stream = fs.open(self._path(f"_commits/{max(numbers):010d}"))
        try:
            return max(numbers), json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, number: int, folders: list[str]) -> None:
        """Publish the list under ``number``, which must be free: whole, or not at all."""
        hadoop = self._jvm.org.apache.hadoop.fs
        draft, final = self._path(f"_commits/.{uuid.uuid4().hex}"), self._path(f"_commits/{number:010d}")
        stream = self._files().create(draft, False)
        stream.write(bytearray(json.dumps(folders).encode()))
        stream.close()
        keep_existing = self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        try:
            hadoop.FileContext.getFileContext(final.toUri(), self._conf).rename(draft, final, keep_existing)
        except Exception as error:
            if "FileAlreadyExists" in str(error):
                raise ConflictError(f"{self.root} was changed by another writer") from error
            raise

    def exists(self) -> bool:
        """Whether anything has been committed."""
        return self._latest()[0] > 0

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """Rows of ``table`` in all folders that count; ``schema`` is needed while none has it."""
        folders = [f for f in self._latest()[1] if self._files().exists(self._path(f"{f}/{table}"))]
        if not folders:
            if schema is None:
                raise FileNotFoundError(f"no table {table} committed in {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*(f"{self.root}/{f}/{table}" for f in folders))

    @contextmanager
    def _write(self, keep: bool) -> Iterator[str]:
        number, folders = self._latest()
        name = f"v{number + 1:010d}-{uuid.uuid4().hex[:12]}"
        yield f"{self.root}/{name}"
        self._commit(number + 1, [*folders, name] if keep else [name])

    def replace(self):
        """Context with a new folder to write tables to; at its end they take the place of all others."""
        return self._write(keep=False)

    def append(self):
        """The same, adding to the tables there are. Raises ``ConflictError`` if those have changed meanwhile."""
        return self._write(keep=True)


@contextmanager
def staged(df: DataFrame, name: str = "staged") -> Iterator[DataFrame]:
    """``df`` written once to the shared folder for several readers, and removed at the end.

    So its scan and shuffles run once, and a lost executor loses nothing.
    """
    spark = df.sparkSession
    folder = new_job_dir(spark, name)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
