"""Batch inputs: inbound transaction files under a declared schema, and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnguard import schema as S
from txnguard.operators.gate import GateInputError


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored Parquet table ``name`` inside ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def check_columns(columns) -> None:
    """Refuse inputs that lack a required column or carry a reserved one, naming them."""
    missing = [c for c in S.REQUIRED_FIELDS if c not in columns]
    reserved = [c for c in S.RESERVED_COLUMNS if c in columns]
    problems = []
    if missing:
        problems.append(f"missing required columns: {', '.join(missing)}")
    if reserved:
        problems.append(f"input carries reserved columns: {', '.join(reserved)}")
    if problems:
        raise GateInputError("; ".join(problems))


def declare_text_fields(df: DataFrame) -> DataFrame:
    """Cast the seven event fields to text, in place; other columns keep their types."""
    check_columns(df.columns)
    return df.withColumns({c: F.col(c).cast("string") for c in S.REQUIRED_FIELDS})


def read_inbound(spark: SparkSession, path: str, file_format: str = "parquet", **options) -> DataFrame:
    """Read inbound transaction lines with the seven event fields declared as text.

    Self-describing formats are read with their stored schema, checked, then
    cast; text formats (CSV, JSON) get an all-text schema for the event fields
    so nothing is inferred. Nothing is cleaned or filtered.
    """
    reader = spark.read.options(**options)
    if file_format in ("csv", "json"):
        probe = reader.format(file_format).load(path)
        check_columns(probe.columns)
        declared = T.StructType(
            [
                T.StructField(f.name, T.StringType()) if f.name in S.REQUIRED_FIELDS else f
                for f in probe.schema.fields
            ]
        )
        return spark.read.options(**options).format(file_format).schema(declared).load(path)
    return declare_text_fields(reader.format(file_format).load(path))


# Stable position of a row in its source file: a hash of the file path and the
# row's index in that file. It does not depend on how the scan is split.
FILE_POSITION = ("_src_file", "_src_row")


def with_file_position(df: DataFrame) -> DataFrame:
    """Add the row's file position; ``df`` must come straight from a file scan (projections allowed)."""
    return df.withColumns(
        {"_src_file": F.xxhash64(F.col("_metadata.file_path")), "_src_row": F.col("_metadata.row_index")}
    )
