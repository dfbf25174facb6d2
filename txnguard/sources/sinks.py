"""Split outputs: accepted rows to one folder, rejected rows to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.operators.gate import rejected_from_annotated, valid_from_annotated
from txnguard.sources.versions import TableSet, staged


def write_split(
    annotated: DataFrame,
    valid_path: str,
    reject_path: str,
    mode: str = "append",
    file_format: str = "parquet",
) -> None:
    """Write accepted rows, then rejected rows with both reason columns.

    The annotated rows are staged in the shared folder between the two writes, so the scan and
    the duplicate search run once. Readers can see one write without the other; use
    ``publish_split`` where they must not.
    """
    with staged(annotated, "split") as rows:
        valid_from_annotated(rows).write.mode(mode).format(file_format).save(valid_path)
        rejected_from_annotated(rows).write.mode(mode).format(file_format).save(reject_path)


def publish_split(annotated: DataFrame, tables: TableSet, keep: bool = False) -> None:
    """Make accepted and rejected rows the new tables ``accepted`` and ``rejected``, both in one step.

    They take the place of the present tables, or add to them with ``keep``. If a write
    fails, readers keep the present tables.
    """
    with tables.append() if keep else tables.replace() as folder:
        write_split(annotated, f"{folder}/accepted", f"{folder}/rejected")


def _counts(valid: DataFrame, rejected: DataFrame) -> DataFrame:
    outcomes = valid.select(F.lit("VALID").alias("outcome")).unionByName(rejected.select(F.col("reason_code").alias("outcome")))
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))


def read_split_counts(spark: SparkSession, valid_path: str, reject_path: str, file_format: str = "parquet") -> DataFrame:
    """Outcome counts read back from the two folders ('VALID' or the reason code, and n)."""
    return _counts(spark.read.format(file_format).load(valid_path), spark.read.format(file_format).load(reject_path))


def read_published_counts(tables: TableSet) -> DataFrame:
    """Outcome counts of the published pair of tables."""
    return _counts(tables.read("accepted"), tables.read("rejected"))
