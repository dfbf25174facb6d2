"""The curated event table: one row per accepted event id, grown by idempotent merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard import schema as S
from txnguard.functions import rules as R

CURATED_COLUMNS = ["event_id", "event_type", "event_ts", "source", "account_id", "amount", "status", "origin"]


def curated_rows(valid: DataFrame, origin: str) -> DataFrame:
    """Accepted rows in curated form: typed time and amount, and their origin."""
    ts = F.col("event_ts")
    if dict(valid.dtypes)["event_ts"] == "string":
        ts = R.ts_value(ts)
    return valid.select(
        "event_id",
        "event_type",
        ts.alias("event_ts"),
        "source",
        "account_id",
        F.col("amount").cast("string").cast(S.AMOUNT_TYPE).alias("amount"),
        "status",
        F.lit(origin).alias("origin"),
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def merge_into_curated(spark: SparkSession, curated_path: str, new_rows: DataFrame) -> None:
    """Append the rows whose event id is not yet curated; curated rows never change.

    An anti join against the stored ids keeps reruns from adding anything.
    ``new_rows`` must hold one row per event id, as accepted rows do.
    """
    new_rows = new_rows.select(*CURATED_COLUMNS)
    if table_exists(spark, curated_path):
        stored_ids = spark.read.parquet(curated_path).select("event_id")
        fresh = new_rows.join(stored_ids, on="event_id", how="left_anti")
    else:
        fresh = new_rows
    fresh.write.mode("append").parquet(curated_path)
