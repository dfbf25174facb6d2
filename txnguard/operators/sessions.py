"""Runs of rows that follow each other within a gap, found without a hot key in one task.

Rows with the same key whose times are at most ``gap`` apart are linked, and
runs are the connected components of that relation: on a time line these are
stretches with no gap above the limit. Rows are range-partitioned on (key,
time), so one busy key is cut into many slices. Runs are numbered per (slice,
key); only the first and last key of a slice can reach into another slice, so
the numbers to add come from a table of a few rows per slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnguard.session import shared_dir

SLICE, KEY, MICROS, RUN = "_ss_slice", "_ss_key", "_ss_micros", "_ss_run"


def _number_runs(rows: DataFrame, tie: str, gap: int) -> DataFrame:
    """Add the run number of each row among the rows of its key in its slice, from 1."""
    line = Window.partitionBy(SLICE, KEY).orderBy(MICROS, tie)
    begins = F.coalesce(F.col(MICROS) - F.lag(MICROS).over(line) > gap, F.lit(True))
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("_ss_begins", begins.cast("long")).withColumn(RUN, F.sum("_ss_begins").over(so_far)).drop("_ss_begins")


def link_runs(
    df: DataFrame, keys: list[str], time_col: str, tie: str, gap_seconds: int, partitions: int | None = None
) -> DataFrame:
    """Add ``_run_id``: a struct naming the run each row belongs to. Null keys are equal."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    gap = gap_seconds * 1_000_000
    shared_dir(spark)
    keyed = df.withColumns({KEY: F.struct(*keys), MICROS: F.unix_micros(time_col)})
    rows = keyed.repartitionByRange(n, KEY, MICROS, tie).withColumn(SLICE, F.spark_partition_id()).checkpoint()
    edges = rows.groupBy(SLICE).agg(F.min(KEY).alias("low"), F.max(KEY).alias("high"))
    crossing = edges.select(F.explode(F.array_distinct(F.array("low", "high"))).alias(KEY)).groupBy(KEY).count().where("count > 1")
    parts = (
        _number_runs(rows.join(F.broadcast(crossing.select(KEY)), KEY), tie, gap)
        .groupBy(KEY, SLICE)
        .agg(F.min(MICROS).alias("begin"), F.max(MICROS).alias("end"), F.max(RUN).alias("runs"))
    )
    # A slice that goes on with the last run of the slice before it starts no run of its own.
    line = Window.partitionBy(KEY).orderBy(SLICE)
    goes_on = F.coalesce(F.col("begin") - F.lag("end").over(line) <= gap, F.lit(False)).cast("long")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = parts.withColumn("goes_on", goes_on).select(
        KEY, SLICE, (F.sum(F.col("runs") - F.col("goes_on")).over(so_far) - F.col("runs")).alias("_ss_before")
    )
    numbered = _number_runs(rows, tie, gap).join(F.broadcast(offsets), [KEY, SLICE], "left")
    run_id = F.struct(F.col(KEY).alias("key"), (F.col(RUN) + F.coalesce("_ss_before", F.lit(0))).alias("run"))
    return numbered.withColumn("_run_id", run_id).drop(SLICE, KEY, MICROS, RUN, "_ss_before")
