"""Exact 1-based positions of rows within groups, without a hot group in one task.

A window ranked per group sends every row of a group to one task. Here rows are
range-partitioned on (group key, order), which cuts one huge group into many
slices. Rows are numbered per (slice, group). Only the first and last group of a
slice can reach into another slice, so the counts to add come from a table of a
few rows per slice, which is safe to broadcast. The sliced rows are checkpointed
once: their slices must stay the same for every reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnguard.session import shared_dir

SLICE, KEY = "_rk_slice", "_rk_key"


def _slices(df: DataFrame, key: str, order: list[Column], partitions: int | None) -> tuple[DataFrame, DataFrame]:
    """Rows with their slice, in (key, order), and the keys that reach over the edge of a slice."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Null keys become a value of their own, so plain joins find them.
    keyed = df.withColumn(KEY, F.struct(F.col(key).isNull().alias("none"), F.coalesce(F.col(key).cast("string"), F.lit("")).alias("k")))
    shared_dir(spark)
    rows = keyed.repartitionByRange(n, KEY, *order).withColumn(SLICE, F.spark_partition_id()).checkpoint()
    edges = rows.groupBy(SLICE).agg(F.min(KEY).alias("low"), F.max(KEY).alias("high"))
    crossing = edges.select(F.explode(F.array_distinct(F.array("low", "high"))).alias(KEY)).groupBy(KEY).count().where("count > 1")
    return rows, crossing.select(KEY)


def _earlier_slices():
    """The slices of a key before the present one; few rows for each."""
    return Window.partitionBy(KEY).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)


def rank_in_groups(df: DataFrame, key: str, order: list[Column], out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row among rows with the same ``key``.

    ``order`` lists sort expressions (such as ``F.col("ts").asc_nulls_last()``)
    that single out every row within a key; NULL keys form one group.
    """
    rows, crossing = _slices(df, key, order, partitions)
    counts = rows.join(F.broadcast(crossing), KEY).groupBy(KEY, SLICE).agg(F.count(F.lit(1)).alias("_rk_rows"))
    offsets = counts.select(KEY, SLICE, F.sum("_rk_rows").over(_earlier_slices()).alias("_rk_before"))
    place = F.row_number().over(Window.partitionBy(SLICE, KEY).orderBy(*order)).cast("long")
    ranked = rows.withColumn(out, place).join(F.broadcast(offsets), [KEY, SLICE], "left")
    return ranked.withColumn(out, F.col(out) + F.coalesce("_rk_before", F.lit(0))).drop(KEY, SLICE, "_rk_before")


def least_before(
    df: DataFrame, key: str, order: list[Column], value: str, out: str = "least", partitions: int | None = None
) -> DataFrame:
    """Add ``out``: the least ``value`` among the earlier rows with the same ``key``, NULL for the first.

    ``order`` is as for ``rank_in_groups``.
    """
    rows, crossing = _slices(df, key, order, partitions)
    lows = rows.join(F.broadcast(crossing), KEY).groupBy(KEY, SLICE).agg(F.min(value).alias("_rk_low"))
    carried = lows.select(KEY, SLICE, F.min("_rk_low").over(_earlier_slices()).alias("_rk_before"))
    above = Window.partitionBy(SLICE, KEY).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn(out, F.min(value).over(above)).join(F.broadcast(carried), [KEY, SLICE], "left")
    return found.withColumn(out, F.least(out, "_rk_before")).drop(KEY, SLICE, "_rk_before")
