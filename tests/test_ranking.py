import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from txnguard.operators.ranking import rank_in_groups
from txnguard.plans import inbound


@pytest.mark.parametrize("partitions,batch", [(1, 10000), (7, 50), (13, 3)])
def test_ranks_match_a_window_with_hot_and_null_groups(spark, partitions, batch):
    rng = random.Random(partitions)
    keys = ["hot"] * 10 + [None] * 5 + [f"k{j}" for j in range(40)]
    rows = [(rng.choice(keys), rng.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, t int, i int")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        got = rank_in_groups(df, "k", [F.col("t").asc_nulls_last(), F.col("i").asc()], out="r", partitions=partitions)
        got_rows = Counter(map(tuple, got.select("k", "t", "i", "r").collect()))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last(), "i")
    expected = Counter(map(tuple, df.withColumn("r", F.row_number().over(w)).select("k", "t", "i", "r").collect()))
    assert got_rows == expected


def test_single_group_spread_over_tasks(spark):
    df = spark.range(5000).select(F.lit("same").alias("k"), (F.col("id") * 7 % 5000).alias("t"))
    got = rank_in_groups(df, "k", [F.col("t").asc()], out="r", partitions=9)
    assert got.filter(F.col("r") != F.col("t") + 1).count() == 0


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_flag_duplicate_ids_matches_window(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = inbound.flag_duplicate_ids(spark, folder)
    b = inbound.inbound(spark, folder).select(F.trim("event_id").alias("event_id"), "event_ts", "load_id", "line_no")
    w = Window.partitionBy("event_id").orderBy(F.col("event_ts").asc_nulls_last(), "load_id", "line_no")
    exp = b.withColumn("dup_rank", F.row_number().over(w).cast("int")).withColumn(
        "is_duplicate", (F.col("dup_rank") > 1) & F.col("event_id").isNotNull()
    )
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, exp.collect()))
