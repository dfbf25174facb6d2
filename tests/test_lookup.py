import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from txnguard.operators.lookup import attach


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_hot_keys,min_hot_rows", [(5, 1), (10_000, 100_000)])
def test_attach_matches_a_plain_join(spark, how, max_hot_keys, min_hot_rows):
    rng = random.Random(7)
    keys = ["hot"] * 40 + ["warm"] * 10 + [None] * 3 + [f"k{j}" for j in range(50)]
    big = spark.createDataFrame([(rng.choice(keys), i) for i in range(4000)], "k string, i int")
    table = spark.createDataFrame([("hot", 1.5), ("warm", 2.5)] + [(f"k{j}", float(j)) for j in range(0, 50, 2)], "k string, v double")
    got = attach(big, table, ["k"], how=how, max_hot_keys=max_hot_keys, min_hot_rows=min_hot_rows, broadcast_bytes=0)
    expected = big.join(table, on="k", how=how).select("k", "i", "v")
    assert got.columns == ["k", "i", "v"]
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_hot_rows_are_not_shuffled_by_key(spark):
    big = spark.range(3000).select(F.lit("hot").alias("k"), F.col("id").alias("i"))
    table = spark.createDataFrame([("hot", 1.0)], "k string, v double")
    out = attach(big, table, ["k"], max_hot_keys=5, min_hot_rows=1, broadcast_bytes=0)
    assert out.filter(F.col("v") == 1.0).count() == 3000
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan


@pytest.mark.parametrize("key,how,rows", [("hot", "inner", 0), ("hot", "left", 3000), (None, "left", 3000)])
def test_hot_keys_without_a_value_are_spread_too(spark, key, how, rows):
    big = spark.range(3000).select(F.lit(key).cast("string").alias("k"), F.col("id").alias("i"))
    table = spark.range(100).select(F.concat(F.lit("k"), "id").alias("k"), F.lit(1.0).alias("v")).repartition(4, "k")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = attach(big, table, ["k"], how=how, max_hot_keys=5, min_hot_rows=1, broadcast_bytes=0)
        tasks = [r.n for r in out.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sum(tasks) == rows and (rows == 0 or max(tasks) < rows / 2)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_small_tables_are_broadcast_whole(spark, how):
    big = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("z", 4)], "k string, i int")
    table = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    got = attach(big, table, ["k"], how=how)
    expected = big.join(table, on="k", how=how).select("k", "i", "v")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))
