import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from txnguard.operators.duplicates import flag_later_rows


@pytest.mark.parametrize("max_hot_keys,min_hot_rows", [(10, 1), (1000, 50), (10_000, 100_000)])
def test_hot_keys_settled_by_broadcast_match_a_window(spark, max_hot_keys, min_hot_rows):
    rng = random.Random(max_hot_keys)
    keys = ["hot"] * 30 + ["warm"] * 5 + [None] * 5 + ["bad!"] * 3 + [f"k{j}" for j in range(60)]
    rows = [(rng.choice(keys), rng.choice([None, f"t{rng.randint(0, 40):02d}"]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t string, i int")
    rankable = ~F.coalesce(F.col("k").contains("!"), F.lit(False))
    order = [F.col("t"), F.col("i")]
    fast = flag_later_rows(df, F.col("k"), order, rankable=rankable, unique_order=True, flag="later",
                           max_hot_keys=max_hot_keys, min_hot_rows=min_hot_rows)
    slow = flag_later_rows(df, F.col("k"), order, rankable=rankable, unique_order=False, flag="later")
    assert Counter(map(tuple, fast.collect())) == Counter(map(tuple, slow.collect()))
    firsts = fast.filter(~F.col("later") & F.col("k").isNotNull() & rankable).groupBy("k").count()
    assert firsts.filter("count != 1").count() == 0


def test_hot_plan_broadcasts_bounded_side(spark):
    df = spark.range(2000).select((F.col("id") % 3 == 0).cast("string").alias("k"), F.col("id").alias("i"))
    out = flag_later_rows(df, F.col("k"), [F.col("i")], unique_order=True, flag="later", max_hot_keys=10, min_hot_rows=1)
    assert out.filter("later").count() == 1998
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "BroadcastExchange" in plan
