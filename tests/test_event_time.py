"""Event-time texts that the plain cast would read although they name no date. Values are made up."""

from pyspark.sql import functions as F

from tests.conftest import batch, event
from txnguard.functions import rules
from txnguard.operators import gate


def test_time_without_date_and_zone_names_are_refused(spark):
    texts = ["12:34:56", "T10:00", "2026-01-01T00:00:00 Europe/Paris", "2026-01-01T00:00:00Z", "2026-01-01 10:00:00+01:00", " 2026-01 "]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    assert [r[0] for r in rows.select(rules.ts_ok(F.col("t"))).collect()] == [False] * 3 + [True] * 3


def test_ranking_pass_keeps_other_columns(spark):
    rows = batch(spark, [event(1), event(2), event(2)]).withColumns({
        "big": F.when(F.col("line_no") == 2, F.lit(9007199254740993)), "far": F.lit("9999-12-31 00:00:00").cast("timestamp"),
    })
    got = gate.annotate(rows).select("big", F.col("far").cast("string").alias("far"), "reason_code").collect()
    assert sorted(r.big or 0 for r in got) == [0, 9007199254740993, 9007199254740993]
    assert {r.far for r in got} == {"9999-12-31 00:00:00"} and [r.reason_code for r in got].count("DUPLICATE_EVENT_ID") == 1
