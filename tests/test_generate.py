"""Generated events and injected faults: repeatable, uniform, and always caught by the gate."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from txnguard import schema as S
from txnguard.operators import gate as G
from txnguard.operators import generate as GEN
from txnguard.plans import generated

N = 100_000


def test_same_parameters_same_rows_under_any_split(spark, sf001):
    a = generated.generate_valid_events(spark, sf001, n=5000, seed=7)
    customers = generated.customers(spark, sf001).repartition(5)
    b = GEN.generate_valid_events(spark, customers, 5000, seed=7)
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
    c = generated.generate_valid_events(spark, sf001, n=5000, seed=8)
    assert a.select("event_id").subtract(c.select("event_id")).count() == 5000


def test_valid_events_shape_and_distribution(spark, sf001):
    ev = generated.generate_valid_events(spark, sf001, n=N, seed=1).cache()
    assert ev.count() == N
    assert ev.select("event_id").distinct().count() == N
    assert ev.filter(~F.col("event_id").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")).count() == 0
    assert sorted(r.i for r in ev.select("i").orderBy("i").limit(3).collect()) == [0, 1, 2]
    for col, values in (("event_type", S.EVENT_TYPES), ("source", S.SOURCES), ("status", S.STATUSES)):
        shares = {r[col]: r["count"] / N for r in ev.groupBy(col).count().collect()}
        assert set(shares) == set(values)
        assert all(abs(v - 1 / len(values)) <= 0.01 for v in shares.values())
    stats = ev.agg(F.avg("amount").alias("mean"), F.min("amount").alias("lo"), F.max("amount").alias("hi")).first()
    assert abs(float(stats.mean) - 2500.50) / 2500.50 <= 0.01
    assert float(stats.lo) >= 1.0 and float(stats.hi) <= 5000.0
    pool = generated.customers(spark, sf001).select(
        F.concat(F.lit("ACCT-"), (F.lit(10_000_000) + F.pmod("c_custkey", F.lit(90_000_000))).cast("string")).alias("account_id")
    )
    assert ev.join(pool, "account_id", "left_anti").count() == 0
    ordered = ev.select("i", "event_ts").orderBy("i").collect()
    assert all(a.event_ts <= b.event_ts for a, b in zip(ordered, ordered[1:]))
    assert G.annotate(GEN.as_text_events(ev), tie_break=["i"], unique_order=True).filter("reason_code IS NOT NULL").count() == 0


def test_fault_drop_field(spark, sf001):
    f = generated.fault_drop_field(spark, sf001, n=N, seed=3).cache()
    shares = {r.dropped_field: r["count"] / N for r in f.groupBy("dropped_field").count().collect()}
    assert set(shares) == set(S.REQUIRED_FIELDS) and all(abs(v - 1 / 7) <= 0.01 for v in shares.values())
    nulls = sum(F.when(F.col(c).isNull(), 1).otherwise(0) for c in S.REQUIRED_FIELDS)
    assert f.filter(nulls != 1).count() == 0
    assert f.filter(~F.expr("CASE dropped_field " + " ".join(f"WHEN '{c}' THEN {c} IS NULL" for c in S.REQUIRED_FIELDS) + " END")).count() == 0
    annotated = G.annotate(f, tie_break=["i"], unique_order=True)
    assert annotated.filter(
        (F.col("reason_code") != "MISSING_REQUIRED_FIELD")
        | (F.col("reason_detail") != F.concat(F.lit("missing field: "), F.col("dropped_field")))
    ).count() == 0


def test_bad_status_and_amount(spark, sf001):
    s = G.annotate(generated.fault_bad_status(spark, sf001, n=2000), tie_break=["i"], unique_order=True)
    assert Counter((r.reason_code, r.reason_detail) for r in s.collect()) == Counter(
        {("INVALID_STATUS", "invalid status: CANCELLED"): 2000}
    )
    a = G.annotate(generated.fault_bad_amount(spark, sf001, n=2000), tie_break=["i"], unique_order=True)
    assert Counter((r.reason_code, r.reason_detail) for r in a.collect()) == Counter(
        {("INVALID_AMOUNT", "invalid amount: Not a number"): 2000}
    )


def test_inject_faults_rates_and_recall(spark, sf001):
    f = generated.inject_faults(spark, sf001, n=N, invalid_rate=0.2, seed=5).cache()
    counts = {r.fault: r["count"] for r in f.groupBy("fault").count().collect()}
    corrupted = N - counts[None]
    assert abs(corrupted / N - 0.2) <= 0.01
    assert all(abs(counts[k] / corrupted - 1 / 3) <= 0.01 for k in GEN.FAULTS)
    recall = generated.generated_fault_recall(spark, sf001, n=N, invalid_rate=0.2, seed=5)
    allowed = {"none": "VALID", "dropped_field": "MISSING_REQUIRED_FIELD", "bad_status": "INVALID_STATUS",
               "bad_amount_type": "INVALID_AMOUNT"}
    assert all(allowed[r.fault] == r.outcome for r in recall.collect())
    assert generated.inject_faults(spark, sf001, n=1000, invalid_rate=0.0).filter("fault IS NOT NULL").count() == 0
    assert generated.inject_faults(spark, sf001, n=1000, invalid_rate=1.0).filter("fault IS NULL").count() == 0


def test_rows_do_not_depend_on_the_join(spark, sf001):
    customers = generated.customers(spark, sf001)
    usual = Counter(map(tuple, GEN.generate_valid_events(spark, customers, 3000, seed=11).collect()))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = Counter(map(tuple, GEN.generate_valid_events(spark, customers, 3000, seed=11).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert shuffled == usual


def test_start_time_keeps_its_zone(spark, sf001):
    start = dt.datetime(2026, 5, 1, 2, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    events = generated.text_events(spark, sf001, n=5, start=start)
    assert events.agg(F.min("event_ts")).first()[0] == "2026-05-01T00:00:00.000000Z"
    messages = generated.generate_test_messages(spark, sf001, n=5, invalid_rate=0.0, start=start)
    assert messages.where(~F.col("value").cast("string").contains('"event_ts":"2026-05-01T00:00:0')).count() == 0
