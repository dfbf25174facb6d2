"""Whole-table properties of the gate over the inbound sample tables."""

from collections import Counter

from pyspark.sql import functions as F

from txnguard.functions.payload import amount_text
from txnguard.operators import gate as G
from txnguard.plans import inbound


def test_valid_plus_rejected_is_input(spark, sf001):
    b = inbound.inbound(spark, sf001)
    valid, rejected = inbound.gate_valid_events(spark, sf001), inbound.gate_rejected_events(spark, sf001)
    assert valid.count() + rejected.count() == b.count()


def test_valid_ids_unique_and_rejects_fully_annotated(spark, sf001):
    valid = inbound.gate_valid_events(spark, sf001)
    assert valid.select("event_id").distinct().count() == valid.count()
    rejected = inbound.gate_rejected_events(spark, sf001)
    assert rejected.filter(F.col("reason_detail").isNull()).count() == 0
    assert rejected.columns[-2:] == ["reason_code", "reason_detail"]
    bad_prefix = rejected.filter(
        ~(
            ((F.col("reason_code") == "MISSING_REQUIRED_FIELD") & F.col("reason_detail").startswith("missing field: "))
            | ((F.col("reason_code") == "DUPLICATE_EVENT_ID") & F.col("reason_detail").startswith("duplicate event_id: "))
            | (F.col("reason_code").startswith("INVALID_") & F.col("reason_detail").startswith("invalid "))
        )
    )
    assert bad_prefix.count() == 0


def test_accepted_rows_pass_again_unchanged(spark, sf001):
    assert inbound.gate_idempotence_check(spark, sf001).count() == 0


def test_result_does_not_depend_on_split_or_order(spark, sf001):
    b = inbound.inbound(spark, sf001)
    base = Counter(map(tuple, G.annotate(b, tie_break=inbound.TIES).collect()))
    shuffled = b.repartition(7).sortWithinPartitions(F.rand(3))
    again = Counter(map(tuple, G.annotate(shuffled, tie_break=inbound.TIES).collect()))
    assert base == again


def test_result_does_not_depend_on_ansi_mode(spark, sf001):
    key = "spark.sql.ansi.enabled"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "false")
        lax = sorted(inbound.gate_outcome_counts(spark, sf001).collect())
    finally:
        spark.conf.set(key, before)
    assert lax == sorted(inbound.gate_outcome_counts(spark, sf001).collect())


def test_duplicate_flag_plan_has_no_window_and_no_python(spark, sf001):
    plan = inbound.gate_outcome_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_split_write_round_trip_in_two_formats(spark, sf001, scratch):
    expected = sorted(inbound.gate_outcome_counts(spark, sf001).collect())
    for fmt in ("parquet", "json"):
        out = f"{scratch}/{fmt}"
        got = inbound.gate_batch_split_write(spark, sf001, file_format=fmt, out=out)
        assert sorted(got.collect()) == expected
    twice = inbound.gate_batch_split_write(spark, sf001, mode="append", out=f"{scratch}/parquet")
    assert sorted((r.outcome, r.n) for r in twice.collect()) == sorted((r.outcome, 2 * r.n) for r in expected)
    over = inbound.gate_batch_split_write(spark, sf001, mode="overwrite", out=f"{scratch}/parquet")
    assert sorted(over.collect()) == expected


def test_valid_amount_prints_back_to_two_decimals(spark, sf001):
    valid = inbound.gate_valid_events(spark, sf001)
    printed = valid.select(amount_text(F.col("amount")).alias("a"))
    assert printed.filter(~F.col("a").rlike(r"^[0-9]+\.[0-9]{2}$")).count() == 0
