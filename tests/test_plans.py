"""Physical plans: work stays in the JVM, filters and columns reach the scan, limits apply map-side."""

from pyspark.sql import functions as F
from txnguard.plans import generated, inbound, topic


def executed(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def planned(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gate_runs_without_python_or_windows(spark, sf001):
    plan = planned(inbound.gate_reason_per_row(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan and "Window" not in plan


def test_generation_does_not_shuffle_events(spark, sf001):
    plan = executed(generated.inject_faults(spark, sf001, n=10_000))
    assert "SortMergeJoin" not in plan and "Python" not in plan


def test_projections_read_only_needed_columns(spark, sf001):
    plan = planned(inbound.trim_identifiers(spark, sf001))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "amount" not in schema and "status" not in schema


def test_top_k_and_samples_limit_before_the_shuffle(spark, sf001):
    for df in (inbound.top_accounts_by_amount(spark, sf001), inbound.sample_rejects_per_reason(spark, sf001),
               inbound.top_rejected_values(spark, sf001)):
        assert "WindowGroupLimit" in planned(df)


def test_contract_check_is_jvm_only(spark, sf001):
    plan = planned(topic.check_payload_contract(spark, sf001).filter(F.size("violations") > 0))
    assert "Python" not in plan and "Exchange" not in plan
