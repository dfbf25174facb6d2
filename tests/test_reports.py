"""Reports and anomaly jobs against brute-force Python versions over the sample tables."""

import json
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from txnguard.plans import inbound, landed, topic



def valid_frame(spark, folder):
    v = inbound.gate_valid_events(spark, folder)
    return v.withColumn("instant", F.col("event_ts").try_cast("timestamp")).toPandas()


def test_near_duplicate_groups_match_connected_components(spark, sf001):
    got = {r.event_id: (r.group_id, r.group_size) for r in inbound.near_duplicate_groups(spark, sf001).collect()}
    v = valid_frame(spark, sf001)
    parent = {e: e for e in v.event_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, grp in v.groupby(["account_id", "event_type", "amount"]):
        rows = list(grp[["event_id", "instant"]].itertuples(index=False))
        for i in range(len(rows)):
            for j in range(i + 1, len(rows)):
                if abs((rows[i].instant - rows[j].instant).total_seconds()) <= 60:
                    parent[find(rows[i].event_id)] = find(rows[j].event_id)
    comps = defaultdict(list)
    for e in v.event_id:
        comps[find(e)].append(e)
    expected = {e: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for e in c}
    assert got == expected


def _median(values):
    s = sorted(values)
    n = len(s)
    return (s[(n + 1) // 2 - 1] + s[n // 2]) / 2


def test_amount_outliers_match_brute_force(spark, sf001):
    from txnguard.operators import gate as G

    hist = G.valid_from_annotated(landed.landed_annotated(spark, sf001)).select("account_id", "amount").toPandas()
    fit = {}
    for acct, grp in hist.groupby("account_id"):
        vals = [Decimal(x) for x in grp.amount]
        if len(vals) >= 20:
            m = _median(vals)
            d = _median([abs(x - m) for x in vals])
            if d > 0:
                fit[acct] = (m, d)
    v = inbound.gate_valid_events(spark, sf001).select("event_id", "account_id", "amount").toPandas()
    expected = {}
    for r in v.itertuples(index=False):
        if r.account_id in fit:
            m, d = fit[r.account_id]
            z = float(abs(r.amount - m)) / (1.4826 * float(d))
            if z > 3.5:
                expected[r.event_id] = (float(m), float(d), z)
    got = {r.event_id: (r.m, r.d, r.z) for r in inbound.account_amount_outliers(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, (m, d, z) in expected.items():
        assert abs(got[k][0] - m) < 1e-9 and abs(got[k][1] - d) < 1e-9 and abs(got[k][2] - z) < 1e-6


def test_heavy_accounts_within_error(spark, sf001):
    keys = topic.messages(spark, sf001).select(F.col("key").cast("string").alias("k")).toPandas().k
    n = len(keys)
    exact = Counter(k for k in keys if k is not None)
    got = {r.account_id: r.messages_est for r in topic.approx_heavy_accounts(spark, sf001).collect()}
    for k, c in exact.items():
        if c >= 0.011 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n
    hot = {r.account_id: r.messages for r in topic.hot_account_share(spark, sf001).collect()}
    assert hot == {k: c for k, c in exact.items() if c >= 0.01 * n}


def test_distinct_accounts_daily_within_error(spark, sf001):
    m = topic.messages(spark, sf001).select(F.to_date("timestamp").alias("day"), F.col("key").cast("string").alias("k")).toPandas()
    got = {r.day: r for r in topic.approx_distinct_accounts_daily(spark, sf001).collect()}
    for day, grp in m.groupby("day"):
        assert got[day].messages == len(grp)
        exact = grp.k.dropna().nunique()
        assert abs(got[day].accounts_est - exact) <= 0.05 * exact


def test_amount_quartiles_within_error(spark, sf001):
    v = inbound.gate_valid_events(spark, sf001).select("event_type", "amount").toPandas()
    got = {r.event_type: r for r in inbound.approx_amount_percentiles_by_type(spark, sf001).collect()}
    for t, grp in v.groupby("event_type"):
        values = sorted(grp.amount)
        n = len(values)
        assert got[t].events == n
        for q, est in ((0.25, got[t].p25), (0.5, got[t].p50), (0.75, got[t].p75)):
            ranks = [i + 1 for i, x in enumerate(values) if x == est]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_sample_rejects_per_reason(spark, sf001):
    rejected = inbound.gate_rejected_events(spark, sf001)
    per_reason = {r.reason_code: r["count"] for r in rejected.groupBy("reason_code").count().collect()}
    s1 = inbound.sample_rejects_per_reason(spark, sf001, k=5, seed=1)
    got = Counter(r.reason_code for r in s1.collect())
    assert got == {k: min(5, v) for k, v in per_reason.items()}
    pool = Counter(map(tuple, rejected.collect()))
    assert not Counter(map(tuple, s1.collect())) - pool
    again = inbound.sample_rejects_per_reason(spark, sf001, k=5, seed=1)
    assert Counter(map(tuple, s1.collect())) == Counter(map(tuple, again.collect()))


def test_top_accounts_keep_ties(spark, sf001):
    got = inbound.top_accounts_by_amount(spark, sf001, k=10).collect()
    v = inbound.gate_valid_events(spark, sf001).groupBy("account_id").agg(F.sum("amount").alias("t")).collect()
    totals = sorted((r.t for r in v), reverse=True)
    kth = totals[9]
    assert {r.account_id for r in got} == {r.account_id for r in v if r.t >= kth}
    for r in got:
        assert r.rank == 1 + sum(1 for t in totals if t > r.total_amount)


def test_reject_spikes_match_brute_force(spark, sf001):
    a = topic.gate_messages(topic.messages(spark, sf001), timestamp=F.col("timestamp")).select(
        "source", "timestamp", "reason_code").toPandas()
    a["hour"] = a.timestamp.dt.floor("h")
    hourly = a.groupby([a.source.fillna("<null>"), "hour"]).agg(messages=("timestamp", "size"), rejected=("reason_code", "count")).reset_index()
    hourly["share"] = hourly.rejected / hourly.messages
    expected = set()
    for src, grp in hourly.groupby("source"):
        for r in grp.itertuples():
            prev = grp[(grp.hour >= r.hour - pd.Timedelta(hours=24)) & (grp.hour < r.hour)]
            if len(prev) >= 6 and r.messages >= 20 and r.share > prev.share.mean() + 3 * prev.share.std(ddof=0):
                expected.add((None if src == "<null>" else src, r.hour))
    got = {(r.source, pd.Timestamp(r.hour)) for r in topic.reject_spike_alerts(spark, sf001).collect()}
    assert got == expected


def _parsed(v):
    try:
        return json.loads(bytes(v).decode("utf-8"))
    except Exception:
        return None


def test_message_key_reports_match_python(spark, sf001):
    msgs = topic.messages(spark, sf001).select("partition", "offset", "key", "value").collect()
    known = {"schema_version", "event_id", "event_type", "event_ts", "source", "account_id", "amount", "status"}
    unknown, versions, mismatches = Counter(), Counter(), set()
    for r in msgs:
        obj = _parsed(r.value) if r.value is not None else None
        versions[obj.get("schema_version") if isinstance(obj, dict) and isinstance(obj.get("schema_version"), str) else None] += 1
        if isinstance(obj, dict):
            unknown.update(set(obj) - known)
            key = None if r.key is None else bytes(r.key).decode("utf-8")
            acct = obj.get("account_id")
            acct = None if acct is None else acct if isinstance(acct, str) else json.dumps(acct)
            if key != acct:
                mismatches.add((r.partition, r.offset))
    assert {r.key_name: r.messages for r in topic.unknown_payload_keys(spark, sf001).collect()} == dict(unknown)
    assert {r.schema_version: r.messages for r in topic.schema_version_mix(spark, sf001).collect()} == dict(versions)
    assert {(r.kafka_partition, r.kafka_offset) for r in topic.key_payload_account_mismatch(spark, sf001).collect()} == mismatches


def test_shapes_match_python(spark, sf001):
    def shape(v):
        if v is None:
            return "null"
        if len(v) == 0:
            return "empty"
        obj = _parsed(v)
        if obj is None and bytes(v).strip() != b"null":
            return "malformed"
        return "object" if isinstance(obj, dict) else "array" if isinstance(obj, list) else "scalar"

    msgs = topic.messages(spark, sf001).select("partition", "offset", "value").collect()
    expected = Counter(shape(r.value) for r in msgs)
    got = Counter(r.shape for r in topic.classify_payload_shape(spark, sf001).collect())
    assert got == expected


def test_near_duplicate_groups_with_many_small_tasks(spark, sf001):
    from txnguard.operators import anomalies as A

    v = inbound.gate_valid_events(spark, sf001)
    small = Counter(map(tuple, A.near_duplicate_groups(v, partitions=37).collect()))
    assert small == Counter(map(tuple, A.near_duplicate_groups(v, partitions=1).collect()))


def test_runs_cross_task_boundaries(spark):
    from txnguard.operators.sessions import link_runs

    # Made-up times: one key with a point every 30 s (one long run) and a second key with gaps of 90 s.
    rows = [("a", i * 30, f"a{i:04d}") for i in range(500)] + [("b", i * 90, f"b{i:04d}") for i in range(50)]
    df = spark.createDataFrame(rows, "k string, s long, id string").withColumn("t", F.timestamp_seconds("s"))
    runs = link_runs(df, ["k"], "t", "id", 60, partitions=11)
    sizes = Counter(r["count"] for r in runs.groupBy("_run_id").count().collect())
    assert sizes == Counter({500: 1, 1: 50})


def test_contract_violation_counts_agree_with_per_message_lists(spark, sf001):
    per_message = topic.check_payload_contract(spark, sf001).collect()
    expected = Counter()
    for r in per_message:
        expected.update(r.violations or ["conforming"])
    got = {r.violation: r.messages for r in topic.contract_violation_counts(spark, sf001).collect()}
    assert got == dict(expected)


def test_landed_outcome_counts_sum_to_rows(spark, sf001):
    got = landed.landed_outcome_counts(spark, sf001).collect()
    assert sum(r.n for r in got) == landed.landed(spark, sf001).count()
    annotated = landed.gate_landed_history(spark, sf001)
    expected = Counter(r.reason_code or "VALID" for r in annotated.collect())
    assert {r.outcome: r.n for r in got} == dict(expected)


def test_near_duplicates_in_far_years_and_without_keys(spark):
    from txnguard.operators.sessions import link_runs

    rows = [("a", "9999-12-31 23:59:10", None), ("b", "9999-12-31 23:59:50", None), ("c", "0001-01-01 00:00:00", None)]
    df = spark.createDataFrame(rows, "id string, s string, k string").withColumn("t", F.col("s").cast("timestamp")).drop("s")
    sizes = [r["count"] for r in link_runs(df, ["k"], "t", "id", 60, partitions=3).groupBy("_run_id").count().collect()]
    assert sorted(sizes) == [1, 2]
