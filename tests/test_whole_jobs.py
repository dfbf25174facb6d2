"""Jobs that load, recover, route and combine whole inputs."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from txnguard import schema as S
from txnguard.functions import payload as P
from txnguard.operators import deliveries
from txnguard.plans import inbound, landed, topic
from txnguard.sources.versions import TableSet


def rows(df):
    return Counter(map(str, df.select(*sorted(df.columns)).collect()))


def first_loads(lines):
    firsts = lines.groupBy("source_file").agg(F.min("load_id").alias("load_id"))
    return lines.join(firsts, ["source_file", "load_id"], "left_semi")


@pytest.fixture
def delivered_twice(spark, sf001, scratch):
    """The inbound lines, with made-up second deliveries of a third of the files that lack some lines."""
    lines = inbound.inbound(spark, sf001)
    again = lines.where((F.col("load_id") % 3 == 0) & (F.col("line_no") % 5 > 0)).withColumn("load_id", F.col("load_id") + 1000)
    lines.union(again).write.parquet(f"{scratch}/input/txn_batch.parquet")
    return f"{scratch}/input"


def test_files_are_loaded_once(spark, delivered_twice, scratch):
    ledger = inbound.load_files_once(spark, delivered_twice, root=scratch).collect()
    lines = inbound.inbound(spark, delivered_twice)
    assert Counter((r.load_id, r.source_file, r.lines) for r in ledger) == Counter(map(tuple, lines.groupBy("load_id", "source_file").count().collect()))
    assert {r.action for r in ledger} == {"loaded", "skipped"} and len({r.source_file for r in ledger}) == sum(r.action == "loaded" for r in ledger)
    assert all(r.accepted + r.rejected == (r.lines if r.action == "loaded" else 0) for r in ledger)
    # The same rows as a gate over the loaded files alone.
    first_loads(lines).write.parquet(f"{scratch}/firsts/txn_batch.parquet")
    tables = TableSet(spark, scratch)
    assert rows(tables.read("accepted")) == rows(inbound.gate_valid_events(spark, f"{scratch}/firsts"))
    assert rows(tables.read("rejected")) == rows(inbound.gate_rejected_events(spark, f"{scratch}/firsts"))
    before = tables._latest()
    assert sorted(map(tuple, inbound.load_files_once(spark, delivered_twice, root=scratch).collect())) == sorted(map(tuple, ledger))
    assert tables._latest() == before


def test_later_runs_load_what_is_new(spark, delivered_twice, scratch, monkeypatch):
    lines = inbound.inbound(spark, delivered_twice)
    split = lines.agg(F.percentile_approx("load_id", 0.5)).first()[0]
    lines.where(F.col("load_id") <= split).write.parquet(f"{scratch}/day1/txn_batch.parquet")
    inbound.load_files_once(spark, f"{scratch}/day1", root=f"{scratch}/set")
    tables = TableSet(spark, f"{scratch}/set")
    accepted = rows(tables.read("accepted"))

    # A run that breaks off before its ledger leaves no trace.
    def fail(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as m, pytest.raises(OSError, match="made-up"):
        m.setattr(deliveries, "write_split", fail)
        inbound.load_files_once(spark, delivered_twice, root=f"{scratch}/set")
    assert rows(tables.read("accepted")) == accepted

    ledger = inbound.load_files_once(spark, delivered_twice, root=f"{scratch}/set").collect()
    assert sum(r.lines for r in ledger) == lines.count() and len({(r.load_id, r.source_file) for r in ledger}) == len(ledger)
    now = tables.read("accepted")
    assert not accepted - rows(now) and now.select("event_id").distinct().count() == now.count()
    loaded = first_loads(lines)
    assert now.count() + tables.read("rejected").count() == loaded.count()


def test_recovered_events(spark, sf001, scratch):
    got = inbound.recover_blocked_events(spark, sf001, root=scratch).collect()
    want, by_id = {}, defaultdict(list)
    for r in inbound.gate_reason_per_row(spark, sf001).collect():
        by_id[r.event_id].append(r)
    for event_id, found in by_id.items():
        found.sort(key=lambda r: (r.event_ts is None, (r.event_ts or "").encode(), r.load_id, r.line_no, r.reason_code == S.DUPLICATE_EVENT_ID))
        good = [r for r in found if r.reason_code == S.DUPLICATE_EVENT_ID]
        if good and all(r.reason_code for r in found):
            want[event_id] = (good[0].load_id, good[0].line_no, found[0].reason_code)
    assert {r.event_id: (r.load_id, r.line_no, r.blocked_by) for r in got} == want and len(got) == len(want) > 0
    accepted = TableSet(spark, scratch).read("accepted")
    assert accepted.count() == inbound.gate_valid_events(spark, sf001).count() + len(got)
    inbound.recover_blocked_events(spark, sf001, root=scratch)
    assert TableSet(spark, scratch).read("accepted").count() == accepted.count()


def test_rule_changes(spark, sf001):
    outcomes = Counter({r.outcome: r.n for r in topic.gate_messages_string_mode(spark, sf001).groupBy(
        F.coalesce("reason_code", F.lit("VALID")).alias("outcome")).agg(F.count("*").alias("n")).collect()})
    same = topic.gate_rule_change_impact(spark, sf001, add={}).collect()
    assert {r.outcome_before: r.n for r in same} == outcomes and all(r.outcome_before == r.outcome_after for r in same)
    moved = topic.gate_rule_change_impact(spark, sf001, add={"status": ["cancelled "]}, remove={"source": ["ATM"]}).collect()
    before = Counter()
    for r in moved:
        before[r.outcome_before] += r.n
    assert before == outcomes
    pairs = {(r.outcome_before, r.outcome_after) for r in moved}
    assert {("INVALID_STATUS", "VALID"), ("VALID", "INVALID_SOURCE")} <= pairs
    can_change = {"INVALID_EVENT_TYPE", "INVALID_SOURCE", "INVALID_STATUS", "DUPLICATE_EVENT_ID", "VALID"}
    assert all(a == b or {a, b} <= can_change for a, b in pairs)


def test_messages_are_routed_once(spark, sf001):
    out = topic.republish_clean_topic(spark, sf001)
    sent = topic.messages(spark, sf001)
    assert out.select("kafka_partition", "kafka_offset").distinct().count() == out.count() == sent.count()
    clean = out.where("target = 'clean'")
    assert P.with_contract_violations(clean).where("size(violations) > 0").count() == 0
    assert clean.where("reason_code is not null").count() == 0 < clean.count()
    again = clean.select("key", "value", F.lit("t").alias("topic"), F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"))
    assert topic.gate_messages(again).where("reason_code is not null").count() == 0
    dead = out.where("target = 'dead_letter'").join(sent, [F.col("kafka_partition") == sent.partition, F.col("kafka_offset") == sent["offset"]])
    assert dead.where(~out.value.eqNullSafe(sent.value) | ~out.key.eqNullSafe(sent.key) | F.col("reason_code").isNull()).count() == 0


def test_inputs_curated_together(spark, sf001, scratch):
    totals = topic.curate_all_inputs(spark, sf001, root=scratch).collect()
    n = Counter()
    for r in totals:
        n[r.origin] += r.n
    inputs = {"history": landed.landed(spark, sf001), "topic": topic.messages(spark, sf001), "file": inbound.inbound(spark, sf001)}
    assert n == {o: df.count() for o, df in inputs.items()}
    accepted = TableSet(spark, scratch).read("accepted")
    assert accepted.select("event_id").distinct().count() == accepted.count()
    # History comes first only where times are equal: here each input alone has the same rows but for repeats across inputs.
    alone = {"history": landed.landed_annotated(spark, sf001), "topic": topic.gate_messages_string_mode(spark, sf001), "file": inbound.gate_reason_per_row(spark, sf001)}
    for origin, df in alone.items():
        other = {r.reason_code: r["count"] for r in df.groupBy("reason_code").count().collect() if r.reason_code not in (None, S.DUPLICATE_EVENT_ID)}
        assert {r.outcome: r.n for r in totals if r.origin == origin and r.outcome not in ("VALID", S.DUPLICATE_EVENT_ID)} == other
    before = rows(accepted)
    topic.curate_all_inputs(spark, sf001, root=scratch)
    assert rows(TableSet(spark, scratch).read("accepted")) == before
