"""Round trips and brute-force checks for jobs without a plain-SQL statement."""

from collections import Counter

from pyspark.sql import functions as F

from txnguard import schema as S
from txnguard.functions import payload as P
from txnguard.plans import inbound, landed, streams, topic


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_message_stream_delivers_every_message_as_stored(spark, sf001, scratch):
    got = streams.read_message_stream(spark, sf001, job=scratch)
    assert rows(got) == rows(topic.messages(spark, sf001))


def test_disagreement_matches_its_two_inputs(spark, sf001):
    contract = {(r.kafka_partition, r.kafka_offset): list(r.violations) for r in topic.check_payload_contract(spark, sf001).collect()}
    gate = {(r.kafka_partition, r.kafka_offset): r.reason_code for r in topic.gate_messages_string_mode(spark, sf001).collect()}
    expected = set()
    for pos, v in contract.items():
        contract_ok = not v
        gate_ok = gate[pos] in (None, "DUPLICATE_EVENT_ID")
        if contract_ok != gate_ok:
            expected.add((pos, contract_ok, gate_ok, gate[pos], tuple(v)))
    got = {((r.kafka_partition, r.kafka_offset), r.contract_ok, r.gate_ok, r.reason_code, tuple(r.violations))
           for r in topic.contract_gate_disagreement(spark, sf001).collect()}
    assert got == expected


def test_published_valid_events_decode_back(spark, sf001):
    msgs = inbound.publish_valid_events(spark, sf001)
    valid = inbound.gate_valid_events(spark, sf001)
    assert msgs.count() == valid.count()
    decoded = msgs.select(F.col("key").cast("string").alias("k"), P.decode_strings(F.col("value")).alias("p"))
    bad = decoded.filter((F.col("k") != F.col("p.account_id")) | ~F.col("p.amount").rlike(r"^[0-9]+\.[0-9]{2}$")
                         | ~F.col("p.event_ts").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z$")
                         | F.col("p.schema_version").isNull())
    assert bad.count() == 0
    ids = Counter(r[0] for r in decoded.select("p.event_id").collect())
    assert ids == Counter(r[0] for r in valid.select("event_id").collect())
    first = msgs.select(F.col("value").cast("string")).first()[0]
    assert first.startswith('{"schema_version":')


def test_republished_landed_rows_keep_key_and_payload(spark, sf001):
    msgs = landed.publish_landed_as_messages(spark, sf001)
    src = landed.landed(spark, sf001)
    assert msgs.count() == src.count()
    assert msgs.filter(F.col("key").isNull()).count() == src.filter(F.col("account_id").isNull()).count()
    back = msgs.select(P.decode_typed(F.col("value")).alias("p")).select(*[F.col(f"p.{f}").alias(f) for f in S.PAYLOAD_FIELDS])
    assert rows(back) == rows(src.select(*S.PAYLOAD_FIELDS))


def test_hourly_outcome_counts_cover_every_message(spark, sf001):
    got = topic.hourly_outcome_counts(spark, sf001)
    assert got.agg(F.sum("n")).first()[0] == topic.messages(spark, sf001).count()
    per_outcome = {r.outcome: r.n for r in got.groupBy("outcome").agg(F.sum("n").alias("n")).collect()}
    gate = Counter(r.reason_code or "VALID" for r in topic.gate_messages_string_mode(spark, sf001).collect())
    assert per_outcome == dict(gate)
