"""The streaming gate that remembers event ids: later micro-batches, restarts, late messages and forgetting."""

import json
import uuid
from collections import Counter
from datetime import datetime, timedelta

from tests.conftest import GOOD
from txnguard import schema as S
from txnguard.plans import streams, topic
from txnguard.sources.topic import message_stream
from txnguard.streaming import jobs as J

START = datetime(2026, 3, 1)
IDS = [str(uuid.UUID(int=i)) for i in range(100)]


class Topic:
    """A made-up topic in a folder, and the job that gates it."""

    def __init__(self, spark, folder, delay):
        self.spark, self.folder, self.delay, self.sent = spark, folder, delay, 0

    def send(self, *events):
        """Each event: its id, days after the start at the broker, and changed fields."""
        rows = []
        for event_id, day, changes in events:
            at = START + timedelta(days=day)
            body = GOOD | {"event_id": event_id, "event_ts": at.isoformat() + "Z", "schema_version": "1.0"} | changes
            rows.append((None, json.dumps(body).encode(), "t", 0, self.sent, at, 0))
            self.sent += 1
        self.spark.createDataFrame(rows, S.MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{self.folder}/topic/{self.sent:06d}")

    def gate(self):
        """Run the job to the end of the topic; outcomes by offset of all messages so far."""
        stream = message_stream(self.spark, f"{self.folder}/topic/*", table=None)
        accepted, rejected = f"{self.folder}/accepted", f"{self.folder}/rejected"
        J.run_to_end(J.gate_with_memory_stream(stream, accepted, rejected, f"{self.folder}/checkpoint", self.delay))
        rows = [r for path in (accepted, rejected) for r in self.spark.read.parquet(path).collect()]
        assert len(rows) == len({r.kafka_offset for r in rows}) == self.sent
        return [r.reason_code for r in sorted(rows, key=lambda r: r.kafka_offset)]


def test_ids_are_remembered_until_they_fall_behind(spark, scratch):
    t = Topic(spark, scratch, "10 days")
    repeat = S.DUPLICATE_EVENT_ID
    # The first with the second id breaks a rule, and still counts as the first.
    t.send((IDS[0], 0, {}), (IDS[1], 0, {"amount": "x"}), ("", 0, {}), (None, 0, {}))
    assert t.gate() == [None, S.INVALID_AMOUNT, S.MISSING_REQUIRED_FIELD, S.MISSING_REQUIRED_FIELD]
    # A stopped job starts again: repeats of both are noticed.
    t.send((f" {IDS[0]} ", 1, {}), (IDS[1], 1, {}), (IDS[2], 5, {}), ("", 5, {}))
    assert t.gate()[4:] == [repeat, repeat, None, S.MISSING_REQUIRED_FIELD]
    # Time moves on. Late messages are judged: one from 40 years ago, one seen before.
    t.send((IDS[3], 14, {}))
    assert t.gate()[8:] == [None]
    t.send((IDS[4], 14, {"event_ts": "1986-03-01T00:00:00Z"}), (IDS[2], 14, {"event_ts": "2026-03-01T00:00:00Z"}))
    assert t.gate()[9:] == [None, repeat]
    # Both first ids are 13 days behind by now, and forgotten.
    t.send((IDS[0], 14, {}), (IDS[3], 14, {}))
    assert t.gate()[11:] == [None, repeat]


def test_state_holds_remembered_ids_only(spark, scratch):
    t = Topic(spark, scratch, "10 days")
    t.send(*((i, 0, {}) for i in IDS))
    t.gate()
    t.send((IDS[0], 20, {}))
    t.gate()
    state = spark.read.format("statestore").load(f"{scratch}/checkpoint")
    held = {r.key["_group"] for r in state.collect()}
    assert held == {f"={IDS[0]}"}


def test_stream_agrees_with_the_batch_gate(spark, sf001, scratch):
    got = streams.stream_gate_with_state(spark, sf001, job=scratch).collect()
    batch = {(r.kafka_partition, r.kafka_offset): r for r in topic.gate_messages_string_mode(spark, sf001).collect()}
    assert len(got) == len(batch)
    repeat = S.DUPLICATE_EVENT_ID
    for r in got:
        b = batch[r.kafka_partition, r.kafka_offset]
        assert r[:10] == b[:10]
        if {r.reason_code, b.reason_code} - {None, repeat}:
            assert r[10:] == b[10:]
    accepted = Counter(r.event_id for r in got if r.reason_code is None)
    assert max(accepted.values()) == 1
    first_faulty = {r.event_id for r in got if r.reason_code not in (None, repeat)}
    assert {r.event_id for r in got if r.reason_code == repeat} <= accepted.keys() | first_faulty


def test_a_repeat_renews_the_memory_of_its_id(spark, scratch):
    t = Topic(spark, scratch, "10 days")
    t.send((IDS[0], 0, {}))
    t.send((IDS[0], 8, {}), (IDS[1], 8, {}))
    t.gate()
    t.send((IDS[2], 14, {}))
    t.gate()
    t.send((IDS[0], 14, {}))
    assert t.gate()[4:] == [S.DUPLICATE_EVENT_ID]


def test_single_ids_do_not_go_through_python(spark, scratch, capsys):
    t = Topic(spark, scratch, "10 days")
    t.send(*((i, 0, {}) for i in IDS))
    stream = message_stream(spark, f"{scratch}/topic/*", table=None)
    query = J.gate_with_memory_stream(stream, f"{scratch}/accepted", f"{scratch}/rejected", f"{scratch}/checkpoint")
    J.run_to_end(query)
    query.explain()
    plan = capsys.readouterr().out
    assert "Deduplicate" in plan
    assert "Pandas" not in plan and "Python" not in plan
