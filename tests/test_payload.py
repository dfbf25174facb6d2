"""Payload decoding, shapes, the strict contract and encoding. All payloads are made up for the tests."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnguard import schema as S
from txnguard.functions import payload as P

GOOD = {
    "schema_version": "1.0",
    "event_id": "d6f10d04-4e26-4ad4-a340-874c385ec402",
    "event_type": "transfer",
    "event_ts": "2026-03-01T01:58:36.033631Z",
    "source": "atm",
    "account_id": "ACCT-10094860",
    "amount": "27.97",
    "status": "POSTED",
}


def payload(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


def frame(spark, values):
    rows = [(None if v is None else v.encode("utf-8") if isinstance(v, str) else v, 0, i) for i, v in enumerate(values)]
    schema = T.StructType(
        [T.StructField("value", T.BinaryType()), T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
    )
    return spark.createDataFrame(rows, schema).withColumn("key", F.lit(None).cast("binary")).withColumn(
        "timestamp", F.current_timestamp()
    )


def violations(spark, values):
    df = P.with_contract_violations(frame(spark, values))
    return [list(r.violations) for r in df.orderBy("offset").collect()]


CONTRACT_CASES = [
    (payload(), []),
    (payload(event_type=" transfer "), ["event_type"]),
    (payload(status="posted"), ["status"]),
    (payload(event_id="D6F10D044E264AD4A340874C385EC402"), []),
    (payload(event_id="{d6f10d04-4e26-4ad4-a340-874c385ec402}"), []),
    (payload(event_id="urn:uuid:d6f10d04-4e26-4ad4-a340-874c385ec402"), []),
    (payload(event_id=" d6f10d04-4e26-4ad4-a340-874c385ec402"), ["event_id"]),
    (payload(amount="-5.00"), []),
    (payload(amount="1e3"), []),
    (payload(amount="1.230"), []),
    (payload(amount="1,000"), ["amount"]),
    (payload(amount="$1"), ["amount"]),
    (payload(amount="1.234"), ["amount"]),
    (payload(amount=12.5), []),
    (payload(amount="1234567890.12"), []),
    (payload(amount="12345678901.12"), ["amount"]),
    (payload(amount="12345678901"), ["amount"]),
    (payload(amount="0.00"), []),
    (payload(account_id=" "), []),
    (payload(account_id=5), ["account_id"]),
    (payload(account_id=""), ["account_id"]),
    (payload(event_ts=1772323200), []),
    (payload(event_ts="not-a-timestamp"), ["event_ts"]),
    (payload(event_ts="2026-13-01T00:00:00Z"), ["event_ts"]),
    (payload(currency="EUR"), ["extra:currency"]),
    (payload(Amount="1.00"), ["extra:Amount"]),
    (payload(schema_version=2), ["schema_version"]),
    (payload(schema_version=...), []),
    (payload(status=..., source="kiosk", extra=1), ["extra:extra", "source", "status"]),
    ("[1]", ["not_object"]),
    ("", ["not_object"]),
    ('{"event_id": ', ["not_object"]),
]


@pytest.mark.parametrize("value,expected", CONTRACT_CASES)
def test_contract(spark, value, expected):
    assert violations(spark, [value]) == [expected]


def test_null_value_is_not_an_object(spark):
    assert violations(spark, [None]) == [["not_object"]]


def test_encode_round_trips_through_typed_decoding(spark, sf001):
    from txnguard.plans import landed

    enc = landed.encode_events_json(spark, sf001)
    back = enc.select("kafka_partition", "kafka_offset", P.decode_typed(F.col("payload").cast("binary")).alias("p"))
    original = landed.landed(spark, sf001)
    joined = back.join(original, on=["kafka_partition", "kafka_offset"])
    diffs = joined.filter(
        " OR ".join(f"NOT (p.{f} <=> {f})" for f in S.PAYLOAD_FIELDS)
    )
    assert diffs.count() == 0


def test_encoding_format(spark):
    df = spark.createDataFrame(
        [("1.0", "x", None, "2026-03-01 00:00:00.5", "atm", "é", Decimal("-5.00"), "POSTED")],
        "v string, id string, t string, ts string, s string, a string, amt decimal(10,2), st string",
    ).withColumn("ts", F.col("ts").cast("timestamp"))
    out = df.select(
        P.encode_event(F.col("v"), F.col("id"), F.col("t"), P.iso_micros(F.col("ts")), F.col("s"), F.col("a"),
                       P.amount_text(F.col("amt")), F.col("st")).alias("j")
    ).first().j
    assert out == ('{"schema_version":"1.0","event_id":"x","event_ts":"2026-03-01T00:00:00.500000Z",'
                   '"source":"atm","account_id":"é","amount":"-5.00","status":"POSTED"}')


def test_number_text_is_kept_as_sent(spark):
    values = [b'{"amount":33.750,"event_id":7}', b'{"amount" : 1e3 }', b'{"amount":-0.10,"status":"x \\"amount\\": 5, y"}']
    rows = frame(spark, values).orderBy("offset").select(P.decode_strings(F.col("value")).alias("p")).select("p.*").collect()
    assert [r.amount for r in rows] == ["33.750", "1e3", "-0.10"]
    assert rows[0].event_id == "7" and rows[2].status == 'x "amount": 5, y'
