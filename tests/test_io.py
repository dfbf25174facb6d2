"""Declared-schema reading of inbound files and the idempotent curated merge."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from txnguard.operators.curated import merge_into_curated
from txnguard.operators.gate import GateInputError
from txnguard.plans import inbound
from txnguard.sources.batch import read_inbound


def test_read_keeps_rows_and_declares_text(spark, sf001):
    got = inbound.read_batch_with_schema(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/txn_batch.parquet")
    assert got.columns == raw.columns
    assert all(t == "string" for c, t in got.dtypes if c in ("event_id", "amount", "event_ts"))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, raw.collect()))


def test_read_refuses_missing_and_reserved_columns(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/txn_batch.parquet")
    raw.drop("status", "amount").write.parquet(f"{scratch}/missing")
    with pytest.raises(GateInputError, match="amount, status"):
        read_inbound(spark, f"{scratch}/missing")
    raw.withColumn("_duplicate_rank", F.lit(1)).write.parquet(f"{scratch}/reserved")
    with pytest.raises(GateInputError, match="_duplicate_rank"):
        read_inbound(spark, f"{scratch}/reserved")


def test_all_null_and_typed_columns_read_as_text(spark, scratch):
    # Made-up rows: an amount column stored as numbers and an all-NULL status column.
    df = spark.createDataFrame(
        [("e1", "deposit", "2026-01-01", "atm", "a1", 12.5, None)],
        "event_id string, event_type string, event_ts string, source string, account_id string, amount double, status int",
    )
    df.write.parquet(f"{scratch}/typed")
    got = read_inbound(spark, f"{scratch}/typed")
    assert dict(got.dtypes)["amount"] == "string" and dict(got.dtypes)["status"] == "string"
    assert got.first().amount == "12.5"


def test_csv_inputs_are_read_as_text(spark, scratch):
    # Made-up CSV lines with leading zeros that inference would turn into numbers.
    path = f"{scratch}/in.csv"
    with open(path, "w") as fh:
        fh.write("event_id,event_type,event_ts,source,account_id,amount,status\n")
        fh.write("e1,deposit,2026-01-01,atm,007,007,POSTED\n")
    got = read_inbound(spark, path, file_format="csv", header=True, inferSchema=True)
    assert got.first().amount == "007" and got.first().account_id == "007"


def test_merge_is_idempotent_and_keeps_curated_rows(spark, sf001, scratch):
    out = inbound.merge_batch_into_curated(spark, sf001, curated_path=f"{scratch}/curated")
    before = Counter(map(tuple, out.collect()))
    assert out.select("event_id").distinct().count() == out.count()
    batch = inbound.curated_rows(inbound.valid(spark, sf001), "batch")
    merge_into_curated(spark, f"{scratch}/curated", batch)
    after = Counter(map(tuple, spark.read.parquet(f"{scratch}/curated").collect()))
    assert after == before
    history = Counter(r.origin for r in out.collect())["history"]
    assert history > 0


def test_key_order_clusters_and_sorts_each_key(spark):
    from txnguard.sources.topic import in_key_order

    # Made-up keyed messages with a sequence number per key.
    rows = [(f"k{i % 5}".encode(), f"v{i}".encode(), 100 - i) for i in range(100)]
    df = spark.createDataFrame(rows, "key binary, value binary, seq int").repartition(7)
    ordered = in_key_order(df, ["seq"])
    per_task = ordered.rdd.glom().collect()
    seen = set()
    for task in per_task:
        keys = [bytes(r.key) for r in task]
        for k in set(keys):
            assert k not in seen
            seqs = [r.seq for r in task if bytes(r.key) == k]
            assert seqs == sorted(seqs)
        seen |= set(keys)


def test_live_topic_needs_the_connector(spark):
    from pyspark.errors import AnalysisException

    from txnguard.sources.topic import kafka_source

    # No broker or connector is installed here; subscribing must fail loudly, naming the source.
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        kafka_source(spark, "localhost:9092", "txn.events")


def test_json_lines_inputs_are_read_as_text(spark, scratch):
    # Made-up JSON lines: a numeric amount and an id with leading zeros.
    path = f"{scratch}/in.json"
    with open(path, "w") as fh:
        fh.write('{"event_id": "e1", "event_type": "deposit", "event_ts": "2026-01-01", "source": "atm", '
                 '"account_id": "007", "amount": 12.5, "status": "POSTED", "load_id": 3}\n')
    got = read_inbound(spark, path, file_format="json")
    row = got.first()
    assert dict(got.dtypes)["amount"] == "string" and row.amount == "12.5" and row.account_id == "007"
    assert dict(got.dtypes)["load_id"] == "bigint"
