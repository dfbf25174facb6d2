"""Jobs that keep or replace whole tables of the landed history."""

import glob
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from txnguard.functions.rules import changed_lists
from txnguard.operators import compaction
from txnguard.operators.ranking import least_before
from txnguard.plans import landed
from txnguard.sources.versions import ConflictError, TableSet


def rows(df):
    return Counter(map(str, df.select(*sorted(df.columns)).collect()))


def test_broken_writes_leave_the_old_tables(spark, scratch):
    tables = TableSet(spark, f"{scratch}/set")
    assert not tables.exists() and tables.read("a", spark.range(1).schema).count() == 0
    with pytest.raises(FileNotFoundError):
        tables.read("a")
    for n in (3, 4):
        with tables.append() as new:
            spark.range(n).write.parquet(f"{new}/a")
    assert tables.read("a").count() == 7
    with pytest.raises(ZeroDivisionError), tables.replace() as new:
        spark.range(1).write.parquet(f"{new}/a")
        1 / 0
    assert tables.read("a").count() == 7
    with pytest.raises(ConflictError), tables.append() as new:
        spark.range(1).write.parquet(f"{new}/a")
        with tables.replace() as other:
            spark.range(2).write.parquet(f"{other}/a")
    assert tables.read("a").count() == 2


@pytest.mark.parametrize("partitions", [1, 5])
def test_least_before_with_a_hot_key(spark, partitions):
    data = [("hot" if i % 3 else f"k{i % 50}" if i % 2 else None, i, (i * 7919) % 1000) for i in range(600)]
    want, least = Counter(), {}
    for key, i, v in data:
        want[key, i, least.get(key)] += 1
        least[key] = min(v, least.get(key, v))
    df = spark.createDataFrame(data, "k string, i int, v int")
    got = least_before(df, "k", [F.asc("i")], "v", partitions=partitions).select("k", "i", "least")
    assert Counter(map(tuple, got.collect())) == want


def test_every_run_equals_a_gate_of_its_days(spark, sf001, scratch):
    path = f"{scratch}/snapshots"
    report = {r.run_date: r for r in landed.gate_landed_curated_history(spark, sf001, snapshots=path).collect()}
    history = landed.landed(spark, sf001)
    assert sum(r.landed for r in report.values()) == history.count()
    days = sorted(report)
    for day in (days[0], days[len(days) // 2], days[-1]):
        gated = landed.gate_landed(history.where(F.to_date("kafka_timestamp") <= F.lit(day)))
        valid = gated.where("reason_code is null").withColumn("amount", F.col("amount").cast("decimal(10,2)")).drop("reason_code", "reason_detail")
        assert rows(spark.read.parquet(f"{path}/run_date={day}")) == rows(valid) and report[day].curated == valid.count()
        on_day = gated.where(F.to_date("kafka_timestamp") == F.lit(day))
        assert report[day].rejected == on_day.where("reason_code is not null").count()
        assert report[day].reject_share == report[day].rejected / report[day].landed


def test_a_rerun_replaces_one_snapshot(spark, sf001, scratch):
    path = f"{scratch}/snapshots"
    landed.gate_landed_curated_history(spark, sf001, snapshots=path)
    before = {d: sorted(glob.glob(f"{d}/*.parquet")) for d in glob.glob(f"{path}/run_date=*")}
    landed.gate_landed_curated_history(spark, sf001, snapshots=path, run_dates=[date(2026, 2, 20)])
    after = {d: sorted(glob.glob(f"{d}/*.parquet")) for d in glob.glob(f"{path}/run_date=*")}
    assert [d for d in before if before[d] != after[d]] == [f"{path}/run_date=2026-02-20"] and before.keys() == after.keys()


@pytest.mark.parametrize("rows_per_file", [100, 1_000_000])
def test_compaction_keeps_every_row(spark, sf001, scratch, rows_per_file):
    for _ in range(2):  # the second time it rewrites its own table
        report = landed.compact_landed_by_day(spark, sf001, rows_per_file, root=scratch).collect()
        table = TableSet(spark, scratch).read("landed")
        assert rows(table.drop("landed_day")) == rows(landed.landed(spark, sf001))
        assert all(-(-r.n // rows_per_file) <= r.files <= 2 * -(-r.n // rows_per_file) for r in report)
        assert max(r["count"] for r in table.groupBy("_metadata.file_path").count().collect()) <= rows_per_file
        assert sum(r.n for r in report) == table.count()


def test_lost_rows_are_noticed(spark):
    # Made-up tables: a row twice in one and another row twice in the other.
    old, new = (spark.createDataFrame([(i, None) for i in ids], "a int, b string") for ids in ([1, 1, 2], [1, 2, 2]))
    compaction.check_same_rows(old, old.orderBy("a"))
    with pytest.raises(ValueError, match="does not hold"):
        compaction.check_same_rows(old, new)


def test_gated_pair_is_replaced_in_one_step(spark, sf001):
    out = {(r.reading, r.outcome): r.n for r in landed.replace_gated_history(spark, sf001).collect()}
    published, broken, replaced = ({o: n for (r, o), n in out.items() if r == name} for name in ("published", "broken", "replaced"))
    assert published == broken == {r.outcome: r.n for r in landed.landed_outcome_counts(spark, sf001).collect()}
    assert sum(published.values()) == sum(replaced.values()) and replaced["VALID"] > published["VALID"]
    assert replaced.get("INVALID_STATUS", 0) < published["INVALID_STATUS"]


def test_changed_lists():
    lists = changed_lists({"status": [" cancelled "], "source": ["ATM", "Kiosk"]}, {"event_type": ["Fee Charge "]})
    assert lists["status"][-1] == "CANCELLED" and lists["source"].count("atm") == 1 and lists["source"][-1] == "kiosk"
    assert "fee charge" not in lists["event_type"] and len(lists["event_type"]) == 5
