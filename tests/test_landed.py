"""Landed-history operators against brute-force versions and their laws."""

from collections import Counter
from pyspark.sql import functions as F
from txnguard.plans import landed, topic
from txnguard.sources.versions import TableSet


def test_history_is_replaced_in_place(spark, sf001, scratch):
    once = Counter(map(tuple, landed.dedupe_landed_history(spark, sf001, root=scratch).collect()))
    again = landed.dedupe_landed_history(spark, "no such folder: the stored history is used", root=scratch)
    assert Counter(map(tuple, again.collect())) == once == Counter(map(tuple, TableSet(spark, scratch).read("landed").collect()))


def test_backfill_adjacent_ranges_union_to_covering_range(spark, sf001, scratch):
    m = topic.messages(spark, sf001)
    bounds = {r.partition: (r.lo, r.hi) for r in m.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()}
    mid = {p: (lo + hi) // 2 for p, (lo, hi) in bounds.items()}
    low = {p: (bounds[p][0], mid[p]) for p in bounds if p != 1}
    high = {p: (mid[p] + 1, bounds[p][1]) for p in bounds if p != 1}
    cover = {p: bounds[p] for p in bounds if p != 1}
    path = f"{scratch}/landed"
    a = topic.backfill_offset_range(spark, sf001, low, landed_path=path)
    b = topic.backfill_offset_range(spark, sf001, high, landed_path=path)
    whole = topic.backfill_offset_range(spark, sf001, cover, landed_path=f"{scratch}/cover")
    assert Counter(map(tuple, a.unionByName(b).collect())) == Counter(map(tuple, whole.collect()))
    assert whole.filter(F.col("kafka_partition") == 1).count() == 0
    assert spark.read.parquet(path).count() == whole.count()
    assert topic.backfill_offset_range(spark, sf001, {}, landed_path=f"{scratch}/none").count() == 0


def test_lag_quantiles_within_error(spark, sf001):
    got = {r.source: r for r in landed.approx_lag_quantiles_by_source(spark, sf001).collect()}
    src = landed.landed(spark, sf001).filter(F.col("event_ts").isNotNull()).toPandas()
    src["lag"] = (src.kafka_timestamp - src.event_ts).dt.total_seconds()
    src["source"] = src.source.where(src.source.isna(), src.source.str.strip(" ").str.lower())
    for source, grp in src.groupby(src.source.fillna("<null>")):
        key = None if source == "<null>" else source
        row = got[key]
        values = sorted(grp.lag)
        n = len(values)
        assert row.rows == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_gaps_against_brute_force(spark, sf001):
    rows = {r.partition: r for r in landed.landing_gap_by_partition(spark, sf001).collect()}
    for r in rows.values():
        if r.last_landed is not None and r.first_retained is not None:
            assert r.unlanded_gap == max(r.first_retained - r.last_landed - 1, 0)
