"""Streaming jobs over a replayed message table: stream equals batch, restarts lose and repeat nothing."""

import os
from collections import Counter

from pyspark.sql import functions as F
from txnguard.plans import streams, topic
from txnguard.sources.topic import message_stream
from txnguard.streaming import jobs as J


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_restart_from_checkpoint_loses_and_repeats_nothing(spark, sf001, scratch):
    src_dir = f"{scratch}/topic"
    os.makedirs(src_dir)
    msgs = topic.messages(spark, sf001)
    first, second = msgs.filter(F.col("partition") < 4), msgs.filter(F.col("partition") >= 4)
    first.write.parquet(f"{src_dir}/part1")
    out, ckpt = f"{scratch}/landed", f"{scratch}/ckpt"
    J.run_to_end(J.land_stream(message_stream(spark, f"{src_dir}/*", table=None), out, ckpt))
    assert spark.read.parquet(out).count() == first.count()
    J.run_to_end(J.land_stream(message_stream(spark, f"{src_dir}/*", table=None), out, ckpt))
    assert spark.read.parquet(out).count() == first.count()
    second.write.parquet(f"{src_dir}/part2")
    J.run_to_end(J.land_stream(message_stream(spark, f"{src_dir}/*", table=None), out, ckpt))
    landed = spark.read.parquet(out)
    assert landed.count() == msgs.count()
    assert landed.select("kafka_partition", "kafka_offset").distinct().count() == msgs.count()


def test_validation_routes_each_message_once(spark, sf001, scratch):
    out = streams.stream_validate_stateless(spark, sf001, job=scratch)
    total = topic.messages(spark, sf001).count()
    assert out.count() == total
    assert out.select("kafka_partition", "kafka_offset").distinct().count() == total
    batch = topic.gate_messages_string_mode(spark, sf001)
    per_row = batch.withColumn(
        "reason_code", F.when(F.col("reason_code") != "DUPLICATE_EVENT_ID", F.col("reason_code"))
    ).drop("reason_detail")
    assert rows(out.select(*per_row.columns)) == rows(per_row)


def test_hourly_counts_match_batch(spark, sf001, scratch):
    got = streams.stream_hourly_outcome_counts(spark, sf001, job=scratch)
    checked = J.validated_messages(topic.messages(spark, sf001), keep_time=True)
    expected = checked.groupBy(
        F.date_trunc("hour", "timestamp").alias("window_start"), F.coalesce("reason_code", F.lit("VALID")).alias("outcome")
    ).count()
    assert rows(got.select("window_start", "outcome", F.col("n").alias("count"))) == rows(expected)


def test_running_totals_match_batch(spark, sf001, scratch):
    got = streams.stream_account_running_totals(spark, sf001, job=scratch)
    m = topic.messages(spark, sf001)
    amount = F.from_json(F.col("value").cast("string"), "amount decimal(10,2)").getField("amount")
    rowsdf = m.select(F.col("key").cast("string").alias("account_id"), amount.alias("amount"), "timestamp").filter(
        F.col("account_id").isNotNull()
    )
    expected = rowsdf.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("amount").cast("decimal(20,2)").alias("amount_total"),
        F.max("timestamp").alias("last_seen"))
    assert rows(got.select(*expected.columns)) == rows(expected)


def test_gate_per_microbatch_counts_every_message(spark, sf001, scratch):
    got = streams.stream_gate_per_microbatch(spark, sf001, job=scratch)
    assert got.agg(F.sum("n")).first()[0] == topic.messages(spark, sf001).count()


def test_stateful_streams_survive_restart(spark, sf001, scratch):
    src_dir = f"{scratch}/topic"
    msgs = topic.messages(spark, sf001)
    msgs.filter(F.col("partition") % 2 == 0).write.parquet(f"{src_dir}/part1")
    jobs = {
        "hourly": (J.hourly_outcome_stream, ["window_start", "outcome"]),
        "totals": (J.account_totals_stream, ["account_id"]),
    }

    def run_all():
        for name, (job, _) in jobs.items():
            J.run_to_end(job(message_stream(spark, f"{src_dir}/*", table=None), f"{scratch}/{name}", f"{scratch}/{name}-ckpt"))
        J.run_to_end(J.dedupe_first_arrival_stream(message_stream(spark, f"{src_dir}/*", table=None), f"{scratch}/dedupe", f"{scratch}/dedupe-ckpt"))

    run_all()
    msgs.filter(F.col("partition") % 2 == 1).write.parquet(f"{src_dir}/part2")
    run_all()
    hourly = J.latest_state(spark, f"{scratch}/hourly", ["window_start", "outcome"])
    assert hourly.agg(F.sum("n")).first()[0] == msgs.count()
    whole = streams.stream_hourly_outcome_counts(spark, sf001, job=f"{scratch}/whole-hourly")
    assert rows(hourly.select(*whole.columns)) == rows(whole)
    totals = J.latest_state(spark, f"{scratch}/totals", ["account_id"])
    whole_totals = streams.stream_account_running_totals(spark, sf001, job=f"{scratch}/whole-totals")
    assert rows(totals.select(*whole_totals.columns)) == rows(whole_totals)
    deduped = spark.read.parquet(f"{scratch}/dedupe")
    assert deduped.count() == deduped.select("event_id").distinct().count()
    whole_ids = streams.stream_dedupe_first_arrival(spark, sf001, job=f"{scratch}/whole-dedupe").select("event_id")
    assert rows(deduped.select("event_id")) == rows(whole_ids)


def test_validation_restart_loses_and_repeats_nothing(spark, sf001, scratch):
    src_dir = f"{scratch}/topic"
    msgs = topic.messages(spark, sf001)
    msgs.filter(F.col("partition") < 3).write.parquet(f"{src_dir}/part1")

    def run():
        J.run_to_end(J.validate_stream(message_stream(spark, f"{src_dir}/*", table=None), f"{scratch}/ok",
                                       f"{scratch}/bad", f"{scratch}/ckpt"))

    run()
    run()
    msgs.filter(F.col("partition") >= 3).write.parquet(f"{src_dir}/part2")
    run()
    both = spark.read.parquet(f"{scratch}/ok").select("kafka_partition", "kafka_offset").unionByName(
        spark.read.parquet(f"{scratch}/bad").select("kafka_partition", "kafka_offset"))
    assert both.count() == msgs.count()
    assert both.distinct().count() == msgs.count()


def test_stream_reads_a_table_stored_as_folder(spark, sf001, scratch):
    stored = spark.read.parquet(f"{sf001}/txn_messages.parquet")
    stored.repartition(3).write.parquet(f"{scratch}/txn_messages.parquet")
    from txnguard.plans import streams

    assert streams.read_message_stream(spark, scratch).count() == stored.count() == streams.read_message_stream(spark, sf001).count()
