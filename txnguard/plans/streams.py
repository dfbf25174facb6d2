"""Structured Streaming jobs run as bounded replays of the stored message table.

Each job streams ``txn_messages`` from the folder with its own checkpoint,
stops when the input is consumed, and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.session import new_job_dir, use_utc
from txnguard.sources.topic import message_stream
from txnguard.streaming import jobs as J


def _source(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return message_stream(spark, folder)


def read_message_stream(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Every message once, all seven broker columns as stored."""
    job = job or new_job_dir(spark, "messages")
    src = _source(spark, folder)
    q = (
        src.writeStream.format("parquet")
        .option("path", f"{job}/messages")
        .option("checkpointLocation", f"{job}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    J.run_to_end(q)
    return spark.read.parquet(f"{job}/messages")


def stream_land_messages(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Land the message table as a bounded stream and read the landed rows back."""
    job = job or new_job_dir(spark, "land")
    J.run_to_end(J.land_stream(_source(spark, folder), f"{job}/landed", f"{job}/checkpoint"))
    return spark.read.parquet(f"{job}/landed")


def stream_validate_stateless(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Route streamed messages to accepted and rejected folders by rules 1-7 and read both back."""
    job = job or new_job_dir(spark, "validate")
    J.run_to_end(J.validate_stream(_source(spark, folder), f"{job}/accepted", f"{job}/rejected", f"{job}/checkpoint"))
    cols = ["kafka_partition", "kafka_offset", "schema_version", "event_id", "event_type", "event_ts", "source",
            "account_id", "amount", "status", "reason_code"]
    return spark.read.parquet(f"{job}/accepted").select(*cols).unionByName(spark.read.parquet(f"{job}/rejected").select(*cols))


def stream_hourly_outcome_counts(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Streamed per-row rule outcomes counted in hourly broker-time windows."""
    job = job or new_job_dir(spark, "hourly")
    J.run_to_end(J.hourly_outcome_stream(_source(spark, folder), f"{job}/counts", f"{job}/checkpoint"))
    return J.latest_state(spark, f"{job}/counts", ["window_start", "outcome"]).select(
        "window_start", "window_end", "outcome", "n"
    )


def stream_late_event_counts(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Streamed events with a readable time, and late ones, per broker hour."""
    job = job or new_job_dir(spark, "late")
    J.run_to_end(J.late_event_stream(_source(spark, folder), f"{job}/counts", f"{job}/checkpoint"))
    return J.latest_state(spark, f"{job}/counts", ["window_start"])


def stream_dedupe_first_arrival(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """The first streamed message of each trimmed event id."""
    job = job or new_job_dir(spark, "dedupe")
    J.run_to_end(J.dedupe_first_arrival_stream(_source(spark, folder), f"{job}/events", f"{job}/checkpoint"))
    return spark.read.parquet(f"{job}/events")


def stream_account_running_totals(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Streamed per-account message counts, amount totals and last broker time."""
    job = job or new_job_dir(spark, "totals")
    J.run_to_end(J.account_totals_stream(_source(spark, folder), f"{job}/totals", f"{job}/checkpoint"))
    return J.latest_state(spark, f"{job}/totals", ["account_id"])


def stream_gate_per_microbatch(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Outcome counts per micro-batch of the full gate, read back from the batch folders."""
    job = job or new_job_dir(spark, "gate")
    J.run_to_end(J.gate_per_batch_stream(_source(spark, folder), f"{job}/out", f"{job}/checkpoint"))
    valid = spark.read.option("basePath", f"{job}/out/valid").parquet(f"{job}/out/valid").select(
        J.BATCH_COLUMN, F.lit("VALID").alias("outcome")
    )
    rejected = spark.read.option("basePath", f"{job}/out/rejected").parquet(f"{job}/out/rejected").select(
        J.BATCH_COLUMN, F.col("reason_code").alias("outcome")
    )
    return valid.unionByName(rejected).groupBy(J.BATCH_COLUMN, "outcome").agg(F.count(F.lit(1)).alias("n"))


def stream_gate_with_state(spark: SparkSession, folder: str, job: str | None = None, delay: str = "30 days") -> DataFrame:
    """Stream the message table through the gate with remembered event ids, and read both sinks back."""
    job = job or new_job_dir(spark, "gate-with-state")
    J.run_to_end(J.gate_with_memory_stream(_source(spark, folder), f"{job}/accepted", f"{job}/rejected", f"{job}/checkpoint", delay))
    accepted, rejected = (spark.read.parquet(f"{job}/{sink}").drop(J.BATCH_COLUMN) for sink in ("accepted", "rejected"))
    return accepted.unionByName(rejected)
