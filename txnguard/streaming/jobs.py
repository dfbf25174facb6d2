"""Streaming jobs. Each takes a streaming message frame and output folders.

Every query has its own checkpoint, so a stopped job resumes where it left
off without losing or repeating a message. Folders written per micro-batch
are overwritten by batch id, which makes a replayed batch idempotent.
``available_now`` runs a bounded job that stops once the input is consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnguard import schema as S
from txnguard.functions import payload as P
from txnguard.functions import rules as R
from txnguard.functions.normalize import cleaned_columns
from txnguard.operators import gate as G
from txnguard.operators.messages import decode_messages, land_messages
from txnguard.sources.sinks import write_split
from txnguard.sources.versions import staged
from txnguard.streaming.memory import flag_later_arrivals, remember_keys, remembered_before

BATCH_COLUMN = "batch_id"


def _start(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _file_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now, processing_time)


def land_stream(
    messages: DataFrame, landed_path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Decode every message under the typed schema and append one row each to Parquet."""
    return _file_sink(land_messages(messages), landed_path, checkpoint, available_now, processing_time)


def validated_messages(messages: DataFrame, keep_time: bool = False) -> DataFrame:
    """Decoded (as text), cleaned messages with the code of the first failing per-row rule.

    Rules 1 to 7 only: the duplicate rule needs all rows and does not apply to
    a stream.
    """
    decoded = decode_messages(messages, typed=False)
    if keep_time:
        decoded = messages.select(
            "timestamp",
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            P.decode_strings(F.col("value")).alias("_p"),
        ).select("timestamp", "kafka_partition", "kafka_offset", "_p.*")
    cleaned = decoded.withColumns(cleaned_columns(decoded.columns))
    return cleaned.withColumn("reason_code", R.first_reason(R.row_rules()).getField("code"))


def validate_stream(
    messages: DataFrame,
    accepted_path: str,
    rejected_path: str,
    checkpoint_root: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Route each message to the accepted or the rejected folder by rules 1 to 7.

    One query reads the topic once; each micro-batch is split in two and
    written to ``batch_id=<n>`` folders under both paths, overwriting them, so
    a replayed batch leaves exactly one copy. Each message satisfies exactly
    one of the two filters, so it lands in exactly one folder.
    """
    checked = validated_messages(messages)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            accepted = batch.filter(F.col("reason_code").isNull())
            rejected = batch.filter(F.col("reason_code").isNotNull())
            accepted.write.mode("overwrite").parquet(f"{accepted_path}/{BATCH_COLUMN}={batch_id}")
            rejected.write.mode("overwrite").parquet(f"{rejected_path}/{BATCH_COLUMN}={batch_id}")
        finally:
            batch.unpersist()

    writer = checked.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint_root}/validate")
    return [_start(writer, available_now, processing_time)]


def _per_batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def _updates_stream(updates: DataFrame, path: str, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(_per_batch_writer(path))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now, processing_time)


def latest_state(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current value of every key from per-batch update folders (the latest batch wins)."""
    updates = spark.read.option("basePath", path).parquet(path)
    values = [c for c in updates.columns if c not in keys and c != BATCH_COLUMN]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def hourly_outcome_stream(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    watermark: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Count per-row rule outcomes in tumbling broker-time hours; changed windows are emitted each batch.

    Without a watermark nothing is dropped as late and window state is kept
    (a few rows per hour); a watermark bounds it for long-running jobs.
    """
    checked = validated_messages(messages, keep_time=True)
    if watermark:
        checked = checked.withWatermark("timestamp", watermark)
    counts = checked.groupBy(F.window("timestamp", "1 hour"), G.outcome(F.col("reason_code")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n")
    )
    updates = counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "outcome", "n"
    )
    return _updates_stream(updates, path, checkpoint, available_now, processing_time)


def late_event_stream(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    late_after_seconds: float = 3600.0,
    watermark: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Per broker hour: events with a readable event time, late ones and the largest lag."""
    typed = messages.select("timestamp", P.decode_typed(F.col("value")).getField("event_ts").alias("event_ts"))
    rows = typed.filter(F.col("event_ts").isNotNull()).select(
        "timestamp", ((F.unix_micros("timestamp") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)).alias("lag")
    )
    if watermark:
        rows = rows.withWatermark("timestamp", watermark)
    agg = rows.groupBy(F.window("timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("lag") > late_after_seconds, True)).alias("late"),
        F.max("lag").alias("max_lag_seconds"),
    )
    updates = agg.select(F.col("window.start").alias("window_start"), "events", "late", "max_lag_seconds")
    return _updates_stream(updates, path, checkpoint, available_now, processing_time)


def dedupe_first_arrival_stream(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    watermark: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Pass each trimmed event id once; later arrivals of a seen id are dropped.

    Seen ids live in the state store under the checkpoint. With a watermark on
    broker time, ids are forgotten once they fall behind it, bounding state.
    """
    rows = messages.select(
        "timestamp",
        F.trim(P.decode_strings(F.col("value")).getField("event_id")).alias("event_id"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
    ).filter(F.col("event_id").isNotNull() & (F.col("event_id") != ""))
    if watermark:
        deduped = rows.withWatermark("timestamp", watermark).dropDuplicatesWithinWatermark(["event_id"])
    else:
        deduped = rows.dropDuplicates(["event_id"])
    out = deduped.select("event_id", "kafka_partition", "kafka_offset")
    return _file_sink(out, path, checkpoint, available_now, processing_time)


def account_totals_stream(
    messages: DataFrame, path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Per key: messages, exact sum of typed amounts and last broker time, kept up to date."""
    rows = messages.select(
        F.col("key").cast("string").alias("account_id"),
        P.decode_typed(F.col("value")).getField("amount").alias("amount"),
        "timestamp",
    ).filter(F.col("account_id").isNotNull())
    agg = rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("amount").cast("decimal(20,2)").alias("amount_total"),
        F.max("timestamp").alias("last_seen"),
    )
    return _updates_stream(agg, path, checkpoint, available_now, processing_time)


def gate_per_batch_stream(
    messages: DataFrame, out_root: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Run the full gate, duplicate rule included, on each micro-batch as it lands.

    Duplicates are found within a micro-batch only. Each batch overwrites its
    own valid and rejected folders, so a replayed batch leaves one copy.
    """
    decoded = decode_messages(messages, typed=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        annotated = G.annotate(batch, tie_break=["kafka_partition", "kafka_offset"], unique_order=True)
        write_split(
            annotated,
            f"{out_root}/valid/{BATCH_COLUMN}={batch_id}",
            f"{out_root}/rejected/{BATCH_COLUMN}={batch_id}",
            mode="overwrite",
        )

    writer = decoded.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, processing_time)


def gate_with_memory_stream(
    messages: DataFrame,
    accepted_path: str,
    rejected_path: str,
    checkpoint: str,
    delay: str = "30 days",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Judge every message by all eight rules as it arrives; an event id counts as seen in later micro-batches too.

    Of all messages with an event id the first to arrive is no duplicate, all others are. A
    message's time is its event time, or its broker time if that is earlier or the event time
    can't be read. An id may pass again once all its times lie more than ``delay`` behind the
    greatest time seen; late messages are judged like others.

    Both folders get a ``batch_id=<n>`` folder for each micro-batch, which a replay overwrites.
    Every micro-batch reads the remembered ids once, so few large ones cost less than many small ones.
    """
    decoded = messages.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        "timestamp",
        P.decode_strings(F.col("value")).alias("_p"),
    ).select("kafka_partition", "kafka_offset", "timestamp", *(F.col(f"_p.{f}").alias(f) for f in S.PAYLOAD_FIELDS))
    checked = G.annotate(decoded, duplicates=False)
    event_id = F.when(R.id_ok(F.col("event_id")), F.col("event_id"))
    time = F.least(R.ts_value(F.col("event_ts")), F.col("timestamp"))
    remembering = remember_keys(checked, event_id, time, delay).drop("timestamp")
    code, repeated, detail = R.duplicate_rule(F.col("_later"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Staged once for all that read it: reading the batch twice would run its state twice.
        with staged(batch, "arrived-batch") as arrived:
            remembered = remembered_before(batch.sparkSession, checkpoint, batch_id)
            judged = flag_later_arrivals(arrived, remembered, flag="_later").withColumns(
                {
                    "reason_code": F.coalesce("reason_code", F.when(repeated, F.lit(code))),
                    "reason_detail": F.coalesce("reason_detail", F.when(repeated, detail)),
                }
            ).drop("_later")
            with staged(judged, "gated-batch") as rows:
                for path, kept in ((accepted_path, "reason_code is null"), (rejected_path, "reason_code is not null")):
                    rows.where(kept).write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    writer = remembering.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, processing_time)


def run_to_end(queries) -> None:
    """Block until bounded queries finish; re-raise the first failure."""
    for q in queries if isinstance(queries, (list, tuple)) else [queries]:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
