"""Jobs over topic messages (``txn_messages``): decoding, contract checks, the gate and traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard import schema as S
from txnguard.functions import payload as P
from txnguard.functions import rules as R
from txnguard.operators import anomalies as A
from txnguard.operators import gate as G
from txnguard.operators import landed as L
from txnguard.operators import messages as M
from txnguard.operators import reports as RP
from txnguard.operators.combined import control_totals, gate_together
from txnguard.plans.inbound import inbound
from txnguard.plans.landed import gate_landed, landed
from txnguard.session import new_job_dir, use_utc
from txnguard.sources.batch import FILE_POSITION, read_table, with_file_position
from txnguard.sources.sinks import publish_split
from txnguard.sources.topic import message_stream, write_to_topics
from txnguard.sources.versions import TableSet
from txnguard.streaming.jobs import land_stream, run_to_end

TABLE = "txn_messages"
TIES = ["kafka_partition", "kafka_offset"]


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored message table."""
    use_utc(spark)
    return read_table(spark, folder, TABLE)


def decoded_with(m: DataFrame, **extra) -> DataFrame:
    """Text-decoded messages plus ``extra`` columns computed from the same message row."""
    return m.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        P.decode_strings(F.col("value")).alias("_p"),
        *[c.alias(name) for name, c in extra.items()],
    ).select("kafka_partition", "kafka_offset", *[F.col(f"_p.{f}").alias(f) for f in S.PAYLOAD_FIELDS], *extra)


def gate_messages(m: DataFrame, **extra) -> DataFrame:
    """The full gate over text-decoded messages; duplicates ordered by event-time text, then position."""
    return G.annotate(decoded_with(m, **extra), tie_break=TIES, unique_order=True)


def decode_payload_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's eight fields under the typed schema, with its position; bad input gives NULLs."""
    return M.decode_messages(messages(spark, folder), typed=True)


def decode_payload_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's eight fields as text, with its position."""
    return M.decode_messages(messages(spark, folder), typed=False)


def classify_payload_shape(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Shape of every payload; messages that are not a JSON object go to a quarantine folder."""
    m = messages(spark, folder)
    path = quarantine_path or f"{new_job_dir(spark, 'quarantine')}/messages"
    M.quarantine(m).write.mode("append").parquet(path)
    return M.classify_shapes(m)


def check_payload_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's sorted list of contract violations, empty when it conforms."""
    checked = P.with_contract_violations(messages(spark, folder))
    return checked.select(*M.position(), "violations")


def gate_messages_string_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Every message, decoded as text, cleaned and gated with its first failing reason."""
    return gate_messages(messages(spark, folder))


def contract_gate_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the strict contract and the cleaning gate judge differently, from one pass."""
    checked = P.with_contract_violations(messages(spark, folder))
    a = gate_messages(checked, violations=F.col("violations"))
    judged = a.select(
        *TIES,
        (F.size("violations") == 0).alias("contract_ok"),
        (F.col("reason_code").isNull() | (F.col("reason_code") == S.DUPLICATE_EVENT_ID)).alias("gate_ok"),
        "reason_code",
        "violations",
    )
    return judged.filter(F.col("contract_ok") != F.col("gate_ok"))


def contract_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many messages break each part of the event contract, to point producers at their faults.

    One row per violation kind (a field name, 'extra:<key>' or 'not_object') with the number of
    messages showing it, and one 'conforming' row counting messages with no violation.
    """
    checked = P.with_contract_violations(messages(spark, folder)).select("violations")
    kinds = F.when(F.size("violations") == 0, F.array(F.lit("conforming"))).otherwise(F.col("violations"))
    return checked.select(F.explode(kinds).alias("violation")).groupBy("violation").agg(
        F.count(F.lit(1)).alias("messages")
    )


def unknown_payload_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown top-level payload keys and how many messages carry each."""
    return M.unknown_key_counts(messages(spark, folder))


def key_payload_account_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Object messages whose key text differs from the payload's account id."""
    return M.key_payload_mismatch(messages(spark, folder))


def schema_version_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per payload schema version, NULL for absent or undecodable."""
    return M.schema_version_counts(messages(spark, folder))


def hot_account_share(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Exactly: keys carrying at least ``share`` of all messages."""
    return M.hot_accounts(messages(spark, folder), share)


def approx_heavy_accounts(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Estimated heavy keys of topic traffic, from one bounded-memory pass."""
    return M.heavy_hitters(M.key_text(messages(spark, folder)), "account_id", share=share)


def approx_distinct_accounts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and estimated distinct keys per UTC day."""
    return RP.distinct_accounts_daily(messages(spark, folder))


def hourly_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Gate outcomes of messages per broker hour."""
    a = gate_messages(messages(spark, folder), hour=F.date_trunc("hour", F.col("timestamp")))
    return a.groupBy("hour", G.outcome(F.col("reason_code")).alias("outcome")).agg(F.count(F.lit(1)).alias("n"))


def reject_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Channel hours whose reject share jumps far above the channel's previous day."""
    a = gate_messages(messages(spark, folder), timestamp=F.col("timestamp"))
    return A.reject_spikes(a, time_col="timestamp")


def backfill_offset_range(
    spark: SparkSession,
    folder: str,
    ranges: dict[int, tuple[int, int]] | None = None,
    landed_path: str | None = None,
) -> DataFrame:
    """Re-land chosen inclusive offset ranges per partition by appending to a landed folder.

    Rows already in the folder are never rewritten. Without ``landed_path`` a new
    folder is used and read back; otherwise the appended rows are returned.
    """
    m = messages(spark, folder)
    keep = L.offset_ranges_filter(ranges)
    if keep is not None:
        m = m.filter(keep)
    rows = M.land_messages(m)
    path = landed_path or f"{new_job_dir(spark, 'backfill')}/landed"
    rows.write.mode("append").parquet(path)
    return rows if landed_path else spark.read.parquet(path)


def ingest_then_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Land the message table with the streaming ingest job, then gate the landed folder as a batch."""
    use_utc(spark)
    job = new_job_dir(spark, "ingest")
    run_to_end(land_stream(message_stream(spark, folder), f"{job}/landed", f"{job}/checkpoint"))
    return G.outcome_counts(gate_landed(spark.read.parquet(f"{job}/landed")))


def gate_rule_change_impact(
    spark: SparkSession, folder: str, add: dict[str, list[str]] | None = None, remove: dict[str, list[str]] | None = None
) -> DataFrame:
    """How many messages would move from one outcome to another if the lists of allowed values changed.

    ``add`` and ``remove`` map event_type, source or status to values; by default the status
    'CANCELLED' is added and nothing else changed.
    """
    changed = R.changed_lists({"status": ["CANCELLED"]} if add is None and remove is None else add, remove)
    pairs = G.compare_outcomes(
        decoded_with(messages(spark, folder)), {"outcome_before": None, "outcome_after": changed}, tie_break=TIES, unique_order=True
    )
    return pairs.groupBy("outcome_before", "outcome_after").agg(F.count("*").alias("n"))


def republish_clean_topic(
    spark: SparkSession, folder: str, servers: str | None = None, clean: str = "txn.clean", dead_letter: str = "txn.dead-letter"
) -> DataFrame:
    """Every message as it goes out again: accepted ones cleaned, the others unchanged with their reason.

    When ``servers`` is given, accepted messages are sent to the topic ``clean`` and the others
    to ``dead_letter``, with their first place and their reason as headers.
    """
    gated = gate_messages(messages(spark, folder), key=F.col("key"), value=F.col("value"))
    payload = P.encode_event(
        F.coalesce("schema_version", F.lit("1.0")),
        F.col("event_id"),
        F.col("event_type"),
        P.iso_micros(R.ts_value(F.col("event_ts"))),
        F.col("source"),
        F.col("account_id"),
        F.col("amount").try_cast(S.AMOUNT_TYPE).cast("string"),
        F.col("status"),
    )
    accepted = F.col("reason_code").isNull()
    out = gated.select(
        *TIES,
        F.when(accepted, "clean").otherwise("dead_letter").alias("target"),
        F.when(accepted, P.utf8_bytes(F.col("account_id"))).otherwise(F.col("key")).alias("key"),
        F.when(accepted, P.utf8_bytes(payload)).otherwise(F.col("value")).alias("value"),
        "reason_code",
        "reason_detail",
    )
    if servers:
        attached = [F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in (*TIES, "reason_code", "reason_detail")]
        topic = F.when(F.col("target") == "clean", clean).otherwise(dead_letter)
        write_to_topics(out.select(topic.alias("topic"), "key", "value", F.array(*attached).alias("headers")), servers)
    return out


def curate_all_inputs(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Gate landed history, topic messages and inbound files as one set, and count outcomes for each.

    The table set ``root`` gets the tables ``accepted`` (no event id twice) and ``rejected``, both
    with the rows' origin, in place of those it has.
    """
    history, files = (with_file_position(df) for df in (landed(spark, folder), inbound(spark, folder)))
    gated = gate_together(
        {
            "history": (history, [*TIES, *FILE_POSITION]),
            "topic": (decoded_with(messages(spark, folder)), TIES),
            "file": (files, ["load_id", "line_no", *FILE_POSITION]),
        }
    )
    tables = TableSet(spark, root or new_job_dir(spark, "curated-inputs"))
    publish_split(gated.drop("place"), tables)
    return control_totals(tables.read("accepted"), tables.read("rejected"))


# ---- the same results stated in plain SQL ----------------------------------

HOT_ACCOUNT_SHARE_SQL = """
WITH k AS (SELECT decode(key) AS account_id FROM txn_messages),
     t AS (SELECT count(*) AS total FROM k)
SELECT account_id, count(*) AS messages, count(*) / any_value(t.total) AS share
FROM k, t
WHERE account_id IS NOT NULL
GROUP BY account_id
HAVING count(*) >= 0.01 * any_value(t.total)
"""
