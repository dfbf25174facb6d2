"""Jobs over the landed history (``landed_events``): gating, audits, rewrites and re-encoding."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.functions import payload as P
from txnguard.functions import rules as R
from txnguard.operators import compaction as C
from txnguard.operators import gate as G
from txnguard.operators import landed as L
from txnguard.operators import runs as RN
from txnguard.session import new_job_dir, use_utc
from txnguard.sources.batch import FILE_POSITION, read_table, with_file_position
from txnguard.sources.sinks import publish_split, read_published_counts
from txnguard.sources.topic import keyed_messages, write_to_topic
from txnguard.sources.versions import TableSet, staged

TABLE = "landed_events"
TIES = ["kafka_partition", "kafka_offset"]


def landed(spark: SparkSession, folder: str) -> DataFrame:
    """The landed history table."""
    use_utc(spark)
    return read_table(spark, folder, TABLE)


def gate_landed(df: DataFrame, allowed: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Gate typed landed rows on the text form of each value; time orders duplicates.

    ``df`` must come straight from a file scan: rows landed twice at the same
    position are told apart by their file position.
    """
    positioned = with_file_position(df)
    return G.annotate(positioned, tie_break=TIES + list(FILE_POSITION), unique_order=True, allowed=allowed).drop(*FILE_POSITION)


def landed_annotated(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row, gated, with the code and message of its first failing rule."""
    return gate_landed(landed(spark, folder))


def gate_landed_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row, cleaned and gated; the amount as text, the event time kept typed."""
    return landed_annotated(spark, folder)


def landed_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many landed rows the gate accepts, and how many it rejects for each reason."""
    return G.outcome_counts(landed_annotated(spark, folder))


def partition_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: rows, distinct offsets, range, offsets never landed and rows landed twice."""
    return L.partition_offset_audit(landed(spark, folder))


def replayed_landing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Positions landed more than once, and whether those copies are identical."""
    return L.replayed_positions(landed(spark, folder))


def redelivered_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids found at more than one topic position."""
    return L.redelivered_events(landed(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per broker day: events, late events (over an hour), their share and the largest lag."""
    return L.late_arrivals_by_day(landed(spark, folder))


def landing_gap_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: last landed offset, retained offset range and the unlanded gap between."""
    return L.landing_gaps(landed(spark, folder), read_table(spark, folder, "txn_messages"))


def approx_lag_quantiles_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated p50, p90 and p99 of ingestion lag per cleaned channel."""
    return L.lag_quantiles_by_source(landed(spark, folder))


HISTORY = "landed"


def dedupe_landed_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Put the landed history without repeats in place of the stored one, and read it back.

    ``root`` is the folder of a table set whose table ``landed`` is the stored history. Where
    it holds none yet, the history is taken from ``folder``. Readers see the old history or
    the new one, never a part.
    """
    tables = TableSet(spark, root or new_job_dir(spark, "history"))
    history = tables.read(HISTORY) if tables.exists() else landed(spark, folder)
    with tables.replace() as new:
        L.dedupe_history(history).write.parquet(f"{new}/{HISTORY}")
    return tables.read(HISTORY)


def compact_landed_by_day(spark: SparkSession, folder: str, rows_per_file: int = 1_000_000, root: str | None = None) -> DataFrame:
    """Rewrite the landed history into few files for each landing day, and describe the new table.

    ``root`` as in ``dedupe_landed_history``. The new table takes the old one's place only once
    it is known to hold the same rows, each as often.
    """
    use_utc(spark)
    tables = TableSet(spark, root or new_job_dir(spark, "compacted"))
    history = tables.read(HISTORY) if tables.exists() else landed(spark, folder)
    history = history.select(*(c for c in history.columns if c != C.DAY))
    with tables.replace() as new:
        C.write_by_day(history, f"{new}/{HISTORY}", "kafka_timestamp", rows_per_file)
        C.check_same_rows(history, spark.read.parquet(f"{new}/{HISTORY}").drop(C.DAY))
    return C.days_and_files(tables.read(HISTORY))


def gate_landed_curated_history(
    spark: SparkSession, folder: str, snapshots: str | None = None, run_dates: list[date] | None = None
) -> DataFrame:
    """Reject share and number of accepted rows at every landing run, one run for each UTC day.

    The rows that a run accepts are stored under ``run_date=<day>`` in ``snapshots``. With
    ``run_dates`` only the snapshots of those days are written again.
    """
    runs = RN.accepted_runs(with_file_position(landed(spark, folder)), TIES + list(FILE_POSITION))
    with staged(runs.drop(*FILE_POSITION), "runs") as rows:
        RN.write_snapshots(rows, snapshots or new_job_dir(spark, "snapshots"), run_dates)
        report = RN.run_report(rows).collect()  # one row for each day
    return spark.createDataFrame(report, RN.REPORT_SCHEMA)


def replace_gated_history(
    spark: SparkSession,
    folder: str,
    add: dict[str, list[str]] | None = None,
    remove: dict[str, list[str]] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Gate the landed history anew under changed lists of allowed values, and replace both its tables in one step.

    The history is first published under the present lists. The first attempt to replace it
    breaks off between its two writes, to show that readers keep the published pair; the
    second completes. Outcomes are counted as read after each. By default the status
    'CANCELLED' becomes allowed.
    """
    history, tables = landed(spark, folder), TableSet(spark, root or new_job_dir(spark, "gated"))
    lists = R.changed_lists({"status": ["CANCELLED"]} if add is None and remove is None else add, remove)
    publish_split(gate_landed(history), tables)
    readings = {"published": read_published_counts(tables).collect()}  # one row for each outcome
    changed = gate_landed(history, allowed=lists)
    try:
        with tables.replace() as new:
            G.valid_from_annotated(changed).write.parquet(f"{new}/accepted")
            raise InterruptedError("broken off before the rejected rows")
    except InterruptedError:
        readings["broken"] = read_published_counts(tables).collect()
    publish_split(changed, tables)
    readings["replaced"] = read_published_counts(tables).collect()
    rows = [(reading, r.outcome, r.n) for reading, counts in readings.items() for r in counts]
    return spark.createDataFrame(rows, "reading string, outcome string, n long")


def encoded_payloads(df: DataFrame) -> DataFrame:
    """Landed rows as compact JSON payloads with their position and account id."""
    payload = P.encode_event(
        F.col("schema_version"),
        F.col("event_id"),
        F.col("event_type"),
        P.iso_micros(F.col("event_ts")),
        F.col("source"),
        F.col("account_id"),
        P.amount_text(F.col("amount")),
        F.col("status"),
    )
    return df.select(*TIES, payload.alias("payload"), "account_id")


def encode_events_json(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows as compact JSON payloads with one time format and two-decimal amounts."""
    return encoded_payloads(landed(spark, folder)).drop("account_id")


def publish_landed_as_messages(
    spark: SparkSession, folder: str, servers: str | None = None, topic: str = "txn.events.replay"
) -> DataFrame:
    """Landed events as the keyed message frame; published when ``servers`` is given."""
    enc = encoded_payloads(landed(spark, folder))
    messages = keyed_messages(P.utf8_bytes(F.col("account_id")), P.utf8_bytes(F.col("payload")), enc)
    if servers:
        write_to_topic(messages, servers, topic)
    return messages


# ---- the same results stated in plain SQL ----------------------------------

PARTITION_OFFSET_AUDIT_SQL = """
SELECT kafka_partition, count(*) AS landed_rows, count(DISTINCT kafka_offset) AS distinct_offsets,
       min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing_offsets,
       count(*) - count(DISTINCT kafka_offset) AS repeated_rows
FROM landed_events
GROUP BY kafka_partition
"""

REPLAYED_LANDING_ROWS_SQL = """
WITH kinds AS (
  SELECT kafka_partition, kafka_offset, count(*) AS kinds FROM (SELECT DISTINCT * FROM landed_events) GROUP BY 1, 2
)
SELECT l.kafka_partition, l.kafka_offset, count(*) AS copies, any_value(k.kinds) = 1 AS identical
FROM landed_events l JOIN kinds k USING (kafka_partition, kafka_offset)
GROUP BY 1, 2
HAVING count(*) > 1
"""

REDELIVERED_EVENTS_SQL = """
SELECT event_id, count(DISTINCT (kafka_partition, kafka_offset)) AS positions,
       min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM landed_events
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(DISTINCT (kafka_partition, kafka_offset)) >= 2
"""

LANDING_GAP_BY_PARTITION_SQL = """
WITH l AS (SELECT kafka_partition AS partition, max(kafka_offset) AS last_landed FROM landed_events GROUP BY 1),
     m AS (SELECT "partition", min("offset") AS first_retained, max("offset") AS last_retained FROM txn_messages GROUP BY 1)
SELECT coalesce(l.partition, m.partition) AS partition, last_landed, first_retained, last_retained,
       greatest(first_retained - last_landed - 1, 0) AS unlanded_gap
FROM l FULL OUTER JOIN m ON l.partition = m.partition
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (
  SELECT CAST(timezone('UTC', kafka_timestamp) AS DATE) AS day,
         (epoch_us(kafka_timestamp) - epoch_us(event_ts)) / 1000000.0 AS lag
  FROM landed_events WHERE event_ts IS NOT NULL
)
SELECT day, count(*) AS events, count(*) FILTER (WHERE lag > 3600) AS late,
       count(*) FILTER (WHERE lag > 3600) / count(*) AS late_share, max(lag) AS max_lag_seconds
FROM r GROUP BY day
"""
