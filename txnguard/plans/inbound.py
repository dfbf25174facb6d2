"""Jobs over inbound transaction files (``txn_batch``): cleaning, the gate and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.functions import normalize as N
from txnguard.functions import payload as P
from txnguard.functions import rules as R
from txnguard.operators import anomalies as A
from txnguard.operators import gate as G
from txnguard.operators import profiles as PR
from txnguard.operators import reports as RP
from txnguard.operators.curated import curated_rows, merge_into_curated
from txnguard.operators.deliveries import load_once, recover_blocked
from txnguard.operators.ranking import rank_in_groups
from txnguard.plans.landed import landed_annotated
from txnguard.session import new_job_dir, use_utc
from txnguard.sources.batch import FILE_POSITION, read_inbound, with_file_position
from txnguard.sources.sinks import publish_split, read_split_counts, write_split
from txnguard.sources.topic import keyed_messages, write_to_topic
from txnguard.sources.versions import TableSet, staged

TABLE = "txn_batch"
TIES = ["load_id", "line_no"]


def inbound(spark: SparkSession, folder: str) -> DataFrame:
    """Inbound lines with the seven event fields declared as text."""
    use_utc(spark)
    return read_inbound(spark, f"{folder.rstrip('/')}/{TABLE}.parquet")


def annotated(spark: SparkSession, folder: str) -> DataFrame:
    """Every inbound line, cleaned, with the code and message of its first failing rule.

    Repeated lines are told apart by their file position, which makes the
    duplicate order unique and lets the skew-safe duplicate pass run.
    """
    return gate_file_rows(inbound(spark, folder), TIES)


def gate_file_rows(df: DataFrame, ties: list[str], keep_position: bool = False) -> DataFrame:
    """Gate rows read straight from files, breaking remaining ties by file position."""
    positioned = with_file_position(df)
    gated = G.annotate(positioned, tie_break=ties + list(FILE_POSITION), unique_order=True)
    return gated if keep_position else gated.drop(*FILE_POSITION)


def valid(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted inbound lines, cleaned, with the amount as an exact decimal."""
    return G.valid_from_annotated(annotated(spark, folder))


# ---- reading and cleaning -------------------------------------------------


def read_batch_with_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Inbound lines with the seven event fields declared as text, refused if columns are missing or reserved."""
    return inbound(spark, folder)


def normalize_events(spark: SparkSession, folder: str) -> DataFrame:
    """Inbound lines with identifiers, categories and amount text cleaned, nothing filtered."""
    return G.normalize_events(inbound(spark, folder))


def trim_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Event and account ids of each line with surrounding spaces removed."""
    b = inbound(spark, folder)
    return b.select(
        *PR.LINE,
        N.trim_spaces(F.col("event_id")).alias("event_id"),
        N.trim_spaces(F.col("account_id")).alias("account_id"),
    )


def fold_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Event type, source (lower case) and status (upper case) of each line, trimmed."""
    b = inbound(spark, folder)
    return b.select(
        *PR.LINE,
        N.fold_lower(F.col("event_type")).alias("event_type"),
        N.fold_lower(F.col("source")).alias("source"),
        N.fold_upper(F.col("status")).alias("status"),
    )


def strip_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Amount text of each line with spaces, thousands commas and a leading dollar sign removed."""
    return inbound(spark, folder).select(*PR.LINE, N.strip_currency(F.col("amount")).alias("amount_stripped"))


def pad_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Stripped amount text of each line brought to two decimals without rounding."""
    return inbound(spark, folder).select(*PR.LINE, N.clean_amount(F.col("amount")).alias("amount_clean"))


# ---- per-row checks -------------------------------------------------------


def check_event_id_format(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each line's trimmed event id is a hyphenated hexadecimal UUID."""
    return PR.check_event_ids(inbound(spark, folder))


def check_event_ts_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each line's event-time text reads as a timestamp, and that instant."""
    return PR.check_event_times(inbound(spark, folder))


def check_amount_format(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each line's cleaned amount is a plain two-decimal number that fits, and its value."""
    return PR.check_amounts(inbound(spark, folder))


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each line's cleaned type, source and status are allowed values."""
    return PR.check_domains(inbound(spark, folder))


def first_missing_field(spark: SparkSession, folder: str) -> DataFrame:
    """The first required field of each line that is NULL or blank after cleaning."""
    return PR.first_missing(inbound(spark, folder))


def flag_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Rank lines sharing a cleaned event id by event-time text, then load and line.

    Exact copies take consecutive ranks in file order. Ranking is range-based,
    so neither a hot id nor the group of NULL ids is ranked in a single task.
    """
    b = with_file_position(inbound(spark, folder)).select(
        N.trim_spaces(F.col("event_id")).alias("event_id"), "event_ts", *PR.LINE, *FILE_POSITION
    )
    order = [F.col("event_ts").asc_nulls_last(), F.col("load_id").asc(), F.col("line_no").asc()]
    order += [F.col(c).asc() for c in FILE_POSITION]
    ranked = rank_in_groups(b, "event_id", order, out="dup_rank")
    return ranked.select(
        "event_id",
        "event_ts",
        *PR.LINE,
        F.col("dup_rank").cast("int").alias("dup_rank"),
        ((F.col("dup_rank") > 1) & F.col("event_id").isNotNull()).alias("is_duplicate"),
    )


# ---- the gate ---------------------------------------------------------------


def gate_reason_per_row(spark: SparkSession, folder: str) -> DataFrame:
    """Every inbound line, cleaned, with the code and message of its first failing rule."""
    return annotated(spark, folder)


def gate_valid_events(spark: SparkSession, folder: str) -> DataFrame:
    """Inbound lines that pass every rule, with a typed amount."""
    return valid(spark, folder)


def gate_rejected_events(spark: SparkSession, folder: str) -> DataFrame:
    """Inbound lines that fail a rule, with the reason code and message last."""
    return G.rejected_from_annotated(annotated(spark, folder))


def gate_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many inbound lines were accepted, and how many rejected for each reason."""
    return G.outcome_counts(annotated(spark, folder))


def gate_batch_split_write(
    spark: SparkSession, folder: str, mode: str = "append", file_format: str = "parquet", out: str | None = None
) -> DataFrame:
    """Read, gate, write accepted and rejected rows to two folders, and count what was written."""
    out = out or new_job_dir(spark, "split")
    valid_path, reject_path = f"{out}/valid", f"{out}/rejected"
    write_split(annotated(spark, folder), valid_path, reject_path, mode=mode, file_format=file_format)
    return read_split_counts(spark, valid_path, reject_path, file_format)


def gate_idempotence_check(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows that a second pass of the gate rejects or changes (none, when correct)."""
    v = valid(spark, folder)
    again = v.withColumn("amount", P.amount_text(F.col("amount")))
    fields = ["event_id", "event_type", "source", "account_id", "amount", "status"]
    kept = again.withColumns({f"_was_{f}": F.col(f) for f in fields})
    regated = G.annotate(kept, tie_break=TIES, unique_order=True)
    changed = None
    for f in fields:
        diff = ~F.col(f).eqNullSafe(F.col(f"_was_{f}"))
        changed = diff if changed is None else changed | diff
    return regated.filter(F.col("reason_code").isNotNull() | changed).select(
        F.col("_was_event_id").alias("event_id"), "load_id", "line_no", "reason_code"
    )


# ---- profiles and reports --------------------------------------------------


def missing_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per required field: NULL rows, blank rows and all rows."""
    return PR.missing_field_profile(inbound(spark, folder))


def field_shape_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and passing rows per written form (digits as 9) of event time and amount."""
    return PR.field_shape_profile(inbound(spark, folder))


def duplicate_id_report(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids carried by several lines, with the loads and the event-time range involved."""
    return PR.duplicate_id_report(inbound(spark, folder))


def case_variant_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids that occur in more than one letter case."""
    return PR.case_variant_ids(inbound(spark, folder))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Inbound files read by more than one load."""
    return PR.redelivered_files(inbound(spark, folder))


def load_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per load: file, lines, accepted, rejected, duplicates and reject share."""
    return PR.load_quality(annotated(spark, folder))


def reject_rate_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned channel: lines, rejected lines and reject share."""
    return PR.reject_rate_by_source(annotated(spark, folder))


def top_rejected_values(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent offending values behind each format and domain reason."""
    return PR.top_rejected_values(annotated(spark, folder))


def sample_rejects_per_reason(spark: SparkSession, folder: str, k: int = 20, seed: int = 0) -> DataFrame:
    """A repeatable uniform sample of at most ``k`` rejected lines per reason."""
    # With their place in the file, exact copies are drawn independently.
    gated = gate_file_rows(inbound(spark, folder), TIES, keep_position=True)
    return PR.sample_rejects(G.rejected_from_annotated(gated), k=k, seed=seed).drop(*FILE_POSITION)


def account_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted transactions and exact amount totals per account and UTC day."""
    return RP.account_daily_totals(valid(spark, folder))


def daily_type_status_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted transactions per day, type and status with counts, totals and extremes."""
    return RP.daily_type_status_totals(valid(spark, folder))


def top_accounts_by_amount(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Accounts ranked by accepted money, keeping every account tied with the k-th."""
    return RP.top_accounts_by_amount(valid(spark, folder), k=k)


def amount_bucket_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted transactions and totals per type and number of whole-part digits."""
    return RP.amount_bucket_histogram(valid(spark, folder))


def approx_amount_percentiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated amount quartiles of accepted transactions per type."""
    return RP.amount_quartiles_by_type(valid(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows that look like one payment submitted repeatedly under new ids."""
    return A.near_duplicate_groups(valid(spark, folder))


def account_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows far from their account's usual amount in the landed history."""
    history = G.valid_from_annotated(landed_annotated(spark, folder))
    return A.amount_outliers(history, valid(spark, folder))


# ---- publishing and merging --------------------------------------------------


def valid_event_messages(v: DataFrame) -> DataFrame:
    """Accepted rows as the keyed JSON message frame a topic writer takes."""
    payload = P.encode_event(
        F.coalesce(F.col("schema_version"), F.lit("1.0")),
        F.col("event_id"),
        F.col("event_type"),
        P.iso_micros(R.ts_value(F.col("event_ts"))),
        F.col("source"),
        F.col("account_id"),
        P.amount_text(F.col("amount")),
        F.col("status"),
    )
    return keyed_messages(P.utf8_bytes(F.col("account_id")), P.utf8_bytes(payload), v)


def publish_valid_events(
    spark: SparkSession, folder: str, servers: str | None = None, topic: str = "txn.valid"
) -> DataFrame:
    """Accepted transactions as keyed JSON messages; published when ``servers`` is given."""
    messages = valid_event_messages(valid(spark, folder))
    if servers:
        write_to_topic(messages, servers, topic)
    return messages


def load_files_once(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the files that were not loaded before, and return the ledger of all deliveries.

    ``root`` is the folder of a table set with the tables ``accepted``, ``rejected`` and ``ledger``.
    """
    tables = TableSet(spark, root or new_job_dir(spark, "loads"))
    return load_once(with_file_position(inbound(spark, folder)), tables, TIES + list(FILE_POSITION))


def recover_blocked_events(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Good transactions rejected only because a faulty line with their event id came first.

    They are added to the table ``accepted`` of the table set ``root``, which is first filled by
    the gate where it holds nothing; those it has already are not added again.
    """
    gated, tables = annotated(spark, folder), TableSet(spark, root or new_job_dir(spark, "recovered"))
    if not tables.exists():
        publish_split(gated, tables)
    recovered = recover_blocked(gated)
    with staged(recovered, "recovered") as rows:
        new_rows = rows.drop("blocked_by").join(tables.read("accepted").select("event_id"), "event_id", "left_anti")
        if not new_rows.isEmpty():
            with tables.append() as new:
                new_rows.write.parquet(f"{new}/accepted")
    return recovered


def merge_batch_into_curated(spark: SparkSession, folder: str, curated_path: str | None = None) -> DataFrame:
    """Seed a curated table from landed history, merge the accepted batch into it, read it back."""
    path = curated_path or f"{new_job_dir(spark, 'curated')}/events"
    history = curated_rows(G.valid_from_annotated(landed_annotated(spark, folder)), "history")
    merge_into_curated(spark, path, history)
    merge_into_curated(spark, path, curated_rows(valid(spark, folder), "batch"))
    return spark.read.parquet(path)


# ---- the same results stated in plain SQL ----------------------------------

TRIM_IDENTIFIERS_SQL = """
SELECT load_id, line_no, trim(event_id, ' ') AS event_id, trim(account_id, ' ') AS account_id
FROM txn_batch
"""

FOLD_CATEGORIES_SQL = """
SELECT load_id, line_no, lower(trim(event_type, ' ')) AS event_type, lower(trim(source, ' ')) AS source,
       upper(trim(status, ' ')) AS status
FROM txn_batch
"""

STRIP_CURRENCY_SQL = """
SELECT load_id, line_no, regexp_replace(replace(trim(amount, ' '), ',', ''), '^\\$', '') AS amount_stripped
FROM txn_batch
"""

_PADDED_AMOUNT = """
CASE WHEN regexp_full_match(s, '[0-9]+') THEN s || '.00'
     WHEN regexp_full_match(s, '[0-9]+\\.[0-9]') THEN s || '0'
     ELSE s END
"""

PAD_AMOUNT_SQL = f"""
SELECT load_id, line_no, {_PADDED_AMOUNT} AS amount_clean
FROM (SELECT load_id, line_no, regexp_replace(replace(trim(amount, ' '), ',', ''), '^\\$', '') AS s FROM txn_batch)
"""

CHECK_AMOUNT_FORMAT_SQL = f"""
SELECT load_id, line_no, amount_clean,
       coalesce(regexp_full_match(amount_clean, '[0-9]+\\.[0-9]{{2}}') AND TRY_CAST(amount_clean AS DECIMAL(10,2)) IS NOT NULL, false) AS amount_ok,
       CASE WHEN regexp_full_match(amount_clean, '[0-9]+\\.[0-9]{{2}}') THEN TRY_CAST(amount_clean AS DECIMAL(10,2)) END AS amount_value
FROM (SELECT load_id, line_no, {_PADDED_AMOUNT} AS amount_clean
      FROM (SELECT load_id, line_no, regexp_replace(replace(trim(amount, ' '), ',', ''), '^\\$', '') AS s FROM txn_batch))
"""

CHECK_EVENT_ID_FORMAT_SQL = """
SELECT load_id, line_no, trim(event_id, ' ') AS event_id,
       coalesce(regexp_full_match(trim(event_id, ' '),
         '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false) AS id_ok
FROM txn_batch
"""

CHECK_DOMAINS_SQL = """
SELECT load_id, line_no,
  coalesce(lower(trim(event_type, ' ')) IN ('deposit', 'withdrawal', 'transfer', 'purchase', 'fee charge', 'reversal'), false) AS type_ok,
  coalesce(lower(trim(source, ' ')) IN ('mobile app', 'web banking', 'atm', 'teller', 'point of sale', 'api',
                                        'wire transfer', 'check', 'third party'), false) AS source_ok,
  coalesce(upper(trim(status, ' ')) IN ('PENDING', 'POSTED', 'FAILED', 'REVERSED'), false) AS status_ok
FROM txn_batch
"""

FIRST_MISSING_FIELD_SQL = f"""
WITH c AS (
  SELECT load_id, line_no, trim(event_id, ' ') AS event_id, lower(trim(event_type, ' ')) AS event_type, event_ts,
         lower(trim(source, ' ')) AS source, trim(account_id, ' ') AS account_id, {_PADDED_AMOUNT} AS amount,
         upper(trim(status, ' ')) AS status
  FROM (SELECT *, regexp_replace(replace(trim(amount, ' '), ',', ''), '^\\$', '') AS s FROM txn_batch)
), m AS (
  SELECT load_id, line_no, coalesce(
    CASE WHEN event_id IS NULL OR trim(event_id, ' ') = '' THEN 'event_id' END,
    CASE WHEN event_type IS NULL OR trim(event_type, ' ') = '' THEN 'event_type' END,
    CASE WHEN event_ts IS NULL OR trim(event_ts, ' ') = '' THEN 'event_ts' END,
    CASE WHEN source IS NULL OR trim(source, ' ') = '' THEN 'source' END,
    CASE WHEN account_id IS NULL OR trim(account_id, ' ') = '' THEN 'account_id' END,
    CASE WHEN amount IS NULL OR trim(amount, ' ') = '' THEN 'amount' END,
    CASE WHEN status IS NULL OR trim(status, ' ') = '' THEN 'status' END) AS missing_field
  FROM c
)
SELECT load_id, line_no, missing_field, missing_field IS NOT NULL AS is_missing FROM m
"""

MISSING_FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS field, count(*) FILTER (WHERE {f} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {f} IS NOT NULL AND trim({f}, ' ') = '') AS blank_rows, count(*) AS total_rows
FROM txn_batch"""
    for f in ("event_id", "event_type", "event_ts", "source", "account_id", "amount", "status")
)

DUPLICATE_ID_REPORT_SQL = """
SELECT trim(event_id, ' ') AS event_id, count(*) AS lines, count(DISTINCT load_id) AS loads,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM txn_batch
WHERE event_id IS NOT NULL AND trim(event_id, ' ') <> ''
GROUP BY 1
HAVING count(*) >= 2
"""

CASE_VARIANT_IDS_SQL = """
SELECT lower(trim(event_id, ' ')) AS id_lower, CAST(count(DISTINCT trim(event_id, ' ')) AS INTEGER) AS spellings,
       count(*) AS lines
FROM txn_batch
WHERE event_id IS NOT NULL AND trim(event_id, ' ') <> ''
GROUP BY 1
HAVING count(DISTINCT trim(event_id, ' ')) >= 2
"""

REDELIVERED_FILES_SQL = """
SELECT source_file, count(DISTINCT load_id) AS loads, count(*) AS lines, min(load_id) AS first_load
FROM txn_batch
GROUP BY source_file
HAVING count(DISTINCT load_id) >= 2
"""

NORMALIZE_EVENTS_SQL = f"""
SELECT trim(event_id, ' ') AS event_id, lower(trim(event_type, ' ')) AS event_type, event_ts,
       lower(trim(source, ' ')) AS source, trim(account_id, ' ') AS account_id, {_PADDED_AMOUNT} AS amount,
       upper(trim(status, ' ')) AS status, schema_version, load_id, source_file, line_no
FROM (SELECT *, regexp_replace(replace(trim(amount, ' '), ',', ''), '^\\$', '') AS s FROM txn_batch)
"""

FLAG_DUPLICATE_IDS_SQL = """
SELECT trim(event_id, ' ') AS event_id, event_ts, load_id, line_no,
       CAST(row_number() OVER (PARTITION BY trim(event_id, ' ') ORDER BY event_ts ASC NULLS LAST, load_id, line_no)
            AS INTEGER) AS dup_rank,
       row_number() OVER (PARTITION BY trim(event_id, ' ') ORDER BY event_ts ASC NULLS LAST, load_id, line_no) > 1
         AND event_id IS NOT NULL AS is_duplicate
FROM txn_batch
"""
