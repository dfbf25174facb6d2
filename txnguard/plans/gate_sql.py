"""The gate over inbound lines stated in plain SQL, for cross-checking with an independent engine.

``ts_instant_sql`` states the standard text-to-timestamp cast for the event
time forms inbound files carry (ISO dates, optional 'T' or space and time,
optional fraction and zone, surrounding white space); everything else is NULL.
The remaining constants build the cleaned, annotated table and the reports on it.
"""

from __future__ import annotations

# Space, tab, line feed, carriage return, vertical tab and form feed.
_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"


def ts_instant_sql(col: str) -> str:
    """SQL for the instant of event-time text in ``col``, or NULL, matching the standard text-to-timestamp cast."""
    t = f"trim({col}, {_WS})"
    shape = (
        "'[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([T ][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\\.[0-9]{1,9})?)?"
        "(Z|[+-][0-9]{2}:[0-9]{2})?)?)?)?'"
    )
    zoned = f"regexp_matches({t}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')"
    full = (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}') THEN {t} || '-01-01 00:00:00' "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}') THEN {t} || '-01 00:00:00' "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN {t} || ' 00:00:00' "
        f"ELSE {t} END"
    )
    return (
        f"CASE WHEN regexp_full_match({t}, {shape}) THEN timezone('UTC', TRY_CAST("
        f"CASE WHEN {zoned} THEN {full} ELSE {full} || '+00:00' END AS TIMESTAMPTZ)) END"
    )


_AMOUNT = """CASE WHEN regexp_full_match(s, '[0-9]+') THEN s || '.00'
     WHEN regexp_full_match(s, '[0-9]+\\.[0-9]') THEN s || '0' ELSE s END"""

_UUID = "'[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') = '')"


_FIRST_MISSING = "coalesce(" + ", ".join(
    f"CASE WHEN {_missing(c)} THEN '{c}' END"
    for c in ("event_id", "event_type", "event_ts", "source", "account_id", "amount", "status")
) + ")"

GATE_REASON_PER_ROW_SQL = f"""
WITH c AS (
  SELECT trim(event_id, ' ') AS event_id, lower(trim(event_type, ' ')) AS event_type, event_ts,
         lower(trim(source, ' ')) AS source, trim(account_id, ' ') AS account_id, {_AMOUNT} AS amount,
         upper(trim(status, ' ')) AS status, schema_version, load_id, source_file, line_no
  FROM (SELECT *, regexp_replace(replace(trim(amount, ' '), ',', ''), '^\\$', '') AS s FROM txn_batch)
), k AS (
  SELECT *,
    CASE WHEN event_id IS NOT NULL AND regexp_full_match(event_id, {_UUID})
         THEN row_number() OVER (PARTITION BY event_id ORDER BY event_ts ASC NULLS LAST, load_id, line_no) END AS rk,
    {_FIRST_MISSING} AS missing
  FROM c
), r AS (
  SELECT *, CASE
    WHEN missing IS NOT NULL THEN 'MISSING_REQUIRED_FIELD'
    WHEN NOT coalesce(regexp_full_match(event_id, {_UUID}), false) THEN 'INVALID_EVENT_ID'
    WHEN ({ts_instant_sql('event_ts')}) IS NULL THEN 'INVALID_EVENT_TS'
    WHEN NOT regexp_full_match(amount, '[0-9]+\\.[0-9]{{2}}') OR TRY_CAST(amount AS DECIMAL(10,2)) IS NULL THEN 'INVALID_AMOUNT'
    WHEN event_type NOT IN ('deposit', 'withdrawal', 'transfer', 'purchase', 'fee charge', 'reversal') THEN 'INVALID_EVENT_TYPE'
    WHEN source NOT IN ('mobile app', 'web banking', 'atm', 'teller', 'point of sale', 'api', 'wire transfer', 'check',
                        'third party') THEN 'INVALID_SOURCE'
    WHEN status NOT IN ('PENDING', 'POSTED', 'FAILED', 'REVERSED') THEN 'INVALID_STATUS'
    WHEN rk > 1 THEN 'DUPLICATE_EVENT_ID' END AS reason_code
  FROM k
)
SELECT event_id, event_type, event_ts, source, account_id, amount, status, schema_version, load_id, source_file, line_no,
  reason_code,
  CASE reason_code
    WHEN 'MISSING_REQUIRED_FIELD' THEN 'missing field: ' || missing
    WHEN 'INVALID_EVENT_ID' THEN 'invalid event_id: ' || event_id
    WHEN 'INVALID_EVENT_TS' THEN 'invalid event_ts: ' || event_ts
    WHEN 'INVALID_AMOUNT' THEN 'invalid amount: ' || amount
    WHEN 'INVALID_EVENT_TYPE' THEN 'invalid event_type: ' || event_type
    WHEN 'INVALID_SOURCE' THEN 'invalid source: ' || source
    WHEN 'INVALID_STATUS' THEN 'invalid status: ' || status
    WHEN 'DUPLICATE_EVENT_ID' THEN 'duplicate event_id: ' || event_id END AS reason_detail
FROM r
"""

GATE_OUTCOME_COUNTS_SQL = f"""
SELECT coalesce(reason_code, 'VALID') AS outcome, count(*) AS n FROM ({GATE_REASON_PER_ROW_SQL}) GROUP BY 1
"""

GATE_REJECTED_EVENTS_SQL = f"SELECT * FROM ({GATE_REASON_PER_ROW_SQL}) WHERE reason_code IS NOT NULL"

GATE_VALID_EVENTS_SQL = f"""
SELECT event_id, event_type, event_ts, source, account_id, CAST(amount AS DECIMAL(10,2)) AS amount, status,
       schema_version, load_id, source_file, line_no
FROM ({GATE_REASON_PER_ROW_SQL}) WHERE reason_code IS NULL
"""

_VALID_WITH_DAY = f"SELECT *, CAST(({ts_instant_sql('event_ts')}) AS DATE) AS day FROM ({GATE_VALID_EVENTS_SQL})"

LOAD_QUALITY_SUMMARY_SQL = f"""
SELECT load_id, min(source_file) AS source_file, count(*) AS lines, count(*) FILTER (WHERE reason_code IS NULL) AS valid,
       count(reason_code) AS rejected, count(*) FILTER (WHERE reason_code = 'DUPLICATE_EVENT_ID') AS duplicates,
       count(reason_code) / count(*) AS reject_share
FROM ({GATE_REASON_PER_ROW_SQL}) GROUP BY load_id
"""

REJECT_RATE_BY_SOURCE_SQL = f"""
SELECT source, count(*) AS lines, count(reason_code) AS rejected, count(reason_code) / count(*) AS reject_share
FROM ({GATE_REASON_PER_ROW_SQL}) GROUP BY source
"""

ACCOUNT_DAILY_TOTALS_SQL = f"""
SELECT account_id, day, count(*) AS events, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM ({_VALID_WITH_DAY}) GROUP BY account_id, day
"""

DAILY_TYPE_STATUS_TOTALS_SQL = f"""
SELECT day, event_type, status, count(*) AS events, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM ({_VALID_WITH_DAY}) GROUP BY day, event_type, status
"""

AMOUNT_BUCKET_HISTOGRAM_SQL = f"""
SELECT event_type, CAST(length(CAST(CAST(floor(abs(amount)) AS BIGINT) AS VARCHAR)) AS INTEGER) AS digits,
       count(*) AS events, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM ({GATE_VALID_EVENTS_SQL}) GROUP BY 1, 2
"""

TOP_ACCOUNTS_BY_AMOUNT_SQL = f"""
SELECT account_id, total_amount, events, rank FROM (
  SELECT account_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount, count(*) AS events,
         CAST(rank() OVER (ORDER BY sum(amount) DESC) AS INTEGER) AS rank
  FROM ({GATE_VALID_EVENTS_SQL}) GROUP BY account_id
) WHERE rank <= 100
"""

TOP_REJECTED_VALUES_SQL = f"""
SELECT reason_code, value, n, rank FROM (
  SELECT reason_code, value, count(*) AS n,
         CAST(row_number() OVER (PARTITION BY reason_code ORDER BY count(*) DESC, value) AS INTEGER) AS rank
  FROM (SELECT reason_code, CASE reason_code WHEN 'INVALID_EVENT_ID' THEN event_id WHEN 'INVALID_EVENT_TS' THEN event_ts
          WHEN 'INVALID_AMOUNT' THEN amount WHEN 'INVALID_EVENT_TYPE' THEN event_type WHEN 'INVALID_SOURCE' THEN source
          WHEN 'INVALID_STATUS' THEN status END AS value
        FROM ({GATE_REASON_PER_ROW_SQL})
        WHERE reason_code IN ('INVALID_EVENT_ID', 'INVALID_EVENT_TS', 'INVALID_AMOUNT', 'INVALID_EVENT_TYPE',
                              'INVALID_SOURCE', 'INVALID_STATUS'))
  GROUP BY reason_code, value
) WHERE rank <= 10
"""

CHECK_EVENT_TS_PARSE_SQL = f"""
SELECT load_id, line_no, event_ts, ({ts_instant_sql('event_ts')}) AS ts_value, ({ts_instant_sql('event_ts')}) IS NOT NULL AS ts_ok
FROM txn_batch
"""

FIELD_SHAPE_PROFILE_SQL = f"""
SELECT 'event_ts' AS field, translate(event_ts, '0123456789', '9999999999') AS shape, count(*) AS rows,
       count(*) FILTER (WHERE ({ts_instant_sql('event_ts')}) IS NOT NULL) AS ok_rows
FROM txn_batch GROUP BY 1, 2
UNION ALL
SELECT 'amount' AS field, translate(amount, '0123456789', '9999999999') AS shape, count(*) AS rows,
       count(*) FILTER (WHERE regexp_full_match(c, '[0-9]+\\.[0-9]{{2}}') AND TRY_CAST(c AS DECIMAL(10,2)) IS NOT NULL) AS ok_rows
FROM (SELECT amount, {_AMOUNT} AS c
      FROM (SELECT amount, regexp_replace(replace(trim(amount, ' '), ',', ''), '^\\$', '') AS s FROM txn_batch))
GROUP BY 1, 2
"""

LANDED_GATE_SQL = f"""
WITH c AS (
  SELECT schema_version, trim(event_id, ' ') AS event_id, lower(trim(event_type, ' ')) AS event_type, event_ts,
         lower(trim(source, ' ')) AS source, trim(account_id, ' ') AS account_id, {_AMOUNT} AS amount,
         upper(trim(status, ' ')) AS status, kafka_timestamp, kafka_partition, kafka_offset
  FROM (SELECT *, regexp_replace(replace(trim(CAST(amount AS VARCHAR), ' '), ',', ''), '^\\$', '') AS s FROM landed_events)
), k AS (
  SELECT *,
    CASE WHEN event_id IS NOT NULL AND regexp_full_match(event_id, {_UUID})
         THEN row_number() OVER (PARTITION BY event_id ORDER BY event_ts ASC NULLS LAST, kafka_partition, kafka_offset) END AS rk,
    coalesce(CASE WHEN {_missing('event_id')} THEN 'event_id' END, CASE WHEN {_missing('event_type')} THEN 'event_type' END,
             CASE WHEN event_ts IS NULL THEN 'event_ts' END, CASE WHEN {_missing('source')} THEN 'source' END,
             CASE WHEN {_missing('account_id')} THEN 'account_id' END, CASE WHEN {_missing('amount')} THEN 'amount' END,
             CASE WHEN {_missing('status')} THEN 'status' END) AS missing
  FROM c
), r AS (
  SELECT *, CASE
    WHEN missing IS NOT NULL THEN 'MISSING_REQUIRED_FIELD'
    WHEN NOT coalesce(regexp_full_match(event_id, {_UUID}), false) THEN 'INVALID_EVENT_ID'
    WHEN NOT regexp_full_match(amount, '[0-9]+\\.[0-9]{{2}}') OR TRY_CAST(amount AS DECIMAL(10,2)) IS NULL THEN 'INVALID_AMOUNT'
    WHEN event_type NOT IN ('deposit', 'withdrawal', 'transfer', 'purchase', 'fee charge', 'reversal') THEN 'INVALID_EVENT_TYPE'
    WHEN source NOT IN ('mobile app', 'web banking', 'atm', 'teller', 'point of sale', 'api', 'wire transfer', 'check',
                        'third party') THEN 'INVALID_SOURCE'
    WHEN status NOT IN ('PENDING', 'POSTED', 'FAILED', 'REVERSED') THEN 'INVALID_STATUS'
    WHEN rk > 1 THEN 'DUPLICATE_EVENT_ID' END AS reason_code
  FROM k
)
SELECT schema_version, event_id, event_type, event_ts, source, account_id, amount, status, kafka_timestamp, kafka_partition,
  kafka_offset, reason_code,
  CASE reason_code
    WHEN 'MISSING_REQUIRED_FIELD' THEN 'missing field: ' || missing
    WHEN 'INVALID_EVENT_ID' THEN 'invalid event_id: ' || event_id
    WHEN 'INVALID_AMOUNT' THEN 'invalid amount: ' || amount
    WHEN 'INVALID_EVENT_TYPE' THEN 'invalid event_type: ' || event_type
    WHEN 'INVALID_SOURCE' THEN 'invalid source: ' || source
    WHEN 'INVALID_STATUS' THEN 'invalid status: ' || status
    WHEN 'DUPLICATE_EVENT_ID' THEN 'duplicate event_id: ' || event_id END AS reason_detail
FROM r
"""

LANDED_OUTCOME_COUNTS_SQL = f"""
SELECT coalesce(reason_code, 'VALID') AS outcome, count(*) AS n FROM ({LANDED_GATE_SQL}) GROUP BY 1
"""

ACCOUNT_AMOUNT_OUTLIERS_SQL = f"""
WITH h AS (SELECT account_id, CAST(amount AS DECIMAL(10,2)) AS a FROM ({LANDED_GATE_SQL}) WHERE reason_code IS NULL),
fit AS (
  SELECT account_id, count(*) AS n, list_sort(list(a)) AS xs FROM h GROUP BY account_id HAVING count(*) >= 20
), med AS (
  SELECT account_id, n, (xs[(n + 1) // 2] + xs[n // 2 + 1]) * 0.5 AS m FROM fit
), dev AS (
  SELECT med.account_id, any_value(med.m) AS m, any_value(med.n) AS n, list_sort(list(abs(h.a - med.m))) AS ds
  FROM h JOIN med USING (account_id) GROUP BY med.account_id
), mad AS (
  SELECT account_id, CAST(m AS DOUBLE) AS m, CAST((ds[(n + 1) // 2] + ds[n // 2 + 1]) * 0.5 AS DOUBLE) AS d FROM dev
),
v AS ({GATE_VALID_EVENTS_SQL})
SELECT v.event_id, v.account_id, v.amount, mad.m, mad.d, abs(CAST(v.amount AS DOUBLE) - mad.m) / (1.4826 * mad.d) AS z
FROM v JOIN mad USING (account_id)
WHERE mad.d > 0 AND abs(CAST(v.amount AS DOUBLE) - mad.m) / (1.4826 * mad.d) > 3.5
"""

DEDUPE_LANDED_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT * FROM landed_events),
r AS (SELECT *, row_number() OVER (PARTITION BY trim(event_id, ' ')
                                   ORDER BY event_ts ASC NULLS LAST, kafka_partition, kafka_offset) AS rn FROM p)
SELECT schema_version, event_id, event_type, event_ts, source, account_id, amount, status, kafka_timestamp, kafka_partition,
       kafka_offset
FROM r WHERE event_id IS NULL OR rn = 1
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH v AS (SELECT event_id, account_id, event_type, amount, ({ts_instant_sql('event_ts')}) AS t FROM ({GATE_VALID_EVENTS_SQL})),
s AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR epoch_us(t) - epoch_us(lag(t) OVER w) > 60000000 THEN 1 ELSE 0 END AS fresh
      FROM v WINDOW w AS (PARTITION BY account_id, event_type, amount ORDER BY t, event_id)),
r AS (SELECT *, sum(fresh) OVER (PARTITION BY account_id, event_type, amount ORDER BY t, event_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM s),
g AS (SELECT event_id, min(event_id) OVER (PARTITION BY account_id, event_type, amount, run) AS group_id,
             count(*) OVER (PARTITION BY account_id, event_type, amount, run) AS group_size FROM r)
SELECT event_id, group_id, group_size FROM g WHERE group_size >= 2
"""

MERGE_BATCH_INTO_CURATED_SQL = f"""
WITH h AS (SELECT event_id, event_type, timezone('UTC', event_ts) AS event_ts, source, account_id,
                  CAST(amount AS DECIMAL(10,2)) AS amount, status, 'history' AS origin
           FROM ({LANDED_GATE_SQL}) WHERE reason_code IS NULL),
b AS (SELECT event_id, event_type, ({ts_instant_sql('event_ts')}) AS event_ts, source, account_id, amount, status,
             'batch' AS origin
      FROM ({GATE_VALID_EVENTS_SQL}))
SELECT * FROM h
UNION ALL
SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.event_id = b.event_id)
"""
