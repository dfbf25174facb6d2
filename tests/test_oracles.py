import pytest

from tests.oracle import assert_same
from txnguard.plans import inbound, landed, topic

CASES = [
    (inbound.normalize_events, inbound.NORMALIZE_EVENTS_SQL),
    (inbound.trim_identifiers, inbound.TRIM_IDENTIFIERS_SQL),
    (inbound.fold_categories, inbound.FOLD_CATEGORIES_SQL),
    (inbound.strip_currency, inbound.STRIP_CURRENCY_SQL),
    (inbound.pad_amount, inbound.PAD_AMOUNT_SQL),
    (inbound.check_amount_format, inbound.CHECK_AMOUNT_FORMAT_SQL),
    (inbound.check_event_id_format, inbound.CHECK_EVENT_ID_FORMAT_SQL),
    (inbound.check_domains, inbound.CHECK_DOMAINS_SQL),
    (inbound.first_missing_field, inbound.FIRST_MISSING_FIELD_SQL),
    (inbound.missing_field_profile, inbound.MISSING_FIELD_PROFILE_SQL),
    (inbound.duplicate_id_report, inbound.DUPLICATE_ID_REPORT_SQL),
    (inbound.case_variant_ids, inbound.CASE_VARIANT_IDS_SQL),
    (inbound.redelivered_files, inbound.REDELIVERED_FILES_SQL),
    (inbound.flag_duplicate_ids, inbound.FLAG_DUPLICATE_IDS_SQL),
    (landed.partition_offset_audit, landed.PARTITION_OFFSET_AUDIT_SQL),
    (landed.replayed_landing_rows, landed.REPLAYED_LANDING_ROWS_SQL),
    (landed.redelivered_events, landed.REDELIVERED_EVENTS_SQL),
    (landed.landing_gap_by_partition, landed.LANDING_GAP_BY_PARTITION_SQL),
    (landed.late_arrival_report, landed.LATE_ARRIVAL_REPORT_SQL),
    (topic.hot_account_share, topic.HOT_ACCOUNT_SHARE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES[:9], ids=[q.__name__ for q, _ in CASES[:9]])
def test_query_matches_sql_on_odd_rows(spark, data_root, query, sql):
    folder = f"{data_root}/odd"
    assert_same(query(spark, folder), folder, sql)


from txnguard.plans import gate_sql

GATE_CASES = [
    (inbound.gate_reason_per_row, gate_sql.GATE_REASON_PER_ROW_SQL),
    (inbound.gate_outcome_counts, gate_sql.GATE_OUTCOME_COUNTS_SQL),
    (inbound.gate_valid_events, gate_sql.GATE_VALID_EVENTS_SQL),
    (inbound.gate_rejected_events, gate_sql.GATE_REJECTED_EVENTS_SQL),
    (inbound.load_quality_summary, gate_sql.LOAD_QUALITY_SUMMARY_SQL),
    (inbound.reject_rate_by_source, gate_sql.REJECT_RATE_BY_SOURCE_SQL),
    (inbound.account_daily_totals, gate_sql.ACCOUNT_DAILY_TOTALS_SQL),
    (inbound.daily_type_status_totals, gate_sql.DAILY_TYPE_STATUS_TOTALS_SQL),
    (inbound.amount_bucket_histogram, gate_sql.AMOUNT_BUCKET_HISTOGRAM_SQL),
    (inbound.top_accounts_by_amount, gate_sql.TOP_ACCOUNTS_BY_AMOUNT_SQL),
    (inbound.top_rejected_values, gate_sql.TOP_REJECTED_VALUES_SQL),
    (inbound.check_event_ts_parse, gate_sql.CHECK_EVENT_TS_PARSE_SQL),
    (inbound.field_shape_profile, gate_sql.FIELD_SHAPE_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", GATE_CASES, ids=[q.__name__ for q, _ in GATE_CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_gate_matches_sql(spark, data_root, folder_name, query, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same(query(spark, folder), folder, sql)


LANDED_CASES = [
    (landed.gate_landed_history, gate_sql.LANDED_GATE_SQL),
    (landed.landed_outcome_counts, gate_sql.LANDED_OUTCOME_COUNTS_SQL),
    (inbound.account_amount_outliers, gate_sql.ACCOUNT_AMOUNT_OUTLIERS_SQL),
    (landed.dedupe_landed_history, gate_sql.DEDUPE_LANDED_HISTORY_SQL),
    (inbound.near_duplicate_groups, gate_sql.NEAR_DUPLICATE_GROUPS_SQL),
    (inbound.merge_batch_into_curated, gate_sql.MERGE_BATCH_INTO_CURATED_SQL),
]


@pytest.mark.parametrize("query,sql", LANDED_CASES, ids=[q.__name__ for q, _ in LANDED_CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_landed_and_derived_jobs_match_sql(spark, data_root, folder_name, query, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same(query(spark, folder), folder, sql)
