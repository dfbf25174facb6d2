from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import batch, event
from txnguard.operators import gate as G
from txnguard.operators.gate import GateInputError

TIES = ["load_id", "line_no"]


def run(spark, rows):
    annotated = G.annotate(batch(spark, rows), tie_break=TIES)
    return {r.line_no: r for r in annotated.collect()}


def codes(spark, rows):
    return {k: r.reason_code for k, r in run(spark, rows).items()}


def test_missing_and_empty_required_fields(spark):
    got = codes(spark, [event(1), event(2, account_id=None), event(3, account_id=""), event(4, amount=None)])
    assert got == {1: None, 2: "MISSING_REQUIRED_FIELD", 3: "MISSING_REQUIRED_FIELD", 4: "MISSING_REQUIRED_FIELD"}


def test_unknown_type_and_source(spark):
    got = codes(spark, [event(1, event_type="unknown_type"), event(2, source="unknown_source"), event(3)])
    assert got == {1: "INVALID_EVENT_TYPE", 2: "INVALID_SOURCE", 3: None}


def test_repeated_id_keeps_the_earliest(spark):
    same = "22222222-2222-2222-2222-222222222222"
    got = run(
        spark,
        [event(2, event_id=same, event_ts="2026-01-01T00:00:01Z"), event(1, event_id=same)],
    )
    assert got[1].reason_code is None
    assert got[2].reason_code == "DUPLICATE_EVENT_ID"
    assert got[2].reason_detail == f"duplicate event_id: {same}"


def test_format_rules(spark):
    got = codes(
        spark,
        [
            event(1, event_id="evt-1"),
            event(2, event_ts="not-a-timestamp"),
            event(3, amount="12.345"),
            event(4, status="COMPLETE"),
            event(5, amount="$1,000.00"),
        ],
    )
    assert got == {1: "INVALID_EVENT_ID", 2: "INVALID_EVENT_TS", 3: "INVALID_AMOUNT", 4: "INVALID_STATUS", 5: None}


def test_cleaning_gives_typed_valid_row(spark):
    rows = [
        event(
            1,
            event_id="  33333333-3333-3333-3333-333333333333 ",
            event_type=" DePoSiT ",
            source=" ATM",
            account_id="  acct-9 ",
            amount=" $1,000.00 ",
            status=" posted ",
        )
    ]
    valid, rejected = G.quality_gate(batch(spark, rows), tie_break=TIES)
    assert rejected.count() == 0
    r = valid.collect()[0]
    assert (r.event_id, r.event_type, r.source, r.account_id, r.status) == (
        "33333333-3333-3333-3333-333333333333",
        "deposit",
        "atm",
        "acct-9",
        "POSTED",
    )
    assert r.amount == Decimal("1000.00")
    assert "reason_code" not in valid.columns and dict(valid.dtypes)["amount"] == "decimal(10,2)"


def test_amount_padding(spark):
    valid, _ = G.quality_gate(batch(spark, [event(1, amount="1234"), event(2, amount="1234.5")]), tie_break=TIES)
    assert sorted(r.amount for r in valid.collect()) == [Decimal("1234.00"), Decimal("1234.50")]


def test_rule_priority_and_details(spark):
    got = run(
        spark,
        [
            event(1, event_id="bad", event_ts=None),
            event(2, source="kiosk", amount="Not a number"),
            event(3, event_ts="   ", status="nope"),
            event(4, event_type="refund", status="nope"),
        ],
    )
    assert (got[1].reason_code, got[1].reason_detail) == ("MISSING_REQUIRED_FIELD", "missing field: event_ts")
    assert (got[2].reason_code, got[2].reason_detail) == ("INVALID_AMOUNT", "invalid amount: Not a number")
    assert got[3].reason_detail == "missing field: event_ts"
    assert (got[4].reason_code, got[4].reason_detail) == ("INVALID_EVENT_TYPE", "invalid event_type: refund")


def test_amount_that_overflows_the_output_type_is_rejected(spark):
    got = codes(spark, [event(1, amount="100000000.00"), event(2, amount="99999999.99")])
    assert got == {1: "INVALID_AMOUNT", 2: None}


@pytest.mark.parametrize(
    "amount,ok",
    [("1,2,3", True), ("007", True), (".5", False), ("5.", False), ("$ 5", False), ("$$5", False), ("+5", False),
     ("-5.00", False), ("1e3", False), ("0.00", True), ("12.34\n", False), ("１２.００", False)],
)
def test_amount_forms(spark, amount, ok):
    got = codes(spark, [event(1, amount=amount)])[1]
    assert (got is None) == ok


def test_lone_currency_signs_count_as_missing(spark):
    got = run(spark, [event(1, amount="$"), event(2, amount=",")])
    assert got[1].reason_detail == "missing field: amount" and got[2].reason_detail == "missing field: amount"


def test_tab_is_not_missing_and_final_newline_fails_the_id(spark):
    got = run(spark, [event(1, account_id="\t"), event(2, event_id="11111111-1111-1111-1111-111111111111\n")])
    assert got[1].reason_code is None
    assert got[2].reason_code == "INVALID_EVENT_ID"


def test_earliest_copy_invalid_leaves_no_valid_row(spark):
    same = "44444444-4444-4444-4444-444444444444"
    got = codes(
        spark,
        [event(1, event_id=same, status="BAD"), event(2, event_id=same, event_ts="2026-01-02T00:00:00Z")],
    )
    assert got == {1: "INVALID_STATUS", 2: "DUPLICATE_EVENT_ID"}


def test_ties_broken_by_named_columns_and_copies_split(spark):
    same = "55555555-5555-5555-5555-555555555555"
    rows = [event(3, event_id=same), event(2, event_id=same), event(2, event_id=same)]
    annotated = G.annotate(batch(spark, rows), tie_break=TIES).collect()
    firsts = [r for r in annotated if r.reason_code is None]
    assert len(firsts) == 1 and firsts[0].line_no == 2
    assert sum(r.reason_code == "DUPLICATE_EVENT_ID" for r in annotated) == 2


def test_ids_differing_in_case_are_distinct(spark):
    got = codes(spark, [event(1, event_id="aaaaaaaa-1111-1111-1111-111111111111"), event(2, event_id="AAAAAAAA-1111-1111-1111-111111111111")])
    assert got == {1: None, 2: None}


def test_missing_and_reserved_columns_fail_early(spark):
    df = batch(spark, [event(1)])
    with pytest.raises(GateInputError, match="status"):
        G.annotate(df.drop("status"))
    with pytest.raises(GateInputError, match="reason_code"):
        G.annotate(df.withColumn("reason_code", F.lit("x")))


def test_outcome_counts_sum_to_input(spark):
    rows = [event(i, amount="1.00" if i % 3 else "x") for i in range(1, 40)]
    counts = G.outcome_counts(G.annotate(batch(spark, rows), tie_break=TIES)).collect()
    assert sum(r.n for r in counts) == 39


def test_duplicates_order_by_event_time_text_not_instant(spark):
    same = "66666666-6666-6666-6666-666666666666"
    # '...01:00:00+02:00' is earlier in time but sorts later as text than '...00:30:00Z'.
    got = codes(spark, [event(1, event_id=same, event_ts="2026-01-01T01:00:00+02:00"),
                        event(2, event_id=same, event_ts="2026-01-01T00:30:00Z")])
    assert got == {1: "DUPLICATE_EVENT_ID", 2: None}


def test_typed_numbers_are_judged_by_their_text(spark):
    rows = [("77777777-7777-7777-7777-77777777777%d" % i, "deposit", "2026-01-01", "atm", "a", amount, "POSTED", 1, i)
            for i, amount in enumerate([1e7, 12.5, 3.0])]
    df = spark.createDataFrame(
        rows,
        "event_id string, event_type string, event_ts string, source string, account_id string, amount double, "
        "status string, load_id long, line_no long",
    )
    got = {r.line_no: (r.amount, r.reason_code) for r in G.annotate(df, tie_break=TIES).collect()}
    assert got[0] == ("1.0E7", "INVALID_AMOUNT")
    assert got[1] == ("12.50", None)
    assert got[2] == ("3.00", None)


@pytest.mark.parametrize(
    "ts,ok",
    [("2026", True), ("2026-03", True), ("2026-03-04", True), ("2026-03-04 05:06:07", True),
     ("2026-03-04T05:06:07.123+01:00", True), (" 2026-03-04T05:06:07Z\n", True), ("1772323200", False),
     ("03/04/2026", False), ("2026-13-01", False), ("not-a-timestamp", False)],
)
def test_event_time_forms(spark, ts, ok):
    assert (codes(spark, [event(1, event_ts=ts)])[1] is None) == ok
