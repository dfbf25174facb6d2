"""The quality gate: clean a batch, apply the ordered rules, split it in two.

``annotate`` is the core: one projection cleans the fields, one skew-safe
duplicate pass marks later copies of an event id, and one CASE chain gives
every row the code and message of its first failing rule. ``valid_events``
and ``rejected_events`` are two filters over that same lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard import schema as S
from txnguard.functions import rules as R
from txnguard.functions.normalize import cleaned_columns
from txnguard.operators.duplicates import flag_later_rows

DUP_FLAG = "_is_duplicate"


class GateInputError(ValueError):
    """The input lacks required columns or carries a column the gate writes."""


def check_gate_input(df: DataFrame) -> None:
    """Fail early, naming the columns, before any work is planned."""
    missing = [c for c in S.REQUIRED_FIELDS if c not in df.columns]
    if missing:
        raise GateInputError(f"missing required columns: {', '.join(missing)}")
    reserved = [c for c in S.RESERVED_COLUMNS if c in df.columns]
    if reserved:
        raise GateInputError(f"input carries reserved columns: {', '.join(reserved)}")


def normalize_events(df: DataFrame) -> DataFrame:
    """Clean ids, categories and amount text in place; other columns untouched."""
    return df.withColumns(cleaned_columns(df.columns))


def _cleaned_and_flagged(df: DataFrame, tie_break: list[str] | None, unique_order: bool) -> DataFrame:
    """Cleaned rows with ``DUP_FLAG``: whether an earlier row has the same event id."""
    return flag_later_rows(
        normalize_events(df),
        key=F.col("event_id"),
        order=[F.col("event_ts")] + [F.col(c) for c in (tie_break or [])],
        rankable=R.id_ok(F.col("event_id")),
        unique_order=unique_order,
        flag=DUP_FLAG,
    )


def annotate(
    df: DataFrame,
    tie_break: list[str] | None = None,
    unique_order: bool = False,
    precision: int = S.AMOUNT_PRECISION,
    duplicates: bool = True,
    allowed: dict[str, tuple[str, ...]] | None = None,
) -> DataFrame:
    """Clean ``df`` and add ``reason_code`` and ``reason_detail`` (NULL when valid).

    Duplicates share a non-NULL cleaned event id; rows are ordered by
    ``event_ts`` as given (text sorts by bytes, timestamps by time; NULL last),
    then by the ``tie_break`` columns. Invalid rows count as earlier rows. Set
    ``unique_order`` when event time and ties single out every row. Without
    ``duplicates`` only the seven per-row rules run, as on a stream. ``allowed``
    replaces the lists of allowed values.
    """
    check_gate_input(df)
    columns = df.columns
    rules = R.row_rules(precision, allowed)
    if duplicates:
        cleaned = _cleaned_and_flagged(df, tie_break, unique_order)
        rules = rules + [R.duplicate_rule(F.col(DUP_FLAG))]
    else:
        cleaned = normalize_events(df)
    reason = R.first_reason(rules)
    return cleaned.withColumn("_reason", reason).select(
        *columns,
        F.col("_reason.code").alias("reason_code"),
        F.col("_reason.detail").alias("reason_detail"),
    )


def compare_outcomes(
    df: DataFrame, lists: dict[str, dict[str, tuple[str, ...]] | None], tie_break: list[str] | None = None, unique_order: bool = False
) -> DataFrame:
    """The outcome of every row under several lists of allowed values, one column for each entry of ``lists``.

    Rows are cleaned and searched for duplicates once: which row of an id comes first does
    not depend on the lists.
    """
    check_gate_input(df)
    flagged = _cleaned_and_flagged(df, tie_break, unique_order)
    last = R.duplicate_rule(F.col(DUP_FLAG))
    return flagged.select(
        *(outcome(R.first_reason([*R.row_rules(allowed=allowed), last])["code"]).alias(name) for name, allowed in lists.items())
    )


def valid_from_annotated(annotated: DataFrame, precision: int = S.AMOUNT_PRECISION) -> DataFrame:
    """Rows without a reason, reason columns dropped, amount as an exact decimal."""
    return (
        annotated.filter(F.col("reason_code").isNull())
        .drop("reason_code", "reason_detail")
        .withColumn("amount", F.col("amount").cast("string").try_cast(f"decimal({precision},2)"))
    )


def rejected_from_annotated(annotated: DataFrame) -> DataFrame:
    """Rows with a reason, both reason columns last."""
    return annotated.filter(F.col("reason_code").isNotNull())


def quality_gate(df: DataFrame, **kwargs) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (valid, rejected) over one annotated lineage."""
    annotated = annotate(df, **kwargs)
    return valid_from_annotated(annotated, kwargs.get("precision", S.AMOUNT_PRECISION)), rejected_from_annotated(
        annotated
    )


def outcome(reason_code: Column) -> Column:
    """'VALID' for rows without a reason, else the reason code."""
    return F.coalesce(reason_code, F.lit("VALID"))


def outcome_counts(annotated: DataFrame) -> DataFrame:
    """One row per outcome that occurs, with its row count."""
    return annotated.groupBy(outcome(F.col("reason_code")).alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
