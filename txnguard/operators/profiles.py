"""Profiles of inbound lines: per-row checks, field shapes, repeated ids and loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnguard import schema as S
from txnguard.functions import normalize as N
from txnguard.functions import rules as R

LINE = ["load_id", "line_no"]


def check_event_ids(batch: DataFrame) -> DataFrame:
    trimmed = N.trim_spaces(F.col("event_id"))
    return batch.select(*LINE, trimmed.alias("event_id"), R.id_ok(trimmed).alias("id_ok"))


def check_event_times(batch: DataFrame) -> DataFrame:
    value = R.ts_value(F.col("event_ts"))
    return batch.select(*LINE, "event_ts", value.alias("ts_value"), value.isNotNull().alias("ts_ok"))


def check_amounts(batch: DataFrame) -> DataFrame:
    clean = N.clean_amount(F.col("amount"))
    value = R.amount_value(clean)
    return batch.select(*LINE, clean.alias("amount_clean"), value.isNotNull().alias("amount_ok"), value.alias("amount_value"))


def check_domains(batch: DataFrame) -> DataFrame:
    return batch.select(
        *LINE,
        R.type_ok(N.fold_lower(F.col("event_type"))).alias("type_ok"),
        R.source_ok(N.fold_lower(F.col("source"))).alias("source_ok"),
        R.status_ok(N.fold_upper(F.col("status"))).alias("status_ok"),
    )


def first_missing(batch: DataFrame) -> DataFrame:
    cleaned = batch.withColumns(N.cleaned_columns(batch.columns))
    missing = R.first_missing_field()
    return cleaned.select(*LINE, missing.alias("missing_field"), missing.isNotNull().alias("is_missing"))


def missing_field_profile(batch: DataFrame) -> DataFrame:
    """Per required field: NULL rows, blank rows and all rows, from one aggregation."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for f in S.REQUIRED_FIELDS:
        c = F.col(f)
        aggs.append(F.count(F.when(c.isNull(), True)).alias(f"{f}__null"))
        aggs.append(F.count(F.when(c.isNotNull() & (F.trim(c) == ""), True)).alias(f"{f}__blank"))
    wide = batch.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.col(f"{f}__null").alias("null_rows"),
                    F.col(f"{f}__blank").alias("blank_rows"),
                )
                for f in S.REQUIRED_FIELDS
            ]
        )
    )
    return wide.select(rows.alias("r"), "total_rows").select("r.field", "r.null_rows", "r.blank_rows", "total_rows")


def digit_shape(c: Column) -> Column:
    """The text with every ASCII digit replaced by '9'."""
    return F.translate(c, "0123456789", "9999999999")


def field_shape_profile(batch: DataFrame) -> DataFrame:
    """Rows and passing rows per written form of event time and amount, in one scan."""
    ts_ok = R.ts_ok(F.col("event_ts"))
    amount_ok = R.amount_ok(N.clean_amount(F.col("amount")))
    pairs = F.array(
        F.struct(F.lit("event_ts").alias("field"), digit_shape(F.col("event_ts")).alias("shape"), ts_ok.alias("ok")),
        F.struct(F.lit("amount").alias("field"), digit_shape(F.col("amount")).alias("shape"), amount_ok.alias("ok")),
    )
    return (
        batch.select(F.explode(pairs).alias("p"))
        .groupBy("p.field", "p.shape")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("p.ok"), True)).alias("ok_rows"))
    )


def _trimmed_ids(batch: DataFrame) -> DataFrame:
    trimmed = N.trim_spaces(F.col("event_id"))
    return batch.withColumn("_id", trimmed).filter(F.col("_id").isNotNull() & (F.col("_id") != ""))


def duplicate_id_report(batch: DataFrame) -> DataFrame:
    agg = _trimmed_ids(batch).groupBy(F.col("_id").alias("event_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("load_id").alias("loads"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    return agg.filter(F.col("lines") >= 2)


def case_variant_ids(batch: DataFrame) -> DataFrame:
    agg = _trimmed_ids(batch).groupBy(F.lower("_id").alias("id_lower")).agg(
        F.count_distinct("_id").cast("int").alias("spellings"), F.count(F.lit(1)).alias("lines")
    )
    return agg.filter(F.col("spellings") >= 2)


def redelivered_files(batch: DataFrame) -> DataFrame:
    agg = batch.groupBy("source_file").agg(
        F.count_distinct("load_id").alias("loads"), F.count(F.lit(1)).alias("lines"), F.min("load_id").alias("first_load")
    )
    return agg.filter(F.col("loads") >= 2)


def load_quality(annotated: DataFrame) -> DataFrame:
    """Per load: first file name, lines, valid, rejected, duplicates and reject share."""
    code = F.col("reason_code")
    agg = annotated.groupBy("load_id").agg(
        F.min("source_file").alias("source_file"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(code.isNull(), True)).alias("valid"),
        F.count(code).alias("rejected"),
        F.count(F.when(code == S.DUPLICATE_EVENT_ID, True)).alias("duplicates"),
    )
    return agg.withColumn("reject_share", F.col("rejected") / F.col("lines"))


def reject_rate_by_source(annotated: DataFrame) -> DataFrame:
    agg = annotated.groupBy("source").agg(F.count(F.lit(1)).alias("lines"), F.count("reason_code").alias("rejected"))
    return agg.withColumn("reject_share", F.col("rejected") / F.col("lines"))


# The field each format or domain reason names.
REASON_FIELD = {
    S.INVALID_EVENT_ID: "event_id",
    S.INVALID_EVENT_TS: "event_ts",
    S.INVALID_AMOUNT: "amount",
    S.INVALID_EVENT_TYPE: "event_type",
    S.INVALID_SOURCE: "source",
    S.INVALID_STATUS: "status",
}


def top_rejected_values(annotated: DataFrame, top: int = 10) -> DataFrame:
    """Per format or domain reason, the most frequent offending values (ties by value)."""
    value = None
    for code, field in REASON_FIELD.items():
        expr = F.col(field).cast("string")
        value = F.when(F.col("reason_code") == code, expr) if value is None else value.when(F.col("reason_code") == code, expr)
    counts = (
        annotated.filter(F.col("reason_code").isin(*REASON_FIELD))
        .groupBy("reason_code", value.alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("reason_code").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)


def sample_rejects(rejected: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """Up to ``k`` rejects per reason, drawn uniformly without replacement.

    Each row gets a pseudo-random score from a hash of the seed and the whole
    row; the k least scores per reason win. Rows should differ (by their place in a
    file, say), since equal rows share a score and are drawn together. Spark applies the
    limit on the map side before the shuffle, so at most k rows per reason and
    task cross the network.
    """
    cols = rejected.columns
    scored = rejected.withColumn("_score", F.xxhash64(F.lit(seed), F.lit("sample"), *[F.col(c) for c in cols]))
    w = Window.partitionBy("reason_code").orderBy("_score")
    return scored.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= k).select(*cols)
