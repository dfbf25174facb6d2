"""Anomaly reports: repeated submissions, unusual amounts and reject spikes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnguard.functions import rules as R
from txnguard.operators.lookup import attach
from txnguard.operators.sessions import link_runs


def near_duplicate_groups(valid: DataFrame, max_gap_seconds: int = 60, partitions: int | None = None) -> DataFrame:
    """Accepted rows that look like one payment sent repeatedly under new ids.

    Rows with the same account, type and amount are linked when their instants
    are at most ``max_gap_seconds`` apart; groups are the connected components,
    i.e. runs on the time line with no larger gap. Runs come from a
    range-partitioned pass (no busy key lands in one task); group id and size
    come from a partial aggregate over run ids joined back.
    """
    rows = valid.select("event_id", "account_id", "event_type", "amount", R.ts_value(F.col("event_ts")).alias("_t"))
    runs = link_runs(rows, ["account_id", "event_type", "amount"], "_t", "event_id", max_gap_seconds, partitions)
    stats = runs.groupBy("_run_id").agg(F.min("event_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    groups = stats.filter(F.col("group_size") >= 2)
    grouped = attach(runs.select("event_id", "_run_id"), groups, ["_run_id"])
    return grouped.select("event_id", "group_id", "group_size")


def _median_from_counts(counts: DataFrame, group: str, value: str, weight: str) -> DataFrame:
    """Exact median per group from (group, value, weight) rows; even counts average the two middles.

    Decimal values stay exact: the mean of two middles is a decimal division by two.

    Works on distinct values with their counts, so a hot group costs as much
    as its number of distinct values, not its number of rows.
    """
    ordered = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(group)
    cum = counts.withColumn("_cum", F.sum(weight).over(ordered)).withColumn("_n", F.sum(weight).over(total))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    prev = F.col("_cum") - F.col(weight)

    def at(k: Column) -> Column:
        return F.max(F.when((prev < k) & (k <= F.col("_cum")), F.col(value)))

    return cum.groupBy(group).agg(
        F.first("_n").alias("n"), ((at(lo) + at(hi)) / 2).alias("median")
    )


def robust_fit(history: DataFrame, group: str = "account_id", value: str = "amount", min_rows: int = 20) -> DataFrame:
    """Per group with at least ``min_rows`` rows: median m, median absolute deviation d and row count n."""
    counts = history.groupBy(group, value).agg(F.count(F.lit(1)).alias("_w"))
    med = _median_from_counts(counts, group, value, "_w").filter(F.col("n") >= min_rows)
    dev = (
        counts.join(med.select(group, "median"), on=group)
        .select(group, F.abs(F.col(value) - F.col("median")).alias("_dev"), "_w")
        .groupBy(group, "_dev")
        .agg(F.sum("_w").alias("_w"))
    )
    mad = _median_from_counts(dev, group, "_dev", "_w")
    return med.join(mad.select(group, F.col("median").alias("d")), on=group).select(
        group, F.col("median").cast("double").alias("m"), F.col("d").cast("double").alias("d"), "n"
    )


def amount_outliers(history_valid: DataFrame, new_valid: DataFrame, min_rows: int = 20, cutoff: float = 3.5) -> DataFrame:
    """New accepted rows whose robust z-score against their account's history exceeds ``cutoff``."""
    fit = robust_fit(history_valid.select("account_id", "amount"), min_rows=min_rows).filter(F.col("d") > 0)
    scored = attach(new_valid.select("event_id", "account_id", "amount"), fit.drop("n"), ["account_id"])
    z = F.abs(F.col("amount").cast("double") - F.col("m")) / (F.lit(1.4826) * F.col("d"))
    return scored.select("event_id", "account_id", "amount", "m", "d", z.alias("z")).filter(F.col("z") > cutoff)


def reject_spikes(
    annotated: DataFrame,
    time_col: str = "timestamp",
    lookback_hours: int = 24,
    min_hours: int = 6,
    min_messages: int = 20,
    sigmas: float = 3.0,
) -> DataFrame:
    """Source-hours whose reject share exceeds the mean plus ``sigmas`` deviations of the previous day."""
    hourly = annotated.groupBy("source", F.date_trunc("hour", F.col(time_col)).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.count("reason_code").alias("rejected")
    )
    hourly = hourly.withColumn("share", F.col("rejected") / F.col("messages"))
    secs = F.unix_seconds("hour")
    w = Window.partitionBy("source").orderBy(secs).rangeBetween(-lookback_hours * 3600, -1)
    with_base = hourly.select(
        "*",
        F.avg("share").over(w).alias("baseline_mean"),
        F.stddev_pop("share").over(w).alias("baseline_sd"),
        F.count(F.lit(1)).over(w).alias("_hours"),
    )
    return with_base.filter(
        (F.col("_hours") >= min_hours)
        & (F.col("messages") >= min_messages)
        & (F.col("share") > F.col("baseline_mean") + sigmas * F.col("baseline_sd"))
    ).select("source", "hour", "messages", "rejected", "share", "baseline_mean", "baseline_sd")
