"""Reports over accepted transactions: daily totals, rankings, spreads and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnguard import schema as S
from txnguard.functions import rules as R


def with_instant(valid: DataFrame, name: str = "instant") -> DataFrame:
    """Add the instant of the event-time text (standard cast, session time zone)."""
    return valid.withColumn(name, R.ts_value(F.col("event_ts")))


def exact_sum(c: str):
    return F.sum(F.col(c)).cast(S.TOTAL_TYPE)


def account_daily_totals(valid: DataFrame) -> DataFrame:
    rows = with_instant(valid).withColumn("day", F.to_date("instant"))
    return rows.groupBy("account_id", "day").agg(F.count(F.lit(1)).alias("events"), exact_sum("amount").alias("total_amount"))


def daily_type_status_totals(valid: DataFrame) -> DataFrame:
    rows = with_instant(valid).withColumn("day", F.to_date("instant"))
    return rows.groupBy("day", "event_type", "status").agg(
        F.count(F.lit(1)).alias("events"),
        exact_sum("amount").alias("total_amount"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


def top_accounts_by_amount(valid: DataFrame, k: int = 100) -> DataFrame:
    """Accounts ranked by accepted money; every account tied with the k-th is kept.

    The rank filter lets Spark keep only the top rows of each task before the
    single-partition sort, so the final sort sees about k rows per task.
    """
    totals = valid.groupBy("account_id").agg(exact_sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("events"))
    w = Window.orderBy(F.desc("total_amount"))
    return totals.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= k)


def whole_digits(amount) -> F.Column:
    """Digits of the whole part of a non-negative amount; 0.xx counts as one."""
    return F.length(F.floor(F.abs(amount)).cast("string")).cast("int")


def amount_bucket_histogram(valid: DataFrame) -> DataFrame:
    return valid.groupBy("event_type", whole_digits(F.col("amount")).alias("digits")).agg(
        F.count(F.lit(1)).alias("events"), exact_sum("amount").alias("total_amount")
    )


def amount_quartiles_by_type(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    agg = valid.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"), F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    return agg.select(
        "event_type", "events", *[F.col("_q")[i].cast(S.AMOUNT_TYPE).alias(n) for i, n in enumerate(["p25", "p50", "p75"])]
    )


def distinct_accounts_daily(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = messages.select(F.to_date("timestamp").alias("day"), F.col("key").cast("string").alias("k"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"), F.approx_count_distinct("k", rsd).cast("double").alias("accounts_est")
    )
