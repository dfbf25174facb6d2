"""What the gate accepted at every landing run, from one pass over the history.

A run judges all rows landed up to the end of its day. A row that breaks no other rule is
accepted from the day it lands until a row lands that has the same event id and comes
before it. So one span of days for each row answers for all runs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnguard.functions import rules as R
from txnguard.operators import gate as G
from txnguard.operators.ranking import least_before

REPORT_SCHEMA = "run_date date, landed long, rejected long, reject_share double, curated long"


def accepted_runs(landed: DataFrame, ties: list[str], time: str = "kafka_timestamp") -> DataFrame:
    """Every landed row, cleaned, with ``run_date`` (its day), ``breaks_rule`` and ``until``.

    ``until`` is the first day on which a row with the same event id and an earlier place in the
    gate's order (event time, NULL last, then ``ties``) has landed; NULL where none has.
    """
    checked = G.annotate(landed, duplicates=False).withColumns(
        {
            "run_date": F.to_date(time),
            "breaks_rule": F.col("reason_code").isNotNull(),
            # Rows without a usable id break a rule anyway; each gets a key of its own.
            "_id": F.when(R.id_ok(F.col("event_id")), F.col("event_id")).otherwise(F.xxhash64(*ties).cast("string")),
        }
    )
    order = [F.asc_nulls_last("event_ts"), *(F.asc(c) for c in ties)]
    return least_before(checked, "_id", order, "run_date", out="until").drop("_id", "reason_code", "reason_detail")


def _accepted_on_landing():
    return ~F.col("breaks_rule") & (F.col("until").isNull() | (F.col("until") > F.col("run_date")))


def run_report(runs: DataFrame) -> DataFrame:
    """Rows landed, those of them rejected, their share, and all rows accepted, at every run."""
    accepted = _accepted_on_landing()
    landed = runs.groupBy("run_date").agg(F.count("*").alias("landed"), F.count_if(accepted).alias("joined"))
    left = runs.where(accepted & F.col("until").isNotNull()).groupBy(F.col("until").alias("run_date")).agg(F.count("*").alias("left"))
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)  # one row for each day
    rejected = F.col("landed") - F.col("joined")
    return landed.join(left, "run_date", "left").select(
        "run_date",
        "landed",
        rejected.alias("rejected"),
        (rejected / F.col("landed")).alias("reject_share"),
        F.sum(F.col("joined") - F.coalesce("left", F.lit(0))).over(so_far).alias("curated"),
    )


def write_snapshots(runs: DataFrame, path: str, run_dates: list[date] | None = None) -> None:
    """Store the rows that each run accepts under ``run_date=<day>``; other days' snapshots stay as they are.

    ``run_dates`` names the runs to store, all by default.
    """
    days = sorted(r.run_date for r in runs.select("run_date").distinct().collect())  # one row for each day
    days = [d for d in days if run_dates is None or d in run_dates]
    if not days:
        return
    day = F.explode(
        F.filter(
            F.array(*map(F.lit, days)),
            lambda d: (d >= F.col("run_date")) & (F.col("until").isNull() | (d < F.col("until"))),
        )
    )
    rows = runs.where(_accepted_on_landing()).withColumn("_run", day)
    rows = rows.withColumns({"run_date": F.col("_run"), "reason_code": F.lit(None), "reason_detail": F.lit(None)})
    accepted = G.valid_from_annotated(rows.drop("_run", "until", "breaks_rule"))
    # Rebalancing gives each day its own files and splits large days.
    accepted = accepted.hint("rebalance", "run_date")
    accepted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)
