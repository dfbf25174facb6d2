"""One gate over inputs of different kinds, with one order of duplicates for all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard import schema as S
from txnguard.functions import rules as R
from txnguard.operators import gate as G
from txnguard.operators.duplicates import flag_later_rows

EVENT_COLUMNS = ["event_id", "event_type", "event_ts", "source", "account_id", "amount", "status", "schema_version"]


def gate_together(inputs: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Clean and judge several inputs as one set.

    ``inputs`` maps each origin to its rows and the columns (whole numbers) that place a row
    in it; they must single out every row. Of rows with the same event id, whatever their
    origin, the first counts: by the instant of the event time (NULL last), then by origin in
    the order given, then by place.

    Returns the eight event fields, cleaned (times typed, amounts as text), ``origin``,
    ``place`` and both reason columns.
    """
    parts = []
    for i, (origin, (rows, place)) in enumerate(inputs.items()):
        typed = dict(rows.dtypes)["event_ts"] == "timestamp"
        checked = G.annotate(rows, duplicates=False)
        at = F.col("event_ts") if typed else R.ts_value(F.col("event_ts"))
        parts.append(
            checked.select(
                *(at.alias(c) if c == "event_ts" else F.col(c).cast("string").alias(c) for c in EVENT_COLUMNS),
                F.lit(origin).alias("origin"),
                F.array(F.lit(i).cast("long"), *(F.col(c).cast("long") for c in place)).alias("place"),
                "reason_code",
                "reason_detail",
            )
        )
    rows = reduce(DataFrame.unionByName, parts)
    flagged = flag_later_rows(
        rows,
        key=F.col("event_id"),
        order=[F.col("event_ts"), F.col("place")],
        rankable=R.id_ok(F.col("event_id")),
        unique_order=True,
        flag=G.DUP_FLAG,
    )
    code, repeated, detail = R.duplicate_rule(F.col(G.DUP_FLAG))
    return flagged.withColumns(
        {
            "reason_code": F.coalesce("reason_code", F.when(repeated, F.lit(code))),
            "reason_detail": F.coalesce("reason_detail", F.when(repeated, detail)),
        }
    ).drop(G.DUP_FLAG)


def control_totals(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows of each origin and outcome, and the exact total of accepted amounts."""
    rows = accepted.select("origin", F.lit("VALID").alias("outcome"), "amount").union(
        rejected.select("origin", "reason_code", F.lit(None).cast(S.AMOUNT_TYPE))
    )
    return rows.groupBy("origin", "outcome").agg(F.count("*").alias("n"), F.sum("amount").cast(S.TOTAL_TYPE).alias("amount_total"))
