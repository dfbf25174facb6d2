"""Load each inbound file once, however often it is delivered, and keep a ledger of deliveries.

A delivery is all rows with the same load and source file. The ledger and the tables it
speaks of are committed together, so a run that breaks off can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnguard import schema as S
from txnguard.functions import rules as R
from txnguard.operators import gate as G
from txnguard.operators.lookup import attach
from txnguard.sources.sinks import write_split
from txnguard.sources.versions import TableSet, staged

DELIVERY = ["load_id", "source_file"]
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("accepted", T.LongType()),
        T.StructField("rejected", T.LongType()),
    ]
)


def new_deliveries(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deliveries that the ledger lacks, with their number of lines and ``action``.

    Of the deliveries of a file that was never loaded, that with the least load is 'loaded';
    all others are 'skipped'.
    """
    found = lines.groupBy(*DELIVERY).agg(F.count("*").alias("lines")).join(ledger, DELIVERY, "left_anti")
    loaded = ledger.where("action = 'loaded'").select("source_file", F.lit(True).alias("had")).distinct()
    first = found.groupBy("source_file").agg(F.min("load_id").alias("first"))
    to_load = F.col("had").isNull() & (F.col("load_id") == F.col("first"))
    return found.join(first, "source_file").join(loaded, "source_file", "left").select(
        *DELIVERY, F.when(to_load, "loaded").otherwise("skipped").alias("action"), "lines"
    )


def _known_ids(tables: TableSet) -> DataFrame | None:
    """Event ids of all lines loaded before."""
    if not tables.exists():
        return None
    ids = tables.read("accepted").select("event_id").union(tables.read("rejected").select("event_id"))
    return ids.where(R.id_ok(F.col("event_id"))).distinct()


def _repeats_of_earlier_loads(gated: DataFrame, known: DataFrame) -> DataFrame:
    """Reject accepted lines whose event id was loaded before."""
    code, _, detail = R.duplicate_rule(F.lit(True))
    found = attach(gated, known.withColumn("_known", F.lit(True)), ["event_id"], how="left")
    repeats = F.col("reason_code").isNull() & F.col("_known").isNotNull()
    return found.withColumns(
        {
            "reason_code": F.when(repeats, code).otherwise(F.col("reason_code")),
            "reason_detail": F.when(repeats, detail).otherwise(F.col("reason_detail")),
        }
    ).drop("_known")


def load_once(lines: DataFrame, tables: TableSet, ties: list[str]) -> DataFrame:
    """Gate the lines of deliveries not seen before, add them to ``tables``, and return the whole ledger.

    ``tables`` has the tables ``accepted``, ``rejected`` (with both reason columns) and
    ``ledger``. Lines of skipped deliveries take no part. Of lines with the same event id
    the first of this run counts (event time, then ``ties``), unless an earlier run loaded one.
    A run that finds nothing new writes nothing.
    """
    ledger = tables.read("ledger", LEDGER_SCHEMA)
    with staged(new_deliveries(lines, ledger), "deliveries") as deliveries:
        if deliveries.isEmpty():
            return ledger
        # One row for each file: attach() keeps the lines of a large file spread.
        loaded = attach(lines, deliveries.where("action = 'loaded'").select(*DELIVERY), DELIVERY)
        gated = G.annotate(loaded, tie_break=ties, unique_order=True)
        known = _known_ids(tables)
        if known is not None:
            gated = _repeats_of_earlier_loads(gated, known)
        gated = gated.drop(*(c for c in ties if c.startswith("_")))
        with tables.append() as new:
            write_split(gated, f"{new}/accepted", f"{new}/rejected")
            spark = lines.sparkSession
            accepted, rejected = (
                spark.read.parquet(f"{new}/{t}").groupBy(*DELIVERY).agg(F.count("*").alias(t)) for t in ("accepted", "rejected")
            )
            counted = deliveries.join(accepted, DELIVERY, "left").join(rejected, DELIVERY, "left").fillna(0, ["accepted", "rejected"])
            counted.select(*(F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA)).write.parquet(f"{new}/ledger")
    return tables.read("ledger", LEDGER_SCHEMA)


def recover_blocked(annotated: DataFrame, raw_time: str = "event_ts", ties: tuple[str, ...] = ("load_id", "line_no")) -> DataFrame:
    """For each event id without a valid row, its first row that is only a duplicate, as an accepted row.

    ``annotated`` is the gate's result. ``blocked_by`` is the reason of the id's very first row,
    the faulty one that the good row came after. One aggregate finds both rows of every id.
    """
    order = F.struct(F.col(raw_time).isNull().alias("none"), raw_time, *ties)
    good = F.col("reason_code") == S.DUPLICATE_EVENT_ID
    row = F.struct(*(c for c in annotated.columns if not c.startswith("reason_")))
    # Of equal lines at one place the first is no duplicate, so its reason sorts before the duplicate's.
    first = F.struct(order.alias("place"), good.alias("repeated"), F.col("reason_code").alias("code"))
    ids = (
        annotated.where(R.id_ok(F.col("event_id")))
        .groupBy(F.col("event_id").alias("_id"))
        .agg(
            F.count_if(F.col("reason_code").isNull()).alias("valid"),
            F.min(first).alias("first"),
            F.min(F.when(good, F.struct(order.alias("place"), row.alias("row")))).alias("good"),
        )
    )
    blocked = ids.where((F.col("valid") == 0) & F.col("good").isNotNull())
    rows = blocked.select("good.row.*", F.col("first.code").alias("blocked_by"))
    return rows.withColumn("amount", F.col("amount").cast("string").try_cast(S.AMOUNT_TYPE))
