"""Large, repeatable synthetic events for testing, and the faults injected into them.

Rows come from ``spark.range`` and hashed draws, so generation is a narrow,
shuffle-free plan whose output does not depend on how it is split. The only
join attaches account ids from the customer-derived pool by a uniformly drawn
index, so no key is hot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard import schema as S
from txnguard.functions import draws as D
from txnguard.functions import payload as P
from txnguard.operators.ranking import rank_in_groups

FAULTS = ("dropped_field", "bad_status", "bad_amount_type")
BAD_STATUS = "CANCELLED"
BAD_AMOUNT = "Not a number"
DEFAULT_START = dt.datetime(2026, 3, 1)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def account_pool(customer: DataFrame) -> tuple[DataFrame, int]:
    """(pool_index, account_id) for every customer row, indexed 0.. in c_custkey order.

    The index is an exact rank over all customers from the range-partitioned
    ranking pass, so it is the same however the customer table is split and no
    task has to see the whole table.
    """
    keys = customer.select(F.lit(0).cast("string").alias("_pool"), "c_custkey")
    ranked = rank_in_groups(keys, "_pool", [F.col("c_custkey").asc()], out="_rank")
    pool = ranked.select(
        (F.col("_rank") - 1).alias("pool_index"),
        F.concat(F.lit("ACCT-"), (F.lit(10_000_000) + F.pmod(F.col("c_custkey"), F.lit(90_000_000))).cast("string")).alias(
            "account_id"
        ),
    )
    return pool, customer.count()


def generate_valid_events(
    spark: SparkSession,
    customer: DataFrame,
    n: int,
    seed: int = 42,
    start: dt.datetime = DEFAULT_START,
    step_micros: int = 500_000,
) -> DataFrame:
    """Exactly ``n`` valid events with row index ``i``; every row passes the gate.

    Categories and accounts are uniform, amounts uniform whole cents from 1.00
    to 5000.00, and event time grows with ``i`` from ``start`` (UTC if it has no zone).
    """
    if start.tzinfo is None:
        start = start.replace(tzinfo=dt.timezone.utc)
    pool, size = account_pool(customer)
    if size == 0:
        raise ValueError("the customer table is empty, so there is no account pool")
    i = F.col("i")
    base = spark.range(n).withColumnRenamed("id", "i").select(
        "i",
        D.uuid4_text(seed, i).alias("event_id"),
        D.pick(S.EVENT_TYPES, D.draw_int(seed, i, "event_type", len(S.EVENT_TYPES))).alias("event_type"),
        F.timestamp_micros(F.lit((start - EPOCH) // dt.timedelta(microseconds=1)) + i * step_micros).alias("event_ts"),
        D.pick(S.SOURCES, D.draw_int(seed, i, "source", len(S.SOURCES))).alias("source"),
        D.draw_int(seed, i, "account", size).alias("pool_index"),
        ((D.draw_int(seed, i, "amount", 499_901) + 100) / 100).cast(S.AMOUNT_TYPE).alias("amount"),
        D.pick(S.STATUSES, D.draw_int(seed, i, "status", len(S.STATUSES))).alias("status"),
    )
    return base.join(pool, on="pool_index").select(
        "i", "event_id", "event_type", "event_ts", "source", "account_id", "amount", "status"
    )


def as_text_events(events: DataFrame) -> DataFrame:
    """Generated events with amount and event time printed as text, ready for faults."""
    return events.withColumns({"amount": P.amount_text(F.col("amount")), "event_ts": P.iso_micros(F.col("event_ts"))})


def fault_drop_field(events: DataFrame, seed: int = 42) -> DataFrame:
    """Set one required field, chosen uniformly per row, to NULL and name it in ``dropped_field``."""
    pick = D.draw_int(seed, F.col("i"), "drop", len(S.REQUIRED_FIELDS))
    dropped = D.pick(S.REQUIRED_FIELDS, pick)
    out = events.withColumn("dropped_field", dropped)
    return out.withColumns({f: F.when(F.col("dropped_field") != f, F.col(f)) for f in S.REQUIRED_FIELDS})


def fault_bad_status(events: DataFrame) -> DataFrame:
    return events.withColumn("status", F.lit(BAD_STATUS))


def fault_bad_amount(events: DataFrame) -> DataFrame:
    return events.withColumn("amount", F.lit(BAD_AMOUNT))


def inject_faults(events: DataFrame, invalid_rate: float, seed: int = 42) -> DataFrame:
    """Corrupt each row with probability ``invalid_rate`` by one of three faults; label it in ``fault``."""
    if not 0.0 <= invalid_rate <= 1.0:
        raise ValueError("invalid_rate must lie in [0, 1]")
    i = F.col("i")
    corrupt = D.draw_unit(seed, i, "corrupt") < F.lit(invalid_rate)
    fault = F.when(corrupt, D.pick(FAULTS, D.draw_int(seed, i, "fault", len(FAULTS))))
    dropped = D.pick(S.REQUIRED_FIELDS, D.draw_int(seed, i, "drop", len(S.REQUIRED_FIELDS)))
    labelled = events.withColumn("fault", fault).withColumn("_drop", dropped)
    is_drop = F.coalesce(F.col("fault") == "dropped_field", F.lit(False))
    changes = {f: F.when(~(is_drop & (F.col("_drop") == f)), F.col(f)) for f in S.REQUIRED_FIELDS}
    changes["status"] = F.when(F.col("fault") == "bad_status", F.lit(BAD_STATUS)).otherwise(changes["status"])
    changes["amount"] = F.when(F.col("fault") == "bad_amount_type", F.lit(BAD_AMOUNT)).otherwise(changes["amount"])
    return labelled.withColumns(changes).select("i", *S.REQUIRED_FIELDS, "fault")


def encode_messages(faulted: DataFrame) -> DataFrame:
    """i, key, value and fault: one keyed JSON message per row.

    Clean rows carry schema_version '1.0' first; corrupted rows carry none and
    leave out a dropped field. Rows without an account id get a NULL key.
    """
    version = F.when(F.col("fault").isNull(), F.lit("1.0"))
    value = P.encode_event(version, *[F.col(f) for f in S.REQUIRED_FIELDS])
    return faulted.select(
        "i",
        P.utf8_bytes(F.col("account_id")).alias("key"),
        P.utf8_bytes(value).alias("value"),
        "fault",
    )
