"""Synthetic test data: valid events from the customer table, faults, and keyed messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.operators import gate as G
from txnguard.operators import generate as GEN
from txnguard.session import use_utc
from txnguard.sources.batch import read_table
from txnguard.sources.topic import write_to_topic

# Default size: one event per customer row times this factor, so the job grows with the table.
EVENTS_PER_CUSTOMER = 10
DEFAULT_RATE = 0.2
DEFAULT_SEED = 42


def customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table, whose rows form the account pool."""
    use_utc(spark)
    return read_table(spark, folder, "customer")


def _size(c: DataFrame, n: int | None) -> int:
    return n if n is not None else EVENTS_PER_CUSTOMER * c.count()


def generate_valid_events(
    spark: SparkSession, folder: str, n: int | None = None, seed: int = DEFAULT_SEED, start: dt.datetime = GEN.DEFAULT_START
) -> DataFrame:
    """``n`` valid generated events (default: ten per customer) with a repeatable seed and start time."""
    c = customers(spark, folder)
    return GEN.generate_valid_events(spark, c, _size(c, n), seed=seed, start=start)


def text_events(
    spark: SparkSession, folder: str, n: int | None = None, seed: int = DEFAULT_SEED, start: dt.datetime = GEN.DEFAULT_START
) -> DataFrame:
    """Generated events with amount and event time printed as text, the input of the faults."""
    return GEN.as_text_events(generate_valid_events(spark, folder, n, seed, start))


def fault_drop_field(spark: SparkSession, folder: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generated events with one required field, chosen per row, set to NULL and named."""
    return GEN.fault_drop_field(text_events(spark, folder, n, seed), seed=seed)


def fault_bad_status(spark: SparkSession, folder: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generated events whose status is set to a value outside the allowed list."""
    return GEN.fault_bad_status(text_events(spark, folder, n, seed))


def fault_bad_amount(spark: SparkSession, folder: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generated events whose amount is replaced by non-numeric text."""
    return GEN.fault_bad_amount(text_events(spark, folder, n, seed))


def inject_faults(
    spark: SparkSession,
    folder: str,
    n: int | None = None,
    invalid_rate: float = DEFAULT_RATE,
    seed: int = DEFAULT_SEED,
    start: dt.datetime = GEN.DEFAULT_START,
) -> DataFrame:
    """Generated events of which a share ``invalid_rate`` carry one labelled fault each."""
    return GEN.inject_faults(text_events(spark, folder, n, seed, start), invalid_rate, seed=seed)


def generate_test_messages(
    spark: SparkSession,
    folder: str,
    n: int | None = None,
    invalid_rate: float = DEFAULT_RATE,
    seed: int = DEFAULT_SEED,
    servers: str | None = None,
    topic: str = "txn.events",
    start: dt.datetime = GEN.DEFAULT_START,
) -> DataFrame:
    """Generated, partly corrupted events as keyed JSON messages; published when ``servers`` is given."""
    messages = GEN.encode_messages(inject_faults(spark, folder, n, invalid_rate, seed, start))
    if servers:
        write_to_topic(messages.select("key", "value"), servers, topic)
    return messages


def generated_fault_recall(
    spark: SparkSession,
    folder: str,
    n: int | None = None,
    invalid_rate: float = DEFAULT_RATE,
    seed: int = DEFAULT_SEED,
    start: dt.datetime = GEN.DEFAULT_START,
) -> DataFrame:
    """Pairs of injected fault and gate outcome, with counts; each fault maps to one reason."""
    faulted = inject_faults(spark, folder, n, invalid_rate, seed, start)
    annotated = G.annotate(faulted, tie_break=["i"], unique_order=True)
    return annotated.groupBy(
        F.coalesce(F.col("fault"), F.lit("none")).alias("fault"), G.outcome(F.col("reason_code")).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("n"))
