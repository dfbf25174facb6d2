"""The event topic: subscribe, replay stored messages as a stream, and publish.

The Kafka connector (``spark-sql-kafka-0-10`` for the running Spark version)
must be on the classpath for the ``kafka_*`` functions; everything downstream
takes any DataFrame with the message columns, so stored message tables and
test folders stand in for a live broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard import schema as S


def kafka_source(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    """Subscribe to ``topic``; a new query starts at the connector's default (latest) offsets."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def message_stream(
    spark: SparkSession, folder: str, table: str | None = "txn_messages", max_files: int | None = None
) -> DataFrame:
    """Replay stored messages as a stream under the message schema.

    With ``table`` the stream reads ``<table>.parquet`` in ``folder``, a file or a
    folder of part files;
    with ``table=None``, ``folder`` is a path or glob of Parquet folders, and
    new folders matching it are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(S.MESSAGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream lists folders only, unless the path is a pattern.
    return reader.parquet(folder if table is None else f"{folder}/{{{table}.parquet}}")


def keyed_messages(key: F.Column, value: F.Column, df: DataFrame) -> DataFrame:
    """The ``key``/``value`` binary frame a topic writer expects."""
    return df.select(key.cast("binary").alias("key"), value.cast("binary").alias("value"))


def in_key_order(messages: DataFrame, order_by: list[str]) -> DataFrame:
    """Cluster messages by key and sort each key's messages, so one task sends them in order.

    Parallel tasks give no order between messages of the same key; this does,
    at the price of one shuffle and of every message of a key going through one
    task (a busy account becomes a long task).
    """
    return messages.repartition("key").sortWithinPartitions("key", *order_by)


def write_to_topic(messages: DataFrame, servers: str, topic: str, order_by: list[str] | None = None) -> None:
    """Publish a batch ``key``/``value`` frame to ``topic``.

    With ``order_by`` (columns of ``messages``), messages of each key are sent
    in that order; other columns than ``key`` and ``value`` are dropped before
    writing.
    """
    if order_by:
        messages = in_key_order(messages, order_by)
    (
        messages.select("key", "value").write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def stream_to_topic(messages: DataFrame, servers: str, topic: str, checkpoint: str):
    """Publish a streaming ``key``/``value`` frame to ``topic``; returns the running query."""
    return (
        messages.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def write_to_topics(messages: DataFrame, servers: str) -> None:
    """Publish a batch frame whose column ``topic`` says where each message goes.

    ``headers``, where there is such a column, is sent along (an array of ``key`` and binary ``value``).
    """
    columns = [c for c in ("topic", "key", "value", "headers") if c in messages.columns]
    writer = messages.select(*columns).write.format("kafka").option("kafka.bootstrap.servers", servers)
    writer.option("includeHeaders", "headers" in columns).save()
