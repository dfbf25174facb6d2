"""Keys that a stream has seen, remembered until they fall behind in event time.

The keys lie in the state that Spark keeps to drop duplicates, so no Python runs for single
keys, and each micro-batch is joined with what was remembered before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.operators.duplicates import flag_later_rows

#: Columns that ``remember_keys`` adds.
KEY, STORED = "_key", "_stored"
_GROUP, _EXPIRES = "_group", "_expires"
#: Further ahead than any watermark gets: about 3,000 years.
AHEAD_MS = 10**14


def remember_keys(stream: DataFrame, key: F.Column, time: F.Column, delay: str) -> DataFrame:
    """The rows of ``stream`` with their key as text in ``_key``; keys and times go to the stream's state.

    A key is forgotten once the ``time`` of all its rows lies more than ``delay`` behind the
    greatest seen. ``time`` must not be NULL. Rows with ``_stored`` true are not of the stream
    and hold nothing else: they come from the state's part of the plan, which runs with the rest.
    """
    rows = stream.withColumns({KEY: key.cast("string"), STORED: F.lit(False)})
    marked = rows.select(KEY, time.alias("_time")).withWatermark("_time", delay).where(F.col(KEY).isNotNull())
    # Spark drops late rows, and keeps a row's key for the delay beyond its time. A time far ahead is never
    # late; with a delay of as much below zero, the key goes when the watermark passes the real time.
    ahead = F.timestamp_micros(F.unix_micros("_time") + F.lit(AHEAD_MS * 1_000))
    expires = ahead.alias(_EXPIRES, metadata=dict.fromkeys(marked.schema["_time"].metadata, -AHEAD_MS))
    seen = marked.select(F.concat(F.lit("="), KEY).alias(_GROUP), expires)
    stored = seen.dropDuplicatesWithinWatermark([_GROUP, _EXPIRES]).select(F.lit(True).alias(STORED))
    return rows.unionByName(stored, allowMissingColumns=True)


def remembered_before(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """Keys (``_key``) that the stream with this checkpoint remembered when micro-batch ``batch_id`` began."""
    if batch_id == 0:
        return spark.createDataFrame([], f"{KEY} string")
    state = spark.read.format("statestore").option("batchId", batch_id - 1).load(checkpoint)
    return state.select(F.substring(F.col(f"key.{_GROUP}"), 2, 2**31 - 1).alias(KEY))


def flag_later_arrivals(batch: DataFrame, remembered: DataFrame, flag: str = "is_later") -> DataFrame:
    """Add boolean ``flag``: whether a row with the same non-NULL key has arrived before.

    ``batch`` is a micro-batch of ``remember_keys``, read from Parquet files. No task gets all
    rows of a frequent key.
    """
    place = {"_file": F.xxhash64("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    rows = batch.withColumns(place).where(~F.col(STORED))
    marked = flag_later_rows(rows, F.col(KEY), [F.col("_file"), F.col("_row")], unique_order=True, flag="_repeat")
    # Only the first row of a key is looked up; the others get keys that match nothing, and are spread.
    first = F.when(F.col(KEY).isNotNull() & ~F.col("_repeat"), F.concat(F.lit("="), KEY))
    spread = F.concat(F.lit("-"), F.xxhash64("_file", "_row").cast("string"))
    known = remembered.select(F.concat(F.lit("="), KEY).alias("_known")).distinct()
    found = marked.withColumn("_first", F.coalesce(first, spread)).join(known, F.col("_first") == F.col("_known"), "left")
    return found.withColumn(flag, F.col("_repeat") | F.col("_known").isNotNull()).drop(
        KEY, STORED, "_file", "_row", "_repeat", "_first", "_known"
    )
