"""Exact copies, found by combining in three steps so that no group of copies meets in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.llm.stored import checkpointed

SPACE_PATTERN = r"[\x20\x09-\x0D]+"
_FIELD = "100000000000000000000"  # 10**20, above any 64-bit id


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int = 32,
    digest: Callable[[Column], Column] = sha256_hex,
) -> DataFrame:
    """Group texts that are equal once white space is deleted.

    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``. The longest original text stays, then the smallest id.

    Copies are first combined inside each task (Spark's partial aggregate), then
    per (digest, salt), then over the salts. Every step groups by the text as well
    as its digest, so two texts with one digest stay apart. The text travels
    twice; rows find their group by digest alone, except where several texts
    share a digest.

    A null text counts as empty; all empty texts are copies of each other. A null
    id is never preferred to another id. Rows that repeat an id are one document
    and share ``kept``. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.regexp_replace(text, SPACE_PATTERN, "").alias("content"),
        F.length(text).alias("length"),
    ).select("*", digest(F.col("content")).alias("digest"))
    # Longest text, then smallest id, as one number: a fixed-width maximum keeps the aggregates hashed.
    smaller_first = F.coalesce(F.lit("9223372036854775808").cast("decimal(20,0)") - F.col("id"), F.lit(0))
    rank = F.col("length").cast("decimal(10,0)") * F.lit(_FIELD).cast("decimal(21,0)") + smaller_first
    salted = (
        rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
        .groupBy("digest", "content", "salt")
        .agg(F.count(F.lit(1)).alias("n"), F.max(rank.cast("decimal(38,0)")).alias("best"))
    )
    texts = salted.groupBy("digest", "content").agg(F.sum("n").alias("n"), F.max("best").alias("best"))
    groups = checkpointed(texts.select("digest", "n", "best"))
    clashing = groups.groupBy("digest").count().where("count > 1").select("digest")
    if clashing.isEmpty():
        found = rows.select("id", "digest").join(groups, "digest")
    else:
        apart = rows.join(clashing, "digest", "left_semi").join(texts, ["digest", "content"])
        alone = rows.join(clashing, "digest", "left_anti").join(groups, "digest")
        found = alone.select("id", "digest", "n", "best").unionByName(apart.select("id", "digest", "n", "best"))
    place = F.col("best") % F.lit(_FIELD).cast("decimal(21,0)")
    keep = F.when(place > 0, (F.lit("9223372036854775808").cast("decimal(20,0)") - place).cast("long"))
    return found.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.col("n").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
