"""Mix sources to target weights: random order inside each source, cut at an exact budget."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table with one row per source (``source``, ``source_size``).

    Sources in code point order (null last) take the weights in turn and divide
    ``share`` of all sizes. A source stops at ``max_epochs`` times its size; what it
    cannot take is shared by the others, by weight, until none is above its stop.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    stop = F.col("source_size") * F.lit(float(max_epochs))
    by_stop = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    # Words per unit of weight if all sources with an earlier stop are full; the right level is the highest.
    full = F.coalesce(F.sum("stop").over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / F.sum("weight").over(
        by_stop.rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        totals.withColumn("weight", weight)
        .withColumn("stop", stop)
        .withColumn("level", level)
        .withColumn("target", F.least("stop", F.col("weight") * F.max("level").over(everything)))
        .drop("weight", "stop", "level")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_epochs: float = 2,
    rows_per_range: int = 5_000,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per input row: the id, ``size`` (words), ``source_size``,
    ``target`` and ``taken``. Each source is put in a random order given by a hash
    of the id, cut into equal ranges of that hash, and summed range by range; a
    document's place in the running total decides what is taken. ``taken`` counts
    repeats: whole passes over the source first, then documents up to the budget,
    the last one in part. The words taken of a source equal its target, rounded.

    A null or blank text has size 0 and is never taken. A null source is a source
    of its own. Reruns agree; repeated rows are taken one after the other.
    """
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).cast("string").alias("source"),
        count_words(F.col(text_col)).alias("size"),
        (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 53)) / F.lit(float(1 << 53))).alias("draw"),
    ).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    targets = source_targets(totals, weights, share, max_epochs).withColumnRenamed("source", "of")
    ranged = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "range", F.floor(F.col("draw") * F.ceil(F.col("rows") / F.lit(rows_per_range)))
    )
    earlier = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(F.col("source").alias("of"), "range")
        .agg(F.sum("size").alias("in_range"))
        .select("of", F.col("range").alias("at"), F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("start"))
    )
    inside = Window.partitionBy("source", "range").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        ranged.drop("of")
        .withColumn("end", F.sum("size").over(inside))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
        .withColumn("before", F.col("start") + F.col("end") - F.col("size"))
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.expr("budget div source_size")).otherwise(0))
    )
    rest = F.col("budget") - F.col("passes") * F.col("source_size") - F.col("before")
    taken = F.col("passes") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"))
