"""Shards of near equal size, from sampled splitters over a hash of the text."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _sample(rows: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys drawn in proportion to size (about ``n``, whatever the input), and what each stands for."""
    total = rows.agg(F.sum("size")).first()[0] or 1
    chance = F.col("size") * F.lit(n / total)
    draw = F.pmod(F.xxhash64("id", "key", F.lit(3)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    drawn = rows.where(draw < chance).select("key", F.greatest(F.lit(1.0), chance).alias("stands_for")).toPandas()
    drawn = drawn.sort_values("key")
    return drawn["key"].to_numpy(), drawn["stands_for"].to_numpy()


def _splitters(keys: np.ndarray, weights: np.ndarray, parts: int) -> np.ndarray:
    """Last key of each range but the final one; a key that fills a range stands alone."""
    if not len(keys):
        return keys
    sums = np.cumsum(weights)
    picked = keys[np.searchsorted(sums, sums[-1] * np.arange(1, parts) / parts)]
    values, times = np.unique(picked, return_counts=True)
    return np.unique(np.concatenate([values, values[(times > 1) & (values > np.iinfo(np.int64).min)] - 1]))


def _pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Largest piece first, always into the smallest shard."""
    heap, out = [(0, s) for s in range(shards)], np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable"):
        held, shard = heapq.heappop(heap)
        out[i] = shard
        heapq.heappush(heap, (held + int(sizes[i]), shard))
    return out


def shard_by_size(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shards: int = 16,
    ranges_per_shard: int = 32,
    rows_per_chunk: int = 5_000,
) -> DataFrame:
    """Deal documents to shards of near equal bytes.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes plus 1),
    ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in each shard).

    Keys (a hash of the text) are sampled by size; their quantiles are the
    splitters of ``shards * ranges_per_shard`` ranges. Ranges that hold over twice
    their share are split again by a sample of their own rows. The exact range
    sizes are then packed into shards, largest first. Equal texts share a key and
    so a shard, unless they fill more than a whole shard: such a group is spread
    by id. Only splitters and range sizes reach the driver, both bounded by the
    arguments.

    A null or empty text has size 1. Repeated rows get slots of their own.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("crc"),
        F.xxhash64(text).alias("key"),
        F.pmod(F.xxhash64(F.col(id_col), F.lit(11)), F.lit(1 << 40)).alias("spread"),
    ).checkpoint()
    parts = shards * ranges_per_shard
    splitters = _splitters(*_sample(rows, parts * 32), parts)
    while True:
        ranged = rows.mapInArrow(_range_finder(splitters), "range long, size long, key long")
        held = (
            ranged.groupBy("range")
            .agg(F.sum("size").alias("size"), F.count("*").alias("rows"), F.min("key").alias("low"), F.max("key").alias("high"))
            .orderBy("range")
            .toPandas()
        )
        share = held["size"].sum() / parts
        over = held[(held["size"] > 2 * share) & (held["low"] < held["high"])]
        finer = splitters
        for r in over.itertuples():
            keys, weights = _sample(rows.where(F.col("key").between(r.low, r.high)), 64)
            # Where few texts fill the range, its middle separates the smallest key from the rest at least.
            finer = np.union1d(finer, np.append(_splitters(keys, weights, int(r.size // share) + 1), r.low))
        if len(finer) == len(splitters):
            break
        splitters = finer
    whole = held["size"].sum() / shards
    pieces = np.ones(len(splitters) + 1, np.int64)
    sizes, counts = np.zeros(len(pieces)), np.zeros(len(pieces))
    sizes[held["range"]], counts[held["range"]] = held["size"], held["rows"]
    pieces[sizes > whole] = np.ceil(sizes[sizes > whole] / share).astype(np.int64)
    first = np.cumsum(pieces) - pieces
    shard_of = _pack(np.repeat(sizes / pieces, pieces), shards)
    chunks = np.ceil(np.repeat(counts / pieces, pieces) / rows_per_chunk).astype(np.int64).clip(1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            spread = b["spread"].to_numpy()
            at = np.searchsorted(splitters, b["key"].to_numpy())
            piece = first[at] + spread % pieces[at]
            chunk = (spread >> 13) % chunks[piece]
            new = [pa.array(x) for x in (shard_of[piece].astype(np.int32), piece, chunk)]
            yield pa.RecordBatch.from_arrays([*b.columns, *new], [*b.schema.names, "shard", "piece", "chunk"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    dealt = rows.mapInArrow(deal, f"{schema}, shard int, piece long, chunk long")
    earlier = Window.partitionBy("shard").orderBy("piece", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "piece", "chunk").count().withColumn("start", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("shard", "piece", "chunk").orderBy("key", "id")) - 1
    return (
        dealt.withColumn("place", place)
        .join(starts, ["shard", "piece", "chunk"])
        .select(
            F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
            (F.col("start") + F.col("place")).alias("slot"),
        )
    )


def _range_finder(splitters: np.ndarray):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = np.searchsorted(splitters, b["key"].to_numpy()).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at), b["size"], b["key"]], ["range", "size", "key"])

    return find
