"""Remove passages that an earlier document already holds, found through difference-cover anchors."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.llm.stored import checkpointed
from txnguard.llm.words import RAW_WORDS, slices

#: Difference covers: every difference modulo the period lies between two members.
COVERS = {3: (0, 1), 7: (1, 2, 4), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}


def anchor_plan(window: int) -> tuple[int, tuple[int, ...], int]:
    """Period, cover and anchor size for matches of ``window`` words (at least 6).

    Wherever two equal windows start, some place within one period of their starts is
    a cover position in both documents, and an anchor there still fits in the window.
    """
    period = max(p for p in COVERS if 5 * p <= 4 * window - 8 or p == 3)
    return period, COVERS[period], window - period + 1


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Cut every word that lies in ``window`` words which also start in a document with a smaller id.

    Returns one row per input row: the id, ``n_words``, ``n_removed``, ``kept_sha256``
    (of the kept words joined by one space) and ``kept_text`` (null where nothing was
    removed). Words are split at white space and compared unchanged; all decisions are
    made on the input.

    1. Leave out later copies of a whole text: all their windows repeat.
    2. Hash short anchors at cover positions only; note those that two different texts share.
    3. Around shared anchors, hash the full windows and find the smallest id of each.
    4. Cut the covered words.

    A null text has no words. A null id counts as greater than all others. Repeated rows
    get equal results and do not remove each other's words.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.xxhash64(F.col(id_col), text).alias("row"),
        F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("id"),
        text.alias("text"),
    )
    whole_texts = rows.select("row", "id", F.sha2("text", 256).alias("copy"))
    firsts = whole_texts.groupBy("copy").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    later = checkpointed(whole_texts.join(checkpointed(firsts), "copy").where("id > first").select("row").distinct())

    # Copies count as one holder of an anchor, so that they alone do not make it shared.
    texts = rows.select(F.xxhash64("text").alias("holder"), "text")
    shared = _in_several(texts.mapInArrow(_anchors(window, "holder"), "hash long, holder long")).select("hash")
    marks = (
        rows.mapInArrow(_anchors(window, "row"), "hash long, row long, place int")
        .join(shared, "hash")
        .groupBy("row")
        .agg(F.collect_set("place").alias("marks"))
        .join(later, "row", "left_anti")
    )
    near = checkpointed(rows.join(marks, "row"))
    windows = near.mapInArrow(_windows(window), "hash long, id long, row long, place int")
    repeated = windows.join(_in_several(windows.select("hash", F.col("id").alias("holder"))), "hash").where("id > first")
    starts = repeated.groupBy("row").agg(F.collect_set("place").alias("starts"))
    cut = (
        near.select("row", "text").join(starts, "row")
        .mapInArrow(_cut(window), "row long, removed long, sha string, kept string")
        .dropDuplicates(["row"])
    )
    whole = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("row"), text.alias("text"))
    counted = whole.mapInArrow(_count, f"id {whole.schema['id'].dataType.simpleString()}, row long, words long, whole string")
    gone = F.col("later") & (F.col("words") >= window)
    return counted.join(cut, "row", "left").join(later.withColumn("later", F.lit(True)), "row", "left").select(
        F.col("id").alias(id_col),
        F.col("words").alias("n_words"),
        F.when(gone, F.col("words")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
        F.when(gone, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("sha", "whole")).alias("kept_sha256"),
        F.when(gone, F.lit("")).otherwise(F.col("kept")).alias("kept_text"),
    )


def _in_several(hashes: DataFrame) -> DataFrame:
    """Hashes that more than one holder has, with the smallest holder.

    Stored, so that a join with them shuffles both sides and Spark can split a busy hash.
    """
    holders = hashes.groupBy("hash").agg(F.min("holder").alias("first"), F.max("holder").alias("last"))
    return checkpointed(holders.where("first < last").select("hash", "first"))


def _anchors(window: int, name: str):
    period, cover, size = anchor_plan(window)
    at_cover = np.isin(np.arange(period), cover)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            owner = b[name].to_numpy()
            for s in slices(b["text"], RAW_WORDS):
                starts, docs = s.windows(size)
                places = starts - s.bounds[docs]
                used = at_cover[places % period] & (s.counts[docs] >= window)
                starts, docs, places = starts[used], docs[used], places[used]
                columns = {"hash": s.run_hashes(starts, size), name: owner[s.first + docs]}
                if name == "row":
                    columns["place"] = places.astype(np.int32)
                yield pa.RecordBatch.from_pydict(columns)

    return find


def _windows(window: int):
    size = anchor_plan(window)[2]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, rows = b["id"].to_numpy(), b["row"].to_numpy()
            marks = b["marks"]
            for s in slices(b["text"], RAW_WORDS):
                own = marks.slice(s.first, len(s.counts))
                at = np.repeat(s.bounds[:-1], own.value_lengths().to_numpy()) + own.flatten().to_numpy()
                edge = np.zeros(len(s.codes) + 1, np.int64)
                np.add.at(edge, np.maximum(at + size - window, 0), 1)  # windows that hold the whole anchor
                np.add.at(edge, at + 1, -1)
                starts, docs = s.windows(window)
                used = np.cumsum(edge)[starts] > 0
                starts, docs = starts[used], docs[used]
                yield pa.RecordBatch.from_pydict({
                    "hash": s.run_hashes(starts, window), "id": ids[s.first + docs], "row": rows[s.first + docs],
                    "place": (starts - s.bounds[docs]).astype(np.int32),
                })

    return find


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            removed, kept = [], []
            for text, starts in zip(b["text"].cast(pa.binary()).to_pylist(), b["starts"]):
                words = text.split()
                edge = np.zeros(len(words) + 1, np.int64)
                places = starts.values.to_numpy()
                np.add.at(edge, places, 1)
                np.add.at(edge, places + window, -1)
                stays = np.cumsum(edge)[:-1] == 0
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(compress(words, stays)))
            sha = [hashlib.sha256(k).hexdigest() for k in kept]
            yield pa.RecordBatch.from_arrays(
                [b["row"], pa.array(removed, pa.int64()), pa.array(sha, pa.string()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["row", "removed", "sha", "kept"],
            )

    return cut


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        counts, sha = [], []
        for text in b["text"].cast(pa.binary()):
            words = text.as_py().split()
            counts.append(len(words))
            sha.append(hashlib.sha256(b" ".join(words)).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [b["id"], b["row"], pa.array(counts, pa.int64()), pa.array(sha, pa.string())], ["id", "row", "words", "whole"]
        )
