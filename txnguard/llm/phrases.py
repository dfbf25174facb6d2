"""Phrases whose words keep company, from count streams in prefix and in suffix order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnguard.llm.stored import checkpointed
from txnguard.llm.words import PIECE_WORDS, STOP, Slice, slices
from txnguard.operators.ranking import rank_in_groups

#: Bits of the filter that says which shorter phrases may be frequent (8 MB, whatever the input).
FILTER_BITS = 1 << 26
_SLICE = "_slice"


def _word_ids(s: Slice) -> tuple[np.ndarray, pa.Array]:
    """A number for each word of a slice, and the distinct words those numbers stand for."""
    ends = np.zeros(len(s.starts) + 1, np.int64)
    np.cumsum(s.ends - s.starts, out=ends[1:])
    inside = pa.py_buffer(s.data[s.data < STOP])
    words = pa.Array.from_buffers(pa.large_binary(), len(s.starts), [None, pa.py_buffer(ends), inside])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _phrases(size: int, frequent: np.ndarray | None):
    """Count the phrases of ``size`` words in each slice whose two shorter parts may be frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lang = b["lang"].dictionary_encode()
            for s in slices(b["text"], PIECE_WORDS):
                starts, docs = s.windows(size)
                piece = np.searchsorted(np.flatnonzero(s.data == STOP), s.starts)
                used = piece[starts] == piece[starts + size - 1]
                if frequent is not None:
                    parts, _ = s.windows(size - 1)
                    may = np.zeros(len(s.codes) + 1, bool)
                    at = s.run_hashes(parts, size - 1) & (FILTER_BITS - 1)
                    may[parts] = frequent[at >> 3] >> (at & 7).astype(np.uint8) & 1
                    used &= may[starts] & may[starts + 1]
                starts, docs = starts[used], docs[used]
                if not len(starts):
                    continue
                ids, words = _word_ids(s)
                # Number the phrases word by word, so that equal numbers mean equal words.
                number = lang.indices.to_numpy()[s.first + docs].astype(np.int64)
                for k in range(size):
                    _, first, number = np.unique(number * len(words) + ids[starts + k], return_index=True, return_inverse=True)
                found = [words.take(pa.array(ids[starts[first] + k])) for k in range(size)]
                yield pa.RecordBatch.from_arrays(
                    [
                        b["lang"].take(pa.array(s.first + docs[first])),
                        pc.binary_join_element_wise(*found, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string()),
                        pa.array(np.bincount(number)),
                    ],
                    ["lang", "phrase", "n"],
                )

    return count


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place of each phrase in the filter, from 1."""
    for b in batches:
        for s in slices(b["phrase"], PIECE_WORDS):
            codes = np.concatenate([s.run_hashes(s.bounds[:-1][s.counts == n], n) for n in np.unique(s.counts)])
            yield pa.RecordBatch.from_pydict({"place": (codes & (FILTER_BITS - 1)) + 1})


def _filter(phrases: DataFrame) -> np.ndarray:
    """One bit for each hash that a phrase has. It can let rare phrases through, never keep a frequent one out."""
    places = phrases.select("phrase").mapInArrow(_hashes, "place long")
    parts = places.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    out = np.zeros((FILTER_BITS // 32_768, 4_096), np.uint8)
    for r in parts.collect():  # at most FILTER_BITS / 8 bytes
        out[r.part - 1] = np.frombuffer(r.bits, np.uint8)
    return out.ravel()


def count_phrases(docs: DataFrame, text_col: str, lang_col: str, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words found ``least`` times or more, and the word total of each language.

    Every pass reads all texts. A phrase is counted only where both its parts one word
    shorter may be frequent, since it can't be found more often than they are.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    frequent, totals, bits = None, None, None
    for size in range(1, longest + 1):
        counts = texts.mapInArrow(_phrases(size, bits), "lang string, phrase string, n long")
        counts = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("a"))
        if size == 1:
            counts = checkpointed(counts)
            totals = counts.groupBy("lang").agg(F.sum("a").alias("n"))
        found = checkpointed(counts.where(F.col("a") >= least))
        frequent = found if frequent is None else frequent.union(found)
        if size < longest:
            bits = _filter(found)
    return frequent.select("lang", F.split("phrase", " ").alias("words"), "a"), totals


def _parts_above(phrases: DataFrame, order: Column, longest: int, name: str) -> DataFrame:
    """Add ``<name>1`` ...: how often the first 1, 2 ... words of ``order`` are found.

    In this order each phrase comes after its own beginnings, with nothing but their
    extensions in between. So the count of its first k words is that of the last phrase
    of k words above it: all streams are read in step, and nothing is looked up. The rows
    are cut into slices; a slice starts with the counts that the slices before it end on.
    """
    cut = phrases.withColumn("_order", order).repartitionByRange("lang", "_order")
    cut = checkpointed(cut.withColumn(_SLICE, F.spark_partition_id()))
    place = F.struct("lang", "_order")

    def of(k: int, value: Column) -> Column:
        return F.when(F.size("words") == k, value)

    sizes = range(1, longest)
    ends = cut.groupBy(_SLICE).agg(*(F.max_by(of(k, F.col("a")), of(k, place)).alias(f"_end{k}") for k in sizes))
    before = Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)  # one row for each slice
    carried = ends.select(_SLICE, *(F.last(f"_end{k}", ignorenulls=True).over(before).alias(f"_end{k}") for k in sizes))
    above = Window.partitionBy(_SLICE).orderBy("lang", "_order").rowsBetween(Window.unboundedPreceding, 0)
    return cut.join(F.broadcast(carried), _SLICE).select(
        *phrases.columns,
        *(
            F.when(F.size("words") > k, F.coalesce(F.last(of(k, F.col("a")), ignorenulls=True).over(above), f"_end{k}")).alias(f"{name}{k}")
            for k in sizes
        ),
    )


def mine_phrases(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    longest: int = 5,
    least: int = 100,
    top: int = 2_000,
    absorbed_percent: int = 100,
) -> DataFrame:
    """The phrases of each language whose words occur together far more often than apart.

    Returns ``lang``, ``rank`` (from 1, at most ``top``), ``phrase``, ``a`` (how often it is
    found), ``l`` and ``r`` (its two parts), ``n`` (all words of the language) and ``score``.

    Texts are cut into pieces at punctuation and line ends, pieces into words at blanks and
    tabs, with A-Z lowered. A phrase has 2 to ``longest`` words and is found at least ``least``
    times. Its score is floor(1000 a n / (l r)) at the weakest cut, the first of equals. It is
    left out where a longer phrase around it is found ``absorbed_percent`` % as often.

    A null language is ``und``; a null text has no words; repeated rows count each time.
    """
    frequent, totals = count_phrases(docs, text_col, lang_col, longest, least)
    both = _parts_above(frequent, F.col("words"), longest, "first")
    both = _parts_above(both, F.reverse("words"), longest, "last")
    scored = checkpointed(both.where(F.size("words") > 1).join(F.broadcast(totals), "lang"))

    def exact(c: Column) -> Column:
        return c.cast("decimal(17,0)")

    cuts = []
    for size in range(2, longest + 1):
        for k in range(1, size):
            left, right = F.col(f"first{k}"), F.col(f"last{size - k}")
            ratio = F.call_function("div", exact(F.col("a")) * exact(F.col("n")) * F.lit(1000).cast("decimal(4,0)"), exact(left) * exact(right))
            cuts.append(F.when(F.size("words") == size, F.struct(ratio.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))))
    weakest = F.array_min(F.array_compact(F.array(*cuts)))

    def inside(name: str, start: int) -> DataFrame:
        """Phrases that a phrase one word longer takes in."""
        shorter = F.coalesce(F.lit(None).cast("long"), *(F.when(F.size("words") == k + 1, F.col(f"{name}{k}")) for k in range(2, longest)))
        taken = F.col("a") * 100 >= shorter * absorbed_percent
        return scored.where(taken).select("lang", F.slice("words", F.lit(start), F.size("words") - 1).alias("words"))

    kept = scored.join(inside("first", 1).union(inside("last", 2)), ["lang", "words"], "left_anti")
    kept = kept.select("lang", F.array_join("words", " ").alias("phrase"), "a", "n", weakest.alias("cut"))
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = rank_in_groups(kept, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")])
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
