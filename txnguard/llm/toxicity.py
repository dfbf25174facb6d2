"""Severity of toxic text by cumulative-link (proportional odds) regression.

Features are the distinct words of a text and the beginnings of its words, so
inflected and compounded forms of an insult count together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.llm.stored import checkpointed
from txnguard.llm.words import PLAIN_WORDS, Slice, slices

#: Lengths in bytes of the word beginnings used as features.
BEGINNINGS = (4, 5, 6)


@dataclass
class SeverityModel:
    """P(grade >= k) = sigmoid(sum of the weights of the text's distinct features - thresholds[k - 1])."""

    features: np.ndarray  # sorted hashes of the features with a weight
    weights: np.ndarray
    thresholds: np.ndarray  # ascending

    def expected(self, score: np.ndarray) -> np.ndarray:
        return _sigmoid(score[:, None] - self.thresholds).sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _features(s: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every word and word beginning of a slice."""
    docs, codes = [s.docs], [s.codes]
    for size in BEGINNINGS:
        longer = np.flatnonzero(s.ends - s.starts > size)
        docs.append(docs[0][longer])
        codes.append(s.beginnings(longer, size))
    return np.concatenate(docs), np.concatenate(codes)


def _present(column: pa.Array, known: np.ndarray | None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slice: first text, number of texts, and distinct (text, feature) pairs.

    Features are hashes, or places in ``known`` (features outside it are left out).
    """
    for s in slices(column, PLAIN_WORDS):
        docs, codes = _features(s)
        if known is not None:
            at = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
            used = known[at] == codes if len(known) else np.zeros(len(codes), bool)
            docs, codes = docs[used], at[used].astype(np.uint64)
        order = np.lexsort((codes, docs))
        docs, codes = docs[order], codes[order]
        new = np.ones(len(docs), bool)
        new[1:] = (docs[1:] != docs[:-1]) | (codes[1:] != codes[:-1])
        yield s.first, len(s.counts), docs[new], codes[new]


def fit_ordinal(
    rows: np.ndarray, columns: np.ndarray, n_columns: int, grades: np.ndarray, penalty: float = 0.5, steps: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by proximal AdaGrad with an absolute-value penalty.

    ``rows`` and ``columns`` name the ones of a 0/1 matrix; ``grades`` are 0, 1, ...
    All thresholds share the weights.
    """
    levels = int(grades.max(initial=0))
    above = np.array([(grades >= k).mean() for k in range(1, levels + 1)]).clip(1e-6, 1 - 1e-6)
    weights, thresholds = np.zeros(n_columns), np.log(1 / above - 1)
    seen_w, seen_t = np.full(n_columns, 1e-8), np.full(levels, 1e-8)
    n = len(grades)
    for _ in range(steps):
        score = np.bincount(rows, weights[columns], n)
        bounded = np.concatenate([[-np.inf], thresholds, [np.inf]])
        reach, pass_ = _sigmoid(score - bounded[grades]), _sigmoid(score - bounded[grades + 1])
        chance = np.maximum(reach - pass_, 1e-12)
        slope = np.bincount(columns, (reach + pass_ - 1)[rows], n_columns)
        slope_t = np.zeros(levels + 2)
        np.add.at(slope_t, grades, reach * (1 - reach) / chance)
        np.add.at(slope_t, grades + 1, -pass_ * (1 - pass_) / chance)
        slope_t = slope_t[1:-1]
        seen_w += slope**2
        seen_t += slope_t**2
        pace = 0.5 / np.sqrt(seen_w)
        moved = weights - pace * slope
        weights = np.sign(moved) * np.maximum(np.abs(moved) - pace * penalty, 0)
        thresholds = np.maximum.accumulate(thresholds - 0.5 / np.sqrt(seen_t) * slope_t)
    return weights, thresholds


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    levels: int = 2,
    sample_rows: int = 10_000,
    min_texts: int = 5,
    min_score: float = 4.0,
) -> SeverityModel:
    """Learn severity from at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Grades count up from 0 (clean). Where labels only say clean or toxic (0 or 1) and
    ``levels`` is above 1, a first fit orders the toxic texts and equal shares of them
    become grades 1 to ``levels``. A feature is used if it stands in ``min_texts`` texts
    and its share of toxic texts is ``min_score`` standard deviations from the usual.
    Rows with a null id or grade are left out; an id with several labels takes the
    highest. Without labelled texts every document is expected to be clean.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(grade_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(F.col(grade_col).cast("int")).alias("grade"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, n, of, codes in _present(b["text"], None):
                lists = pa.ListArray.from_arrays(np.searchsorted(of, np.arange(n + 1)).astype(np.int32), codes.view(np.int64))
                yield pa.RecordBatch.from_arrays([b["grade"].slice(first, n), lists], ["grade", "words"])

    # The sample is bounded by sample_rows, so it can go to every task.
    sample = checkpointed(texts.join(F.broadcast(chosen), "id").mapInArrow(read, "grade int, words array<long>"))
    n, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("grade") > 0)).first()
    if not n_toxic:
        return SeverityModel(np.empty(0, np.uint64), np.empty(0), np.array([np.inf]))
    share = n_toxic / n
    counts = (
        sample.select("grade", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("times"), F.count_if(F.col("grade") > 0).alias("toxic_times"))
    )
    times = F.col("times")
    apart = F.abs(F.col("toxic_times") - times * share) >= min_score * F.sqrt(times * share * (1 - share))
    words = counts.where((times >= min_texts) & apart).select("word").toArrow()["word"]
    kept = np.sort(words.to_numpy().view(np.uint64))
    if not len(kept):
        return SeverityModel(np.empty(0, np.uint64), np.empty(0), np.array([np.log(1 / min(share, 1 - 1e-6) - 1)]))

    def find_kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            codes = b["words"].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            of = np.repeat(np.arange(b.num_rows), b["words"].value_lengths().to_numpy(zero_copy_only=False))
            at = np.minimum(np.searchsorted(kept, codes), len(kept) - 1)
            used = kept[at] == codes
            starts = np.searchsorted(of[used], np.arange(b.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([b["grade"], pa.ListArray.from_arrays(starts, at[used])], ["grade", "columns"])

    # Only the kept features come to the driver; the words of the sample are many times more.
    table = sample.mapInArrow(find_kept, "grade int, columns array<long>").toArrow()
    grades = table["grade"].to_numpy().astype(np.int64)
    lists = table["columns"].combine_chunks()
    column = lists.flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(grades)), lists.value_lengths().to_numpy(zero_copy_only=False))
    weights, thresholds = fit_ordinal(rows, column, len(kept), grades)
    if grades.max() == 1 and levels > 1:
        toxic = np.flatnonzero(grades == 1)
        order = np.argsort(np.argsort(np.bincount(rows, weights[column], len(grades))[toxic], kind="stable"))
        grades[toxic] = 1 + order * levels // len(toxic)
        weights, thresholds = fit_ordinal(rows, column, len(kept), grades)
    used = weights != 0
    return SeverityModel(kept[used], weights[used], thresholds)


def score_severity(docs: DataFrame, model: SeverityModel, carry: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """The ``carry`` columns (the id by default) and ``severity``, the expected grade of the whole text.

    A null or empty text scores as a text without known words. Nothing is shuffled.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = np.zeros(b.num_rows)
            for first, n, of, at in _present(b["text"], model.features):
                out[first : first + n] = model.expected(np.bincount(of, model.weights[at.astype(np.int64)], n))
            yield pa.RecordBatch.from_arrays([b["carried"], pa.array(out)], ["carried", "severity"])

    rows = docs.select(F.struct(*(carry or ["doc_id"])).alias("carried"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(score, f"carried {rows.schema['carried'].dataType.simpleString()}, severity double").select(
        "carried.*", "severity"
    )
