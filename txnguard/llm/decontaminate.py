"""Find passages of benchmark items in training documents with an FM-index per block of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.llm.fm_index import SEPARATOR, FMIndex
from txnguard.llm.words import PLAIN_WORDS, slices


class Phrases:
    """Windows of item words, as numbers of a vocabulary, with the items they come from."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        self.names = np.array([name for name, _ in items], object)
        self.vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *(codes for _, codes in items)]))
        by_size: dict[int, list] = {}
        for i, (_, codes) in enumerate(items):
            numbers = np.searchsorted(self.vocabulary, codes) + 1
            if len(numbers):
                size = min(window, len(numbers))
                views = np.lib.stride_tricks.sliding_window_view(numbers, size)
                by_size.setdefault(size, []).append((views, np.full(len(views), i)))
        #: Per window size: the distinct windows, and for each of them its items (from first[w] to first[w + 1]).
        self.groups = []
        for views in by_size.values():
            distinct, which = np.unique(np.concatenate([v for v, _ in views]), axis=0, return_inverse=True)
            pairs = np.unique(np.stack([which.ravel(), np.concatenate([i for _, i in views])], 1), axis=0)
            self.groups.append((distinct, np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), pairs[:, 1]))
        self.shortest = min(by_size, default=window)


def _phrase_blocks(items: DataFrame, window: int, block_words: int) -> Iterator[Phrases]:
    """Items in blocks of bounded size; at least one block, which may be empty."""
    block, held = [], 0
    for row in items.toLocalIterator():
        codes = np.concatenate([np.empty(0, np.uint64), *(s.codes for s in slices(pa.array([row.text], pa.string()), PLAIN_WORDS))])
        block.append((row.name, codes))
        held += len(codes)
        if held >= block_words:
            yield Phrases(block, window)
            block, held = [], 0
    if block or not held:
        yield Phrases(block, window)


def _stretches(column: pa.Array, phrases: Phrases) -> tuple[np.ndarray, ...]:
    """Word count of each text; then text, place and number of the words that can be part of an occurrence.

    Only unbroken stretches of vocabulary words, as long as the shortest window, can hold one.
    """
    counts, parts = [], []
    for s in slices(column, PLAIN_WORDS):
        counts.append(s.counts)
        if not len(s.codes) or not len(phrases.vocabulary):
            continue
        at = np.minimum(np.searchsorted(phrases.vocabulary, s.codes), len(phrases.vocabulary) - 1)
        known = phrases.vocabulary[at] == s.codes
        docs = s.docs
        breaks = np.flatnonzero((known[1:] != known[:-1]) | (docs[1:] != docs[:-1])) + 1
        lengths = np.diff(np.concatenate([[0], breaks, [len(known)]]))
        keep = np.flatnonzero(known & np.repeat(lengths >= phrases.shortest, lengths))
        parts.append((docs[keep] + s.first, keep - s.bounds[docs[keep]], at[keep] + 1))
    joined = [np.concatenate([np.empty(0, np.int64), *(p[i] for p in parts)]) for i in range(3)]
    return np.concatenate([np.empty(0, np.int64), *counts]), *joined


def _occurrences(column: pa.Array, phrases: Phrases) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Per text: number of words, merged spans of hit words, and the items that occur."""
    counts, docs, places, numbers = _stretches(column, phrases)
    ends = np.flatnonzero((np.diff(docs) != 0) | (np.diff(places) != 1)) + 1  # a separator goes before each
    edge, found = np.zeros(len(numbers) + 1, np.int64), [np.empty((0, 2), np.int64)]
    if len(numbers):
        text = np.append(np.insert(numbers, ends, SEPARATOR), SEPARATOR)
        word = np.append(np.insert(np.arange(len(numbers)), ends, -1), -1)
        index = FMIndex(text)
        for windows, first, items in phrases.groups:
            phrase, position = index.search(windows)
            start = word[position]
            np.add.at(edge, start, 1)
            np.add.at(edge, start + windows.shape[1], -1)
            seen = np.unique(np.stack([docs[start], phrase], 1), axis=0)
            many = first[seen[:, 1] + 1] - first[seen[:, 1]]
            of = np.repeat(first[seen[:, 1]] - (np.cumsum(many) - many), many) + np.arange(many.sum())
            found.append(np.stack([np.repeat(seen[:, 0], many), items[of]], 1))
    hit = np.flatnonzero(np.cumsum(edge)[:-1] > 0)
    new = np.ones(len(hit), bool)
    new[1:] = (np.diff(docs[hit]) != 0) | (np.diff(places[hit]) != 1)
    last = np.append(new[1:], True)[: len(hit)]
    rows = np.arange(len(counts) + 1)
    spans = pa.ListArray.from_arrays(
        np.searchsorted(docs[hit[new]], rows).astype(np.int32),
        pa.StructArray.from_arrays([pa.array(places[hit[new]]), pa.array(places[hit[last]] + 1)], ["start", "end"]),
    )
    pairs = np.unique(np.concatenate(found), axis=0)
    names = pa.ListArray.from_arrays(
        np.searchsorted(pairs[:, 0], rows).astype(np.int32), pa.array(phrases.names[pairs[:, 1]], pa.string())
    )
    return pa.array(counts), spans, names


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    carry: list[str] | None = None,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_words: int = 5_000_000,
) -> DataFrame:
    """Find every place where ``window`` consecutive words of an item stand in a document.

    Words are runs of letters, digits and non-ASCII characters with A-Z lowered. An
    item with fewer words than a window is one window; an item without words has none.

    Returns the ``carry`` columns (the id by default) of every row, ``passage_words``
    (words in the text), ``passage_spans`` (merged ranges of hit words, end excluded)
    and ``passage_items`` (ids, as sorted distinct strings). A null text has no words.

    Each Arrow batch of documents is one shard with an FM-index of its own; all
    windows are looked up in it together. Nothing is shuffled. Items are sent to the
    tasks in blocks of about ``block_words`` words, each with a pass of its own.
    """
    carry = ["doc_id"] if carry is None else carry
    named = items.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name"), F.col(item_text).cast("string").alias("text")
    )
    found = docs.select(F.struct(*carry).alias("carried"), F.col(text_col).cast("string").alias("text"))
    spans, names = [], []
    for k, phrases in enumerate(_phrase_blocks(named, window, block_words)):
        sent = docs.sparkSession.sparkContext.broadcast(phrases)
        kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema if f.name != "words")
        new = f"words bigint, spans{k} array<struct<start:bigint,end:bigint>>, names{k} array<string>"
        found = found.mapInArrow(_searcher(sent, k), f"{kind}, {new}")
        spans.append(f"spans{k}")
        names.append(f"names{k}")
    return found.select(
        "carried.*",
        F.col("words").alias("passage_words"),
        merge_spans(F.concat(*spans)).alias("passage_spans") if len(spans) > 1 else F.col(spans[0]).alias("passage_spans"),
        F.array_sort(F.array_distinct(F.concat(*names))).alias("passage_items"),
    )


def merge_spans(spans):
    """Join overlapping and touching ranges of an array of (start, end)."""
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def add(done, s):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= s["start"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
            F.concat(done, F.array(s))
        )

    return F.aggregate(F.array_sort(spans), empty, add)


def _searcher(sent, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            kept = [n for n in b.schema.names if n != "words"]
            new = _occurrences(b["text"], sent.value)
            yield pa.RecordBatch.from_arrays([*(b[n] for n in kept), *new], [*kept, "words", f"spans{k}", f"names{k}"])

    return search
