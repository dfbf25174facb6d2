"""Score texts with a hierarchical Pitman-Yor model of word pairs learned from part of a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.llm.packed import SCHEMA, collect_from, meet, pack, pack_rows, parts_for, totals, unpack, unpack_rows
from txnguard.llm.stored import Latest, stored
from txnguard.llm.words import LOWER_WORDS, Slice, slices

#: Code of the end of a text, which is also the context of the next text's first word.
END = np.uint64(1)
STRENGTH = 1.0

LONE = np.dtype([("context", "u8"), ("word", "u8")])
SEEN = np.dtype([("context", "u8"), ("word", "u8"), ("n", "u4"), ("held", "?")])
COUNT = np.dtype([("word", "u8"), ("n", "u4")])
GAIN = np.dtype([("pair", "u8"), ("n", "u4"), ("gain", "f4"), ("held_gain", "f4")])
PAIR_TOKEN = np.dtype([("row", "u8"), ("pair", "u8"), ("held", "?")])
TOKEN = np.dtype([("row", "u8"), ("context", "u8"), ("word", "u8"), ("held", "?")])
SUMS = np.dtype([("row", "u8"), ("copies", "u4"), ("tokens", "i8"), ("known", "i8"), ("base", "f8"), ("score", "f8")])


def _pairs(kept: int) -> np.dtype:
    """A context's customers of one dish, its tables of other dishes, and the dish's tables now and in kept sweeps."""
    return np.dtype([("context", "u8"), ("word", "u8"), ("n", "i8"), ("others", "i8"), ("tables", "u4"), ("kept", "u4", (kept,))])


def _words(kept: int) -> np.dtype:
    """A word's pairs seen once, as word and as context, and its customers and tables in the root."""
    return np.dtype([
        ("word", "u8"), ("count", "i8"), ("singles", "i8"), ("context_singles", "i8"), ("sent", "i8"), ("tables", "i8"),
        ("kept_sent", "i8", (kept,)), ("kept_tables", "i8", (kept,)),
    ])


def _known(kept: int) -> np.dtype:
    """A word's count, tables of its restaurant and share of the root in each kept sweep."""
    return np.dtype([("word", "u8"), ("count", "i8"), ("opened", "i8", (kept,)), ("share", "f8", (kept,))])


def seat(
    customers: np.ndarray, others: np.ndarray, share: np.ndarray, discount: float, rng: np.random.Generator, rounds: int = 100
) -> np.ndarray:
    """Tables that each dish's customers take when they sit down again, one after the other.

    ``others`` are the restaurant's tables of other dishes, ``share`` is the dish's
    probability in the parent. Between two new tables the chance of the next one falls
    with every customer, as in draws whose chance is itself beta-distributed; so the number
    of customers until then is drawn at once, and the work grows with tables, not customers.
    The few dishes with more than ``rounds`` tables seat their other customers one dish at a time.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    at = np.flatnonzero(customers > 1)
    opening = (STRENGTH + discount * (others[at] + 1)) * share[at]
    tables[at] += rng.random(len(at)) * (opening + 1 - discount) < opening  # most dishes have no third customer
    at = at[customers[at] > 2]
    seated = np.full(len(at), 2.0)
    for _ in range(rounds):
        if not len(at):
            break
        opening = (STRENGTH + discount * (others[at] + tables[at])) * share[at]
        chance = np.clip(rng.beta(opening, seated - discount * tables[at]), 1e-300, 1 - 1e-16)
        seated = seated + np.maximum(1, np.ceil(rng.standard_exponential(len(at)) / -np.log1p(-chance)))
        more = seated <= customers[at]
        at, seated = at[more], seated[more]
        tables[at] += 1
    for i, had in zip(at, seated):
        tables[i] = _seat_others(int(had), tables[i], int(customers[i]), others[i], share[i], discount, rng)
    return tables


def _seat_others(
    seated: int, tables: float, customers: int, others: float, share: float, discount: float, rng: np.random.Generator
) -> float:
    """Tables of one dish after its other customers sat down.

    Whether a customer opens a table depends on the tables before. A block of customers decides
    by guessed tables, which are then counted anew until they agree with what was decided.
    """
    while seated < customers:
        chance = rng.random(min(customers - seated, 1 << 14))
        places = seated + np.arange(len(chance))
        before, counted = None, np.full(len(chance), tables)
        while before is None or (before != counted).any():
            before = counted
            opening = (STRENGTH + discount * (others + before)) * share
            opens = chance * (opening + places - discount * before) < opening
            counted = tables + np.cumsum(opens) - opens
        tables, seated = tables + np.count_nonzero(opens), seated + len(chance)
    return tables


def _discount(ones: int | None, twos: int | None) -> float:
    """Usual estimate from how many things were seen once and twice."""
    return float(np.clip((ones or 0) / max(1, (ones or 0) + 2 * (twos or 0)), 0.05, 0.95))


@dataclass
class Restaurants:
    """Seating of every kept sweep, which gives the probability of any word after any other.

    ``known`` and ``seated`` hold packed records of words and of repeated pairs; the latter
    are readable until ``pair_files`` are removed. ``unseen``: share of a word that training lacks.
    """

    known: DataFrame
    seated: DataFrame
    discount: float
    unseen: list[float]
    parts: int
    pair_files: Latest

    @property
    def words(self) -> DataFrame:
        """Word, count, ``opened`` (tables of its restaurant as a context) and ``share`` (its probability in the root)."""
        schema = "word long, count long, opened array<double>, share array<double>"
        return unpack_rows(self.known, "known", _known(len(self.unseen)), schema)

    @property
    def pairs(self) -> DataFrame:
        """Context, word, n and ``kept`` (tables) of the repeated pairs."""
        return unpack_rows(self.seated, "pairs", _pairs(len(self.unseen)), "context long, word long, n long, kept array<double>")


def _sum_at(at: np.ndarray, values: np.ndarray | None, size: int) -> np.ndarray:
    return np.bincount(at, values, size).astype(np.int64)


def _visit(side: str, work: Callable, parts: int, kept: int):
    """Let words work on the pairs they stand in as ``side``, then send the pairs to their other word."""
    to = "word" if side == "context" else "context"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = unpack(batches, words=_words(kept), pairs=_pairs(kept))
        words = words[np.argsort(words["word"])]
        if side == "word":  # a fixed order, so that equal input gets equal draws
            pairs = pairs[np.argsort(pair_code(pairs["context"], pairs["word"]))]
        numbers = work(words, pairs, np.searchsorted(words["word"], pairs[side]))
        yield from pack("words", words, words["word"], parts, numbers)
        yield from pack("pairs", pairs, pairs[to], parts)

    return run


def _count_as_contexts(words: np.ndarray, pairs: np.ndarray, at: np.ndarray) -> None:
    words["context_singles"] = words["count"] - _sum_at(at, pairs["n"], len(words))


def _count_as_words(words: np.ndarray, pairs: np.ndarray, at: np.ndarray) -> list[float]:
    words["singles"] = words["count"] - _sum_at(at, pairs["n"], len(words))
    words["sent"] = words["singles"] + _sum_at(at, None, len(words))
    return [
        words["sent"].sum(), words["tables"].sum(), words["singles"].sum(), (pairs["n"] == 2).sum(),
        (words["sent"] == 1).sum(), (words["sent"] == 2).sum(),
    ]


def _count_tables(words: np.ndarray, pairs: np.ndarray, at: np.ndarray) -> None:
    opened = words["context_singles"] + _sum_at(at, pairs["tables"], len(words))
    pairs["others"] = opened[at] - pairs["tables"]


@dataclass
class _Root:
    """Customers and tables of the shared root in one sweep."""

    sent: float
    tables: float
    discount: float
    flat: float

    @property
    def new(self) -> float:
        return (STRENGTH + self.discount * self.tables) * self.flat

    def share(self, sent, tables):
        return (sent - self.discount * tables + self.new) / (STRENGTH + self.sent)


def _seat_all(root: _Root, discount: float, sweep: int, keep: int | None):
    """Seat the customers of each pair anew, then those that their tables send to the root."""
    def work(words: np.ndarray, pairs: np.ndarray, at: np.ndarray) -> list[float]:
        rng = np.random.default_rng([sweep, int(np.bitwise_xor.reduce(words["word"]))])
        share = root.share(words["sent"], words["tables"])
        pairs["tables"] = seat(pairs["n"], pairs["others"].astype(float), share[at], discount, rng)
        words["sent"] = words["singles"] + _sum_at(at, pairs["tables"], len(words))
        words["tables"] = seat(words["sent"], root.tables - words["tables"], np.full(len(words), root.flat), root.discount, rng)
        if keep is not None:
            pairs["kept"][:, keep], words["kept_sent"][:, keep], words["kept_tables"][:, keep] = pairs["tables"], words["sent"], words["tables"]
        return [words["sent"].sum(), words["tables"].sum()]

    return work


def _know(roots: list[_Root], parts: int):
    """What scoring needs of each word, once its pairs as a context are there."""
    kept = len(roots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = unpack(batches, words=_words(kept), pairs=_pairs(kept))
        words = words[np.argsort(words["word"])]
        at = np.searchsorted(words["word"], pairs["context"])
        known = np.zeros(len(words), _known(kept))
        known["word"], known["count"] = words["word"], words["count"]
        for i, root in enumerate(roots):
            known["opened"][:, i] = words["context_singles"] + _sum_at(at, pairs["kept"][:, i], len(words))
            known["share"][:, i] = root.share(words["kept_sent"][:, i], words["kept_tables"][:, i])
        yield from pack("known", known, known["word"], parts, _levels(known["count"]))

    return run


def seat_restaurants(repeated: DataFrame, counts: DataFrame, sweeps: int = 8, burn_in: int = 4) -> Restaurants:
    """Gibbs sweeps over a restaurant per context, whose tables are customers of one shared root.

    ``counts`` has the training ``count`` of every word, ``repeated`` the count ``n`` of
    every pair (``context``, ``word``) seen more than once. Each sweep seats all
    restaurants anew given the root, then the root given their tables. A pair seen once
    always has one table, so those pairs only count as what ``repeated`` leaves of ``counts``.

    In a sweep every pair visits its context, which knows the restaurant's tables, and then
    its word, which knows its share of the root and seats the pair's customers.
    """
    size, alone = counts.agg(F.count("*"), F.count_if(F.col("count") == 1)).first()
    parts, kept = parts_for(counts, size + repeated.count()), sweeps - burn_in
    latest = Latest("restaurants")

    def visit(state: DataFrame, at_contexts: Callable, at_words: Callable) -> DataFrame:
        there = meet(parts, state).mapInArrow(_visit("context", at_contexts, parts, kept), SCHEMA)
        return latest.replace(meet(parts, there).mapInArrow(_visit("word", at_words, parts, kept), SCHEMA))

    # A word seen once has one customer at one table for good, so it needs no visits.
    once = pack_rows(
        counts.where("count = 1").select("word", "count"), "words", _words(kept), "word", parts,
        context_singles=1, kept_sent=1, kept_tables=1,
    )
    state = visit(
        pack_rows(counts.where("count > 1").select("word", "count"), "words", _words(kept), "word", parts, tables=1)
        .union(pack_rows(repeated.select("context", "word", "n"), "pairs", _pairs(kept), "context", parts, tables=1)),
        _count_as_contexts, _count_as_words,
    )
    sent, tables, singles, twos, sent_once, sent_twice = totals(state, 6)
    discount = _discount(singles + alone, twos)
    root = _Root(sent + alone, tables + alone, _discount(sent_once + alone, sent_twice), 1 / (size + 1))
    roots = []
    for sweep in range(sweeps):
        keep = sweep - burn_in if sweep >= burn_in else None
        state = visit(state, _count_tables, _seat_all(root, discount, sweep, keep))
        sent, tables = totals(state, 2)
        root = _Root(sent + alone, tables + alone, root.discount, root.flat)
        if keep is not None:
            roots.append(root)
    known = stored(meet(parts, state, once).mapInArrow(_know(roots, parts), SCHEMA), "known-words")
    return Restaurants(known, state, discount, [r.share(0, 0) for r in roots], parts, latest)


def pair_code(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One 64-bit code for two."""
    return context ^ ((word << np.uint64(1)) | (word >> np.uint64(63)))


def _weight(own: np.ndarray, opened: np.ndarray, share: np.ndarray, discount: float) -> np.ndarray:
    """Predictive weight of a word in its context's restaurant, averaged over sweeps; ``own`` is that of the pair's customers."""
    total = np.zeros(len(opened))
    for i in range(opened.shape[1]):
        total += (own[:, i] if own.ndim == 2 else own) + (STRENGTH + discount * opened[:, i]) * share[:, i]
    return total / opened.shape[1]


def _levels(counts: np.ndarray) -> np.ndarray:
    """How many counts lie between each power of two and the next."""
    return np.bincount(np.log2(np.maximum(counts, 1)).astype(np.int64), minlength=64)


def _common_from(df: DataFrame, limit: int) -> int:
    """Least power of two that no more than ``limit`` records reach with their count."""
    reach = np.cumsum(totals(df, 64)[::-1])[::-1]
    return 2 ** int(np.count_nonzero(reach > limit))


def _find_gains(model: Restaurants, once: DataFrame) -> DataFrame:
    """How much more likely each pair is than if only the scored text itself held it."""
    kept, discount, parts = len(model.unseen), model.discount, model.parts
    met = np.dtype([("pair", "u8"), ("word", "u8"), ("n", "u4"), ("kept", "u4", (kept,)), ("opened", "i8", (kept,))])

    def at_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pairs = unpack(batches, known=_known(kept), pairs=_pairs(kept))
        known = known[np.argsort(known["word"])]
        out = np.zeros(len(pairs), met)
        out["pair"] = pair_code(pairs["context"], pairs["word"])
        out["opened"] = known["opened"][np.searchsorted(known["word"], pairs["context"])]
        for name in ("word", "n", "kept"):
            out[name] = pairs[name]
        yield from pack("met", out, out["word"], parts)

    def at_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pairs = unpack(batches, known=_known(kept), met=met)
        known = known[np.argsort(known["word"])]
        share = known["share"][np.searchsorted(known["word"], pairs["word"])]
        full, alone, held = (
            np.log10(_weight(own, pairs["opened"], share, discount))
            for own in (pairs["n"][:, None] - discount * pairs["kept"], np.full(len(pairs), 1 - discount), np.zeros(len(pairs)))
        )
        gains = np.zeros(len(pairs), GAIN)
        gains["pair"], gains["n"], gains["gain"], gains["held_gain"] = pairs["pair"], pairs["n"], full - alone, full - held
        yield from pack("gains", gains, gains["pair"], parts, _levels(gains["n"]))

    seated = model.seated.where("kind = 'pairs'")
    once = pack_rows(once.select("context", "word", "n"), "pairs", _pairs(kept), "context", parts, kept=1)
    there = meet(parts, model.known, seated, once).mapInArrow(at_contexts, SCHEMA)
    return stored(meet(parts, model.known, there).mapInArrow(at_words, SCHEMA), "pair-gains")


def score_texts(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
    common_words: int = 200_000, common_pairs: int = 1_000_000,
) -> DataFrame:
    """Log10 probability of every text, learned from the documents where ``held_out`` is false.

    Tokens are words between white space with A-Z lowered, then one end. Returns one row
    per input row: the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one word frequencies), ``score`` (the
    model) and ``perplexity`` per token.

    Every word is a context and a dish of its own. A text first counts each pair of words
    as if only the text itself held it; pairs that training holds more often then add
    their gain. Up to ``common_words`` and ``common_pairs`` of the most frequent are sent to all
    tasks and the others joined, so the two numbers change what is shuffled, not the result.

    A null or empty text is one end. Repeated rows get equal results.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("row"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"), text.alias("text"),
    )
    parts = parts_for(docs)
    texts = rows.select("row", "held_out", "text")
    seen = Latest("word-pairs")
    counted = seen.replace(meet(parts, texts.mapInArrow(_count(parts), SCHEMA)).mapInArrow(_add_counts, "context long, word long, n long"))
    counts = counted.where("context is null").select("word", F.col("n").alias("count"))
    pairs = counted.where("context is not null")
    n_train, vocabulary = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    model = seat_restaurants(pairs.where("n > 1"), counts)
    gains, parts = _find_gains(model, pairs.where("n = 1")), model.parts
    seen.remove()
    model.pair_files.remove()

    context = docs.sparkSession.sparkContext
    common = context.broadcast(collect_from(gains, "gains", GAIN, "n", _common_from(gains, common_pairs)))
    # Each sum is stored on its own, so that the shuffles behind one are gone before the next.
    pair_sums = stored(meet(parts, gains, texts.mapInArrow(_ask_pairs(common, parts), SCHEMA)).mapInArrow(_add_gains(parts), SCHEMA), "pair-sums")
    common = context.broadcast(collect_from(
        model.known, "known", _known(len(model.unseen)), "count", _common_from(model.known, common_words)
    ))
    scorer = _Scorer(common, model.unseen, model.discount, parts)
    there = meet(parts, model.known, texts.mapInArrow(scorer.ask, SCHEMA)).mapInArrow(scorer.first_visit, SCHEMA)
    word_sums = meet(parts, model.known, there).mapInArrow(scorer.second_visit, SCHEMA)
    sums = meet(parts, pair_sums, word_sums).mapInArrow(_add_sums, "row long, copies int, tokens long, known long, base double, score double")

    # Repeated rows share a row number and are added up together.
    each = {c: F.col(c) / F.col("copies") for c in ("tokens", "known", "base", "score")}
    return rows.select("id", "row", "held_out").join(sums, "row").select(
        F.col("id").alias(id_col),
        "held_out",
        each["tokens"].cast("long").alias("n_tokens"),
        each["known"].cast("long").alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (each["base"] - each["tokens"] * float(np.log10(n_train + vocabulary + 1))).alias("base_score"),
        each["score"].alias("score"),
        F.pow(F.lit(10.0), -each["score"] / each["tokens"]).alias("perplexity"),
    )


def _tokens(s: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, context and word of every token, ends included."""
    words = np.insert(s.codes, s.bounds[1:], END)
    return np.repeat(np.arange(len(s.counts)), s.counts + 1), np.concatenate([[END], words[:-1]]), words


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different codes in order, and the place of each code among them."""
    order, place = np.argsort(codes), np.empty(len(codes), np.int64)
    ordered = codes[order]
    first = _starts(ordered)
    place[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(codes))))
    return ordered[first], place


def _count(parts: int, at_once: int = 1 << 22):
    """Occurrences of each word and pair in the texts to learn from, and whether other texts hold the pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for b in batches:
            held_out = b["held_out"].to_numpy(zero_copy_only=False)
            for s in slices(b["text"], LOWER_WORDS):
                text, _, words = _tokens(s)
                found.append((*_distinct(words), held_out[s.first + text]))
                size += len(words)
                if size >= at_once:
                    yield from count(*zip(*found))
                    found, size = [], 0
        if found:
            yield from count(*zip(*found))

    def count(codes: tuple, word: tuple, held: tuple) -> Iterator[pa.RecordBatch]:
        ends, held = np.cumsum([len(c) for c in codes])[:-1], np.concatenate(held)
        codes, place = _distinct(np.concatenate(codes))
        word = np.concatenate([there[w] for there, w in zip(np.split(place, ends), word)])
        n = np.bincount(word[~held], minlength=len(codes))
        counts = np.zeros(np.count_nonzero(n), COUNT)
        counts["word"], counts["n"] = codes[n > 0], n[n > 0]
        yield from pack("counts", counts, counts["word"], parts)

        context = np.roll(word, 1)  # the last word is an end, as before a first word
        keys = np.sort((context * len(codes) + word) * 2 + held)  # runs of equal contexts take less room in the shuffle
        first = _starts(keys >> 1)
        times = np.diff(np.append(first, len(keys)))
        others = np.add.reduceat(keys & 1, first)
        context, word = np.divmod(keys[first] >> 1, len(codes))
        lone = (times == 1) & (others == 0)
        for kind, dtype, some in (("lone", LONE, lone), ("pairs", SEEN, ~lone)):
            pairs = np.zeros(np.count_nonzero(some), dtype)
            pairs["context"], pairs["word"] = codes[context[some]], codes[word[some]]
            if dtype is SEEN:
                pairs["n"], pairs["held"] = (times - others)[some], others[some] > 0
            yield from pack(kind, pairs, pair_code(pairs["context"], pairs["word"]), parts)

    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, without a context, and of pairs that are repeated or that a held-out text shares with one other."""
    counts, lone, pairs = unpack(batches, counts=COUNT, lone=LONE, pairs=SEEN)
    if len(counts):
        counts = counts[np.argsort(counts["word"])]
        first = _starts(counts["word"])
        words = counts["word"][first].view(np.int64)
        n = np.add.reduceat(counts["n"].astype(np.int64), first)
        yield pa.RecordBatch.from_pydict({"context": pa.nulls(len(words), pa.int64()), "word": words, "n": n})
    if len(lone) + len(pairs):
        contexts, words = (np.concatenate([lone[name], pairs[name]]) for name in ("context", "word"))
        times, held = np.ones(len(words), np.int64), np.zeros(len(words), bool)
        times[len(lone) :], held[len(lone) :] = pairs["n"], pairs["held"]
        codes = pair_code(contexts, words)
        order = np.argsort(codes)
        first = _starts(codes[order])
        n = np.add.reduceat(times[order], first)
        wanted = (n > 1) | ((n == 1) & np.logical_or.reduceat(held[order], first))
        found = order[first[wanted]]
        columns = [contexts[found].view(np.int64), words[found].view(np.int64)]
        yield pa.RecordBatch.from_pydict({"context": columns[0], "word": columns[1], "n": n[wanted]})


def _find(known: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each code among the sorted known ones, and whether it is one of them."""
    if not len(known):
        return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
    order, at = np.argsort(codes), np.empty(len(codes), np.int64)
    at[order] = np.minimum(np.searchsorted(known, codes[order]), len(known) - 1)  # faster in order
    return at, known[at] == codes


def _sums(rows: np.ndarray, **values: np.ndarray) -> np.ndarray:
    """Sums over runs of the same row."""
    first = _starts(rows)
    sums = np.zeros(len(first), SUMS)
    sums["row"] = rows[first]
    for name, value in values.items():
        sums[name] = np.add.reduceat(value, first) if len(first) else 0
    return sums


def _ask_pairs(common, parts: int):
    """What common pairs add to each text's score, and its other pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = common.value
        codes = np.ascontiguousarray(gains["pair"])
        for b in batches:
            rows, held_out = b["row"].to_numpy().view(np.uint64), b["held_out"].to_numpy(zero_copy_only=False)
            for s in slices(b["text"], LOWER_WORDS):
                text, contexts, words = _tokens(s)
                pairs, row, held = pair_code(contexts, words), rows[s.first + text], held_out[s.first + text]
                at, found = _find(codes, pairs)
                at = at[found]
                score = np.where(held[found], gains["held_gain"][at], gains["gain"][at]).astype(float)
                sums = _sums(row[found], score=score)
                yield from pack("sums", sums, sums["row"], parts)
                asked = np.zeros(np.count_nonzero(~found), PAIR_TOKEN)
                asked["row"], asked["pair"], asked["held"] = row[~found], pairs[~found], held[~found]
                yield from pack("asked", asked, asked["pair"], parts)

    return run


def _add_gains(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains, asked, sums = unpack(batches, gains=GAIN, asked=PAIR_TOKEN, sums=SUMS)
        yield from pack("sums", sums, sums["row"], parts)
        gains = gains[np.argsort(gains["pair"])]
        at, found = _find(np.ascontiguousarray(gains["pair"]), asked["pair"])
        at, asked = at[found], asked[found]
        sums = _sums(asked["row"], score=np.where(asked["held"], gains["held_gain"][at], gains["gain"][at]).astype(float))
        yield from pack("sums", sums, sums["row"], parts)

    return run


def _add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums, = unpack(batches, sums=SUMS)
    sums = sums[np.argsort(sums["row"], kind="stable")]
    sums = _sums(sums["row"], **{name: sums[name] for name in SUMS.names[1:]})
    columns = {name: np.ascontiguousarray(sums[name]) for name in SUMS.names}
    yield pa.RecordBatch.from_pydict(columns | {"row": columns["row"].view(np.int64), "copies": columns["copies"].astype(np.int32)})


@dataclass
class _Scorer:
    """Scores tokens as if only the text itself held their pair.

    Tokens of two common words are scored where the text is. Others visit the rarer word, or both
    words if neither is common, so a frequent word never gathers its tokens in one task.
    """

    common: object
    unseen: list[float]
    discount: float
    parts: int

    def __post_init__(self) -> None:
        kept = len(self.unseen)
        self.known = _known(kept)
        self.half = np.dtype([("row", "u8"), ("word", "u8"), ("held", "?"), ("count", "i8"), ("opened", "i8", (kept,))])

    def score(self, held: np.ndarray, count: np.ndarray, opened: np.ndarray, share: np.ndarray) -> np.ndarray:
        return np.log10(_weight(np.where(held, 0.0, 1 - self.discount), opened, share, self.discount) / (STRENGTH + count))

    def look_up(self, known: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Records of words; those that training lacks have no count and the share of an unseen word."""
        at, found = _find(np.ascontiguousarray(known["word"]), codes)
        records = np.zeros(len(codes), self.known)
        records["share"] = self.unseen
        records[found] = known[at[found]]
        return records

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = self.common.value
        codes, count, opened, share = (np.ascontiguousarray(common[name]) for name in self.known.names)
        log_count = np.log10(count + 1)
        for b in batches:
            rows, held_out = b["row"].to_numpy().view(np.uint64), b["held_out"].to_numpy(zero_copy_only=False)
            for s in slices(b["text"], LOWER_WORDS):
                text, contexts, words = _tokens(s)
                word, known = _find(codes, words)
                context, context_known = np.roll(word, 1), np.roll(known, 1)  # a slice ends as it begins, with an end
                both, held = known & context_known, held_out[s.first + text]
                u, w = context[both], word[both]
                sums = np.zeros(len(s.counts), SUMS)
                sums["row"], sums["copies"], sums["tokens"] = rows[s.first : s.first + len(s.counts)], 1, s.counts + 1
                sums["known"] = np.bincount(text[known], minlength=len(sums))
                sums["base"] = np.bincount(text[known], log_count[word[known]], len(sums))
                sums["score"] = np.bincount(text[both], self.score(held[both], count[u], opened[u], share[w]), len(sums))
                yield from pack("sums", sums, sums["row"], self.parts)
                asked = np.zeros(np.count_nonzero(~both), TOKEN)
                asked["row"], asked["held"] = rows[s.first + text[~both]], held[~both]
                asked["context"], asked["word"] = contexts[~both], words[~both]
                yield from pack("asked", asked, np.where(context_known[~both], asked["word"], asked["context"]), self.parts)

    def first_visit(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, asked, sums = unpack(batches, known=self.known, asked=TOKEN, sums=SUMS)
        yield from pack("sums", sums, sums["row"], self.parts)
        known = known[np.argsort(known["word"])]
        codes = np.ascontiguousarray(self.common.value["word"])
        for i in range(0, len(asked), 1 << 20):
            some = asked[i : i + (1 << 20)]
            context_common, word_common = _find(codes, some["context"])[1], _find(codes, some["word"])[1]
            contexts, words = (
                self._either(known, some[name], is_common) for name, is_common in (("context", context_common), ("word", word_common))
            )
            here = context_common | word_common
            yield from self._finish(some[here], contexts[here], words[here], ~word_common[here])
            half = np.zeros(np.count_nonzero(~here), self.half)
            for name in ("row", "word", "held"):
                half[name] = some[name][~here]
            half["count"], half["opened"] = contexts["count"][~here], contexts["opened"][~here]
            yield from pack("half", half, half["word"], self.parts)

    def second_visit(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, half, sums = unpack(batches, known=self.known, half=self.half, sums=SUMS)
        yield from pack("sums", sums, sums["row"], self.parts)
        known = known[np.argsort(known["word"])]
        yield from self._finish(half, half, self.look_up(known, half["word"]), np.ones(len(half), bool))

    def _either(self, known: np.ndarray, codes: np.ndarray, is_common: np.ndarray) -> np.ndarray:
        records = np.zeros(len(codes), self.known)
        records[is_common] = self.look_up(self.common.value, codes[is_common])
        records[~is_common] = self.look_up(known, codes[~is_common])
        return records

    def _finish(self, asked: np.ndarray, contexts: np.ndarray, words: np.ndarray, rare: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Sums per text; common words were counted before."""
        sums = _sums(
            asked["row"], known=(rare & (words["count"] > 0)).astype(np.int64), base=np.where(rare, np.log10(words["count"] + 1), 0.0),
            score=self.score(asked["held"], contexts["count"], contexts["opened"], words["share"]),
        )
        yield from pack("sums", sums, sums["row"], self.parts)
