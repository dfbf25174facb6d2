"""Near-duplicate texts by ProbMinHash signatures, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnguard.llm.components import connected_components
from txnguard.llm.stored import checkpointed, stored
from txnguard.llm.words import PLAIN_WORDS, Slice, mix, slices, window_hashes

_STEP = np.uint64(0xD1B54A32D192ED03)
#: Registers per 64-bit word of a sketch, which keeps two bits of each register.
PER_WORD = 32


def shingles(s: Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of the distinct runs of ``size`` words; a shorter text is one run."""
    starts, docs = s.windows(size)
    short = np.flatnonzero((s.counts > 0) & (s.counts < size))
    starts = np.concatenate([starts, s.bounds[short]])
    ends = np.concatenate([starts[: len(docs)] + size, s.bounds[short + 1]])
    docs = np.concatenate([docs, short])
    codes = window_hashes(s.codes, starts, ends)
    order = np.lexsort((codes, docs))
    docs, codes = docs[order], codes[order]
    first = np.flatnonzero(np.append(True, (docs[1:] != docs[:-1]) | (codes[1:] != codes[:-1]))[: len(docs)])
    return docs[first], codes[first]


def prob_minhash(docs: np.ndarray, codes: np.ndarray, weights: np.ndarray, n_docs: int, registers: int) -> np.ndarray:
    """One signature row per text: the element that reaches each register first.

    Every element sends arrivals at exponential intervals, at a rate equal to its
    weight, each to a random register. It stops once its clock is past the slowest
    register of its text. Two texts agree in a register with probability equal to the
    probability Jaccard similarity of their weights.
    """
    earliest = np.full(n_docs * registers, np.inf)
    winner = np.zeros(n_docs * registers, np.uint64)
    clock, state = np.zeros(len(codes)), codes
    while len(docs):
        state = mix(state + _STEP)
        clock = clock - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / weights
        slot = docs * registers + (mix(state ^ _STEP) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, slot, clock)
        won = earliest[slot] == clock
        winner[slot[won]] = codes[won]
        going = clock < earliest.reshape(n_docs, registers).max(axis=1)[docs]
        docs, codes, weights, clock, state = docs[going], codes[going], weights[going], clock[going], state[going]
    return winner.reshape(n_docs, registers)


def sketch_columns(registers: int) -> list[str]:
    return [f"sketch{i}" for i in range(-(-registers // PER_WORD))]


def _may_be_similar(registers: int, similarity: float) -> Column:
    """Whether the sketches of ``node`` and ``hub`` allow this similarity.

    Unequal registers still agree in two bits one time in four. 0.15 below the sought
    similarity is about four standard deviations for 144 registers.
    """
    differing = F.lit(0)
    for name in sketch_columns(registers):
        bits = F.col(name).bitwiseXOR(F.col(f"hub_{name}"))
        either = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differing = differing + F.bit_count(either)
    return differing <= registers * 0.75 * (1 - (similarity - 0.15))


def _signatures(size: int, bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for s in slices(b["text"], PLAIN_WORDS):
                n = len(s.counts)
                docs, codes = shingles(s, size)
                signature = prob_minhash(docs, codes, np.ones(len(codes)), n, bands * rows).reshape(n, bands, rows)
                keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (n, bands))
                for r in range(rows):
                    keys = mix(keys * _STEP + signature[:, :, r])
                low = np.pad(signature.reshape(n, bands * rows) & np.uint64(3), ((0, 0), (0, -bands * rows % PER_WORD)))
                places = np.arange(0, 2 * PER_WORD, 2, dtype=np.uint64)
                sketch = (low.reshape(n, -1, PER_WORD) << places).sum(axis=2, dtype=np.uint64).view(np.int64)
                whole = window_hashes(s.codes, s.bounds[:-1], s.bounds[1:])
                lists = pa.ListArray.from_arrays(
                    np.arange(0, n * bands + 1, bands, dtype=np.int32), keys.view(np.int64).ravel()
                )
                yield pa.RecordBatch.from_arrays(
                    [b["id"].slice(s.first, n), b["row"].slice(s.first, n), pa.array(whole.view(np.int64)), lists, *map(pa.array, sketch.T)],
                    ["id", "row", "node", "keys", *sketch_columns(bands * rows)],
                )

    return sign


def _sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text."""
    sets: list[np.ndarray] = []
    for s in slices(column, PLAIN_WORDS):
        docs, codes = shingles(s, size)
        sets += np.split(codes, np.searchsorted(docs, np.arange(1, len(s.counts))))
    return sets


def _similar(size: int, threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sides = [_sets(b[name], size) for name in ("text_a", "text_b")]
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sides)])
            total = np.array([len(x) + len(y) for x, y in zip(*sides)])
            similar = common >= threshold * (total - common) - 1e-9
            yield pa.RecordBatch.from_arrays([b["a"], b["b"], pa.array(similar, pa.bool_())], ["a", "b", "similar"])

    return compare


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 5,
    threshold: float = 0.8,
    bands: int = 24,
    rows: int = 6,
) -> DataFrame:
    """Put every document in a class of near-duplicate texts.

    Returns one row per input row: the id, ``class_id`` (the smallest id of the class),
    ``class_size`` and ``kept`` (the id is the class id).

    Two texts are linked when at least ``threshold`` of their distinct shingles (runs of
    ``shingle`` words; letters and digits only, A-Z lowered) are common; classes are the
    connected groups. Equal texts are one node from the start, so copies cost nothing.

    Signatures give each distinct shingle the same weight, so a block that one text repeats
    often does not part it from its like. Texts that agree in all ``rows`` of a
    band share a bucket. In a bucket, all texts are compared with its hub, the text with
    most company over all bands; sketches of the signatures rule out clearly unlike pairs
    before texts are fetched. Texts of buckets that then still hold several classes are
    compared with all texts of other classes that share one of their rarest shingles, which
    every similar pair does, unless what both have in common with the middle of their crowd
    rules it out.

    Null and blank texts are copies of each other. A null id is never a class id unless
    all ids of the class are null. Rows that repeat an id are one document.
    """
    placed = _classes(docs, id_col, text_col, shingle, threshold, bands, rows)
    classes = checkpointed(placed.groupBy("root").agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("class_size")))
    return placed.join(classes, "root").select(
        F.col("id").alias(id_col), "class_id", "class_size", F.col("id").eqNullSafe(F.col("class_id")).alias("kept")
    )


def drop_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 5,
    threshold: float = 0.8,
    bands: int = 24,
    rows: int = 6,
) -> DataFrame:
    """Keep one whole row of each class of ``near_copies``, that with the smallest id.

    Exactly one row stays per class, also where ids repeat or are null.
    """
    placed = _classes(docs, id_col, text_col, shingle, threshold, bands, rows)
    # A null id comes last.
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("first")
    stays = placed.groupBy("root").agg(first).select(F.col("first.row").alias("row"))
    packed = docs.select(F.struct(*docs.columns).alias("doc"), _row_number(id_col, text_col).alias("row"))
    return packed.join(stays, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def _row_number(id_col: str, text_col: str) -> Column:
    """The same for rows with equal id and text only."""
    return F.xxhash64(F.col(id_col).cast("long"), F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def _classes(docs, id_col, text_col, shingle, threshold, bands, rows) -> DataFrame:
    """``id``, ``row`` and ``root`` (the class) of every input row."""
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        _row_number(id_col, text_col).alias("row"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    sketches = ", ".join(f"{name} long" for name in sketch_columns(bands * rows))
    kind = f"id long, row long, node long, keys array<long>, {sketches}"
    signed = checkpointed(texts.mapInArrow(_signatures(shingle, bands, rows), kind))
    roots = _roots(texts, signed, shingle, threshold, bands * rows)
    return signed.select("id", "row", "node").join(roots, "node", "left").select("id", "row", F.coalesce("root", "node").alias("root"))


def _roots(texts: DataFrame, signed: DataFrame, shingle: int, threshold: float, registers: int) -> DataFrame:
    """``node`` and ``root`` (the class) of every node linked to a smaller one."""
    members = signed.select("node", F.explode("keys").alias("bucket")).distinct()
    busy = checkpointed(members.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1"))
    members = checkpointed(members.join(busy, "bucket"))
    company = members.groupBy("node").agg(F.sum("texts").alias("company"))
    # One document stands for each node that has company; nothing else is compared.
    sketches = sketch_columns(registers)
    nodes = checkpointed(
        signed.join(company, "node").groupBy("node", "company")
        .agg(F.min("row").alias("row"), *(F.first(c).alias(c) for c in sketches))
    )
    wanted = checkpointed(texts.join(nodes.select("node", "row"), "row").groupBy("node").agg(F.first("text").alias("text")))

    top = members.join(nodes.select("node", "company"), "node").groupBy("bucket").agg(F.max(F.struct("company", "node")).alias("top"))
    placed = members.join(top, "bucket").select("bucket", "node", F.col("top.node").alias("hub"))
    compared = _compare(_with_hubs(placed, nodes, threshold, registers), wanted, shingle, threshold)
    roots = connected_components(compared.where("similar"))

    # Texts of buckets that still hold several classes are compared wherever they can be similar.
    now = _follow(members.select("bucket", "node", F.col("node").alias("root")), roots)
    mixed = now.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket")
    pivots = _pivots(placed, nodes)
    left = checkpointed(now.join(mixed, "bucket").select("node").distinct().join(pivots, "node"))
    rare = checkpointed(_follow(_rare_shingles(left, wanted, shingle, threshold).withColumn("root", F.col("node")), roots))
    pairs = _within_crowds(rare, threshold).union(_across_crowds(rare, threshold)).distinct()
    return _merge(roots, _compare(pairs, wanted, shingle, threshold).where("similar"))


def _pivots(placed: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each text the best connected text of its surroundings, its ``pivot``: the top hub of its buckets, or that one's."""
    hubs = placed.join(nodes.select(F.col("node").alias("hub"), "company"), "hub")
    own = checkpointed(hubs.groupBy("node").agg(F.max(F.struct("company", "hub")).alias("top")).select("node", F.col("top.hub").alias("pivot")))
    further = own.select(F.col("node").alias("pivot"), F.col("pivot").alias("further"))
    return own.join(further, "pivot").select("node", F.col("further").alias("pivot"))


def _merge(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The classes after linking texts ``a`` and ``b``."""
    ends = _follow(links.select(F.col("a").alias("root"), "b"), roots)
    ends = _follow(ends.select(F.col("root").alias("a"), F.col("b").alias("root")), roots)
    moved = connected_components(ends.select("a", F.col("root").alias("b")))
    return stored(_follow(roots, moved).unionByName(moved.join(roots, "node", "left_anti")), "near-copies")


def _follow(placed: DataFrame, moved: DataFrame) -> DataFrame:
    """Put the classes that became part of another in that one."""
    moved = moved.select(F.col("node").alias("root"), F.col("root").alias("new_root"))
    return placed.join(moved, "root", "left").withColumn("root", F.coalesce("new_root", "root")).drop("new_root")


def _with_hubs(placed: DataFrame, nodes: DataFrame, threshold: float, registers: int) -> DataFrame:
    """Each text with the hubs of its buckets, but for clearly unlike pairs."""
    pairs = placed.where("node <> hub").select("node", "hub").distinct()
    sketches = sketch_columns(registers)
    hubs = nodes.select(F.col("node").alias("hub"), *(F.col(c).alias(f"hub_{c}") for c in sketches))
    pairs = pairs.join(nodes.select("node", *sketches), "node").join(hubs, "hub").where(_may_be_similar(registers, threshold))
    return pairs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def _split_shingles(size: int):
    """The shingles of each text, and whether its pivot has them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(len(b)):  # one text at a time, so memory follows the longest
                (x,), (p,) = (_sets(b[name].slice(i, 1), size) for name in ("text", "pivot_text"))
                own = np.isin(x, p, assume_unique=True, invert=True)
                one = np.ones(len(x), np.int64)
                yield pa.RecordBatch.from_pydict({
                    "node": one * b["node"][i].as_py(), "pivot": one * b["pivot"][i].as_py(), "n": one * len(x),
                    "common": one * int((~own).sum()), "shingle": x.view(np.int64), "own": own,
                })

    return find


def _rare_shingles(left: DataFrame, wanted: DataFrame, size: int, threshold: float) -> DataFrame:
    """The shingles of each text by which all pairs that reach the similarity can be found.

    Put the n shingles of each text in an order that holds for all texts. Two texts of
    similarity t share one among the first n - ceil(t n) + 1 of the larger and the first
    n - ceil(2 t / (1 + t) n) + 1 of the smaller text. There are two orders: rarest first
    (``long`` and ``short`` say whether a shingle is among the first), and for texts of one
    pivot (``crowd_long``, ``crowd_short``) those that the pivot lacks before those it has.
    """
    texts = wanted.join(left, "node").join(wanted.select(F.col("node").alias("pivot"), F.col("text").alias("pivot_text")), "pivot")
    kind = "node long, pivot long, n long, common long, shingle long, own boolean"
    found = checkpointed(texts.select("node", "pivot", "text", "pivot_text").mapInArrow(_split_shingles(size), kind))
    in_crowd = found.groupBy("shingle", "pivot").agg(F.count("*").alias("crowd"))
    held = in_crowd.groupBy("shingle").agg(F.sum("crowd").alias("texts")).where("texts > 1")
    # Shingles of one text come first and join nothing; they only take up places.
    common = found.join(in_crowd.join(held, "shingle"), ["shingle", "pivot"])
    in_text = Window.partitionBy("node")
    before = F.col("n") - F.count("*").over(in_text)
    orders = {"": in_text.orderBy("texts", "shingle"), "crowd_": in_text.orderBy(F.col("crowd") > 1, F.desc("own"), "crowd", "shingle")}
    shares = {"long": threshold, "short": 2 * threshold / (1 + threshold)}
    placed = common.withColumns({f"{o}place": F.row_number().over(w) + before for o, w in orders.items()})
    early = {f"{o}{k}": F.col(f"{o}place") <= F.col("n") - F.ceil(F.col("n") * share - 1e-9) + 1 for o in orders for k, share in shares.items()}
    return placed.withColumns(early).where("long or crowd_long").drop("texts", "crowd", "place", "crowd_place")


def _meet(rare: DataFrame, keys: list[str], order: str, threshold: float, more: Column) -> DataFrame:
    """Pairs of texts of different classes that share a shingle among the first of an order, and satisfy ``more``.

    Of the texts that share ``keys``, those outside the largest class meet all others; that
    class isn't compared with itself.
    """
    rare = rare.where(f"{order}long")
    classes = rare.groupBy(*keys, "root").agg(F.count("*").alias("size"))
    main = classes.groupBy(*keys).agg(F.max(F.struct("size", "root")).alias("main"), F.count("*").alias("classes")).where("classes > 1")
    rare = checkpointed(rare.join(main.select(*keys, F.col("main.root").alias("main")), keys))
    fits = (F.col("x.root") != F.col("y.root")) & (F.col("y.n") <= F.col("x.n")) & (F.col("y.n") >= F.col("x.n") * threshold - 1e-9) & more
    for k in keys:
        fits &= F.col(f"x.{k}") == F.col(f"y.{k}")

    def pairs(larger: DataFrame, smaller: DataFrame) -> DataFrame:
        met = larger.alias("x").join(smaller.where(f"{order}short").alias("y"), fits)
        return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))

    others = rare.where("root <> main")
    return pairs(others, rare).union(pairs(rare.where("root = main"), others))


def _within_crowds(rare: DataFrame, threshold: float) -> DataFrame:
    """Pairs of one pivot that can be similar.

    Either they share a shingle that the pivot lacks, and meet there; or all they share is the
    pivot's, so no more than the lesser of them has in common with it. Texts that are too far
    from the middle of their crowd thus meet their own like only.
    """
    most = F.least("x.common", "y.common")
    enough = most >= threshold * (F.col("x.n") + F.col("y.n") - most) - 1e-9
    return _meet(rare, ["pivot", "shingle"], "crowd_", threshold, F.col("x.own") | enough)


def _across_crowds(rare: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different pivots that can be similar."""
    return _meet(rare, ["shingle"], "", threshold, F.col("x.pivot") != F.col("y.pivot"))


def _compare(pairs: DataFrame, wanted: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """Whether the texts of each pair are similar."""
    return checkpointed(
        pairs.join(wanted.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .join(wanted.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInArrow(_similar(shingle, threshold), "a long, b long, similar boolean")
    )
