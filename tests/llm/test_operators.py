"""Operators over a text corpus against brute-force versions on small made-up rows."""

import hashlib
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_ROWS, passage
from txnguard.llm import copies, decontaminate, language_model, licenses, mixing, near_copies, repeats, sharding, surrogates, toxicity
from txnguard.llm.components import connected_components
from txnguard.llm.fm_index import FMIndex
from txnguard.llm.stored import checkpointed


@pytest.mark.parametrize("digest", [copies.sha256_hex, lambda c: F.substring(F.sha2(c, 256), 1, 1)])
def test_exact_copies_also_when_digests_clash(odd, digest):
    groups = defaultdict(list)
    for i, text, _ in ODD_ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]+", "", text or "")].append((-len(text or ""), i is None, i))
    want = Counter((i, min(g)[2], len(g), i == min(g)[2]) for g in groups.values() for _, _, i in g)
    got = copies.exact_copies(odd, digest=digest).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == want


def test_mixing_meets_targets(odd):
    rows = mixing.mix_sources(odd, weights=(3, 1, 2, 4), rows_per_range=2).collect()
    assert len(rows) == len(ODD_ROWS) and all(0 <= r.taken <= 2 * r.size for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source_size, r.target] += r.taken
        target[r.source_size, r.target] = r.target
    # Two sources have the same size and target.
    assert all(abs(taken[s] - n * target[s]) <= n for s in target for n in [max(1, round(taken[s] / target[s]))])


def test_targets_share_the_excess_by_weight(spark):
    totals = spark.createDataFrame([("a", 10), ("b", 1000), (None, 1000)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(totals, (3, 1, 2), 1.5, 2).collect()}
    assert got["a"] == 20 and got["b"] == pytest.approx((3015 - 20) / 3) and got[None] == pytest.approx((3015 - 20) * 2 / 3)


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "x" * (i % 50) + str(i % 700)) for i in range(3000)] + [(5000 + i, "copy") for i in range(1500)]
    got = sharding.shard_by_size(spark.createDataFrame(rows, "doc_id long, text string"), shards=4, rows_per_chunk=100).toPandas()
    held = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and held.max() < 1.05 * held.min()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(0, 4, 3000), 0)
    index = FMIndex(text)
    for size in (1, 3, 6):
        phrases = np.unique(rng.integers(1, 4, (40, size)), axis=0)
        got = set(zip(*(x.tolist() for x in index.search(phrases))))
        assert got == {(p, i) for p, w in enumerate(phrases.tolist()) for i in range(len(text) - size) if text[i : i + size].tolist() == w}


@pytest.mark.parametrize("block_words", [1_000, 3])
def test_passages(spark, odd, block_words):
    items = [(1, passage(0, 30)), (2, "Short TEXT!"), (3, None), (4, "...")]
    found = decontaminate.find_passages(odd, spark.createDataFrame(items, "item_id int, text string"), block_words=block_words)
    got = Counter((r.doc_id, tuple(map(tuple, r.passage_spans)), tuple(r.passage_items)) for r in found.collect())
    hits = {(1, ((0, 30),), ("1",)): 1, (2, ((0, 30),), ("1",)): 1, (3, ((0, 30),), ("1",)): 1,
            (7, ((60, 90),), ("1",)): 1, (8, ((0, 2),), ("2",)): 2}
    assert {k: n for k, n in got.items() if k[1]} == hits and sum(got.values()) == len(ODD_ROWS)


@pytest.mark.parametrize("window", [6, 50])
def test_repeated_passages(spark, odd, window):
    # Whole texts again under later and earlier ids; that of id 9 is only shared by its copies.
    copies_of = [(30, ODD_ROWS[0][1], "a"), (31, ODD_ROWS[6][1], "a"), (-1, ODD_ROWS[-1][1], "a"), (32, ODD_ROWS[7][1], "a")]
    copies_of += [(33, "\x00 a\x00b " + passage(0, 70), "a")]  # made up: controls belong to words
    rows = ODD_ROWS + copies_of
    docs = odd.unionByName(spark.createDataFrame(copies_of, "doc_id long, text string, source string"), allowMissingColumns=True)

    def order(i):
        return float("inf") if i is None else i

    first = {}
    for i, text, _ in rows:
        words = (text or "").split()
        for a in range(len(words) - window + 1):
            w = tuple(words[a : a + window])
            first[w] = min(first.get(w, float("inf")), order(i))
    want = Counter()
    for i, text, _ in rows:
        words = (text or "").split()
        gone = {b for a in range(len(words) - window + 1) if first[tuple(words[a : a + window])] < order(i) for b in range(a, a + window)}
        kept = " ".join(w for b, w in enumerate(words) if b not in gone)
        want[(i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())] += 1
    got = repeats.remove_repeats(docs, window=window).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got) == want


def test_checkpoints_leave_the_session_as_it_was(odd):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = odd.sparkSession.conf.get(key)
    counts = checkpointed(odd.groupBy("source").count())
    assert sum(r["count"] for r in counts.collect()) == len(ODD_ROWS)
    assert odd.sparkSession.conf.get(key) == before


def test_anchor_covers():
    for window in range(6, 200):
        period, cover, size = repeats.anchor_plan(window)
        assert size > 0 and {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_near_copies(odd):
    got = {(r.doc_id, r.class_id, r.class_size) for r in near_copies.near_copies(odd).collect()}
    assert {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 3), (5, 4, 3), (6, 4, 3), (7, 7, 1), (8, 8, 2), (8, 8, 1), (None, None, 1), (9, 9, 1)} == got
    assert near_copies.drop_near_copies(odd).count() == 7


def test_repeated_blocks_do_not_part_near_copies(spark, odd):
    # Made-up texts: the second of each pair repeats its last 60 words 400 times.
    texts = [t for k in range(6) for t in (passage(k * 31, 120), passage(k * 31, 120) + (" " + " ".join(passage(k * 31, 120).split()[60:])) * 400)]
    rows = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id) for r in rows} == {(i, i // 2 * 2) for i in range(12)}


def test_revisions_form_one_class(spark, odd):
    # Made-up revisions: each replaces 18 of the 240 words before it, so only neighbours are alike.
    words, texts = passage(0, 240).split(), []
    for k in range(200):
        at = k * 18 % 234
        words[at : at + 18] = [f"r{k}x{i}" for i in range(18)][: len(words[at : at + 18])]
        texts.append(" ".join(words))
    rows = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.class_id for r in rows} == {0}


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(2)
    codes = rng.integers(1, 1 << 63, 60, dtype=np.uint64)
    docs = np.repeat([0, 1], 40)
    signed = near_copies.prob_minhash(docs, np.concatenate([codes[:40], codes[20:]]), np.ones(80), 2, 4000)
    assert abs((signed[0] == signed[1]).mean() - 1 / 3) < 0.04


def test_components_follow_long_paths(spark, odd):
    edges = [(i, i + 1) for i in range(30)] + [(100, 101), (100, 102), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 31)} | {101: 100, 102: 100} | {k: v for k, v in got.items() if k == v}


def test_licences_of_like_wording_are_told_apart(spark, odd):
    def wrapped(text, mark):
        return "\n".join(mark + line for part in text.split("\n") for line in textwrap.wrap(part, 60) or [""])

    def gnu(name, version):
        return (
            "Copyright (C) 2001 A. Maker\n\nThis program is free software; you can redistribute it and/or modify it under the terms of "
            f"the GNU {name} Public License as published by the Free Software Foundation; either version {version} of the License, or "
            f"(at your option) any later version.\n\nThis program is distributed in the hope that it will be useful."
        )

    first, second, third = licenses._BSD, licenses._BSD_CONDITIONS, licenses._NO_ENDORSEMENT
    headers = {
        "GPL-2.0": gnu("General", "2"), "GPL-3.0": gnu("General", "3"), "LGPL-2.1": gnu("Lesser General", "2.1"),
        "LGPL-3.0": gnu("Lesser General", "3"), "AGPL-3.0": gnu("Affero General", "3"), "MIT": licenses._MIT, "Apache-2.0": licenses._APACHE,
        "BSD-2-Clause": f"{first}\n\n{second}", "BSD-3-Clause": f"{first}\n\n{second}\n\n{third}",
    }
    rows = [(f"{k}/{i}", wrapped(t, mark) + "\n\nint main() {}") for k, t in headers.items() for i, mark in enumerate(("", " * ", "# "))]
    rows += [("BSD-2-Clause/one", first + second), ("BSD-3-Clause/one", first + second + third), ("GPL-2.0/tag", "// SPDX-License-Identifier: GPL-2.0")]
    rows += [("GPL-3.0/COPYING", "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nEveryone is permitted to copy"), ("GPL-3.0/x/y.c", "int x;")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: r.license for r in got} == {path: path.split("/")[0] for path, _ in rows}


def test_surrogates_keep_kind_form_and_identity(spark, odd):
    # All personal data here is made up.
    texts = ["Mail Ann.B@Mail.example.com or ann.b@mail.example.com", "card 4111 1111 1111 1111, 4111111111111111",
             "Julia Keller met Mr. Keller and Иван Петров", "ip 10.1.2.3, version 1.2.3", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(rows, "made-up key").collect()}
    a, b = re.findall(r"\S+@\S+", got[0])
    assert a.lower() == b.lower() != "ann.b@mail.example.com"
    spaced, plain = re.fullmatch(r"card ([\d ]+), (\d{16})", got[1]).groups()
    assert spaced.replace(" ", "") == plain != "4111111111111111" and spaced.count(" ") == 3
    given, family, again, ivan = re.fullmatch(r"(\w+) (\w+) met Mr\. (\w+) and (\w+) \w+", got[2]).groups()
    assert family == again != "Keller" and given in surrogates.GIVEN_NAMES["female latin"] and ivan in surrogates.GIVEN_NAMES["male cyrillic"]
    assert re.fullmatch(r"ip (?!10\.1\.2\.3)\d+\.\d+\.\d+\.\d+, version 1\.2\.3", got[3]) and got[4] is None and got[5] == ""


def test_surrogates_leave_no_part_of_a_person_or_secret(spark, odd):
    # All personal data here is made up.
    texts = {
        "John Smith and Mary Jones": "John Smith Mary Jones",
        "Julia Keller came. Keller said no, so Julia's friend left": "Julia Keller",
        "Prof. Dr. Hans O'Neill-Braun, John F. Ng and Anna Maria Li": "Hans Neill Braun John Ng Anna Maria Li",
        "token=dGhpcyBpcyBub3Q password: 'Tr0ub4dor' api_key = \"zz-Q1\" secret=hunterhunter": "dGhpcyBpcyBub3Q Tr0ub4dor hunterhunter",
        "pay DE89 3704 0044 0532 0130 00 or DE89370400440532013000": "3704 0532 DE89370400440532013000",
        f"{'a' * 90}@example.com -x@exämple.com {'0f' * 90}": f"{'a' * 90} exämple {'0f' * 90}",
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(rows, "made-up key").collect()}
    for i, private in enumerate(texts.values()):
        assert not [w for w in private.split() if re.search(rf"(?<!\w){w}(?!\w)", got[i])], got[i]
    given, family, again, friend = re.fullmatch(r"(\w+) (\w+) came\. (\w+) said no, so (\w+)'s friend left", got[1]).groups()
    assert (given, family) == (friend, again)
    spaced, plain = re.fullmatch(r"pay (DE\d\d(?: \d{4}){4} \d\d) or (DE\d{20})", got[4]).groups()
    assert spaced.replace(" ", "") == plain
    calm = spark.createDataFrame([(1, "The secret: patience. On Monday The Times wrote of New York.")], "doc_id int, text string")
    assert surrogates.replace_personal_data(calm, "k").first().n_entities == 0


def test_given_names_need_the_key(spark):
    for names in surrogates.GIVEN_NAMES.values():
        first, second = (
            spark.range(1).select(surrogates._next_names(names, key).alias("m")).first().m for key in ("one key", "another")
        )
        assert set(first) == set(first.values()) == set(names) and all(a != b for a, b in first.items())
        steps = {(names.index(b) - names.index(a)) % len(names) for a, b in first.items()}
        assert len(steps) > 5 and first != second


def test_surrogates_never_clash(spark, odd):
    entities = spark.range(3000).select(F.lit("number").alias("kind"), F.format_string("1%03d", F.col("id") % 900).alias("plain")).distinct()
    got = surrogates.surrogate_table(entities.where("plain < '1400'"), "k").toPandas()
    assert got["new"].is_unique and len(got) == 400 and not set(got["new"]) & set(got["plain"])


def test_severity_on_held_out_texts(spark, odd):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        grade = int(rng.integers(0, 3))  # made-up insults: one for grade 1, both for grade 2
        words = [f"w{w}" for w in rng.integers(0, 60, 30)] + ["blorkish", "snarfel"][:grade]
        rows.append((i, " ".join(rng.permutation(words)), grade))
    docs = spark.createDataFrame(rows, "doc_id int, text string, grade int")
    model = toxicity.fit_severity(docs, docs.where("doc_id < 400"), "grade")
    got = toxicity.score_severity(docs.where("doc_id >= 400"), model, ["grade"]).toPandas()
    assert (got["severity"].round() == got["grade"]).mean() > 0.97
    assert toxicity.score_severity(odd, toxicity.fit_severity(odd, docs.where("false"), "grade")).where("severity < 0.001").count() == len(ODD_ROWS)


def test_licences_are_found_and_inherited(spark, odd):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.txt", "code"), ("a/b/LICENSE", "Licensed under CC BY-NC 4.0."),
             ("a/c/y.txt", None), ("z.txt", "license to thrill"), ("a/b/z.txt", "x\nLicensed under the Apache License, Version 2.0."), (None, "MIT License")]
    got = {r.path: (r.license, r.inherited_from) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/b/x.txt": ("CC-BY-NC-4.0", "a/b"), "a/b/LICENSE": ("CC-BY-NC-4.0", None),
                   "a/c/y.txt": ("MIT", "a"), "z.txt": (None, None), "a/b/z.txt": ("Apache-2.0", None)}


def test_empty_tables(spark, empty):
    items = spark.createDataFrame([], "item_id int, text string")
    for result in (
        copies.exact_copies(empty), mixing.mix_sources(empty), sharding.shard_by_size(empty), decontaminate.find_passages(empty, items),
        repeats.remove_repeats(empty), near_copies.near_copies(empty), surrogates.replace_personal_data(empty, "k"),
        language_model.score_texts(empty, F.lit(False)), licenses.scan_licenses(empty.withColumn("path", F.lit("x"))),
    ):
        assert result.count() == 0


def test_fitting_severity_brings_only_telling_words_to_the_driver(spark, monkeypatch):
    """Made-up texts of many words each, one of which tells toxic texts from others."""
    docs = spark.range(400).selectExpr(
        "id as doc_id", "id % 4 = 0 as toxic",
        "concat_ws(' ', if(id % 4 = 0, 'vile', 'kind'), array_join(transform(sequence(1, 500), i -> concat('w', id * 1000 + i)), ' ')) as text",
    )
    received = []
    to_arrow = type(docs).toArrow

    def counted(df):
        table = to_arrow(df)
        received.append(table.nbytes)
        return table

    monkeypatch.setattr(type(docs), "toArrow", counted)
    model = toxicity.fit_severity(docs, docs.selectExpr("doc_id", "int(toxic) as toxic"), "toxic")
    assert sum(received) < 50_000
    scores = {r.doc_id: r.severity for r in toxicity.score_severity(docs, model).collect()}
    assert min(scores[i] for i in range(0, 400, 4)) > max(scores[i] for i in range(400) if i % 4)
