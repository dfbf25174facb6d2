"""Phrases that keep company, against a plain count of all of them."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnguard.llm import phrases


def plain_phrases(rows, longest, least, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        found = {w: a for w, a in f.items() if len(w) > 1 and a >= least}
        kept = []
        for w, a in found.items():
            around = (v for v, b in found.items() if len(v) > len(w) and b >= a)
            if any(v[i : i + len(w)] == w for v in around for i in range(len(v) - len(w) + 1)):
                continue
            score, k = min((1000 * a * totals[lang] // (f[w[:k]] * f[w[k:]]), k) for k in range(1, len(w)))
            kept.append((-score, -a, " ".join(w).encode(), f[w[:k]], f[w[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_phrases_match_a_plain_count(spark, odd, seed):
    rng = np.random.default_rng(seed)
    # Made-up texts over few words, with fixed phrases, odd characters and pieces.
    vocabulary = ["a", "B", "b", "é", "\x00", "a\x01", "\x1f", "zz", "New York City", "of  the\tkind", "long fixed phrase of six words", "x.", "y,z", "q\n"]
    rows = [(" ".join(rng.choice(vocabulary, rng.integers(0, 60))), [None, "en", "de"][i % 3]) for i in range(300)]
    rows += [(None, "en"), ("", None), (" \n.", "fr"), ("one two " * 3000, "de")]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(7).withColumns({"words": F.lit(1), "a": F.lit(2), "rank": F.lit(3)})
    got = phrases.mine_phrases(docs, least=12, top=40).collect()
    assert sorted(map(tuple, got)) == plain_phrases(rows, 5, 12, 40) and len(got) > 60


def test_no_phrases(spark, odd):
    docs = spark.createDataFrame([(None, None)], "text string, lang string")
    assert phrases.mine_phrases(docs).count() == phrases.mine_phrases(docs.where("false")).count() == 0


def test_scores_past_64_bits(spark, odd, monkeypatch):
    # Made-up counts: a pair found 3 * 10**12 times among 10**13 words.
    times = 3 * 10**12
    counts = spark.createDataFrame([("en", w, times) for w in (["a"], ["b"], ["a", "b"])], "lang string, words array<string>, a long")
    totals = spark.createDataFrame([("en", 10**13)], "lang string, n long")
    monkeypatch.setattr(phrases, "count_phrases", lambda *_: (counts, totals))
    (row,) = phrases.mine_phrases(totals).collect()
    assert row.score == 1000 * times * 10**13 // times**2 and row.phrase == "a b"
