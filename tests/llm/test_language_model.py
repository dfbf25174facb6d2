"""The word-pair language model against brute-force counts and seating on small made-up rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_ROWS
from txnguard.llm import language_model


def test_seating_agrees_with_one_customer_at_a_time():
    rng = np.random.default_rng(4)
    n, others, share, discount = 60, 20.0, 0.05, 0.6

    def one_by_one():
        tables = 1
        for seated in range(1, n):
            opening = (language_model.STRENGTH + discount * (others + tables)) * share
            tables += rng.random() < opening / (opening + seated - discount * tables)
        return tables

    want = np.bincount([one_by_one() for _ in range(20_000)], minlength=20)[:20] / 20_000
    full = np.full(20_000, 1.0)
    got = language_model.seat((n * full).astype(int), others * full, share * full, discount, rng)
    assert np.abs(np.bincount(got.astype(int), minlength=20)[:20] / 20_000 - want).max() < 0.02


def test_a_busy_dish_agrees_with_one_customer_at_a_time():
    rng = np.random.default_rng(5)
    n, others, share, discount = 400, 300.0, 0.2, 0.6

    def one_by_one():
        tables = 1
        for seated in range(1, n):
            opening = (language_model.STRENGTH + discount * (others + tables)) * share
            tables += rng.random() < opening / (opening + seated - discount * tables)
        return tables

    want = np.array([one_by_one() for _ in range(4000)])
    full = np.full(4000, 1.0)
    got = language_model.seat((n * full).astype(int), others * full, share * full, discount, rng, rounds=3)
    assert abs(got.mean() - want.mean()) < 1 and abs(got.std() / want.std() - 1) < 0.1


def test_pairs_travel_as_arrays_through_the_sweeps(spark, odd):
    repeated = spark.range(5000).selectExpr("id as context", "(id * 7 + 1) % 5000 as word", "2L as n")
    counts = spark.range(5000).selectExpr("id as word", "3L as count")
    model = language_model.seat_restaurants(repeated, counts, sweeps=2, burn_in=1)
    assert model.pairs.count() == 5000 and model.seated.count() < 50


def test_probabilities_after_a_context_add_up_to_one(spark, odd):
    pairs = np.random.default_rng(0).poisson(1.5, (9, 9))
    pairs = pairs + pairs.T  # every word is followed as often as it occurs
    repeated = spark.createDataFrame([(c, w, int(pairs[c, w])) for c in range(9) for w in range(9) if pairs[c, w] > 1], "context long, word long, n long")
    counts = spark.createDataFrame([(w, int(pairs[w].sum())) for w in range(9)], "word long, count long")
    model = language_model.seat_restaurants(repeated, counts)
    words = {r.word: r for r in model.words.collect()}
    tables = {(r.context, r.word): r.kept for r in model.pairs.collect()}
    for i, unseen in enumerate(model.unseen):
        assert sum(r.share[i] for r in words.values()) + unseen == pytest.approx(1)
        for c in range(9):
            opened = sum(tables[c, w][i] if pairs[c, w] > 1 else pairs[c, w] for w in range(9))
            assert opened == words[c].opened[i] and all(1 <= tables[p][i] <= pairs[p] for p in tables)


@pytest.mark.parametrize("common", [0, 100, 1_000_000])
def test_counts_and_base_scores(odd, common):
    held = {3, 7, 8}
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + ["<end>"]) for i, t, _ in ODD_ROWS]
    seen = Counter(w for i, words in texts if i not in held for w in words)
    size = sum(seen.values()) + len(seen) + 1
    want = sorted(
        (i or 0, i in held, len(words), sum(w in seen for w in words), sum(seen.values()), round(sum(math.log10((seen[w] + 1) / size) for w in words), 6))
        for i, words in texts
    )
    got = language_model.score_texts(odd, F.col("doc_id").isin(held), common_words=common, common_pairs=common).toPandas()
    assert want == sorted(
        (0 if math.isnan(r.doc_id) else int(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
        for r in got.itertuples()
    )
    assert (got["score"] < 0).all()


def test_order_of_rare_words_counts(spark, odd):
    filler = " ".join(f"w{i} w{i}" for i in range(1500))  # more frequent than the phrase
    docs = [(i, filler) for i in range(40)] + [(100 + i, "ra rb rc rd re") for i in range(30)]
    docs += [(900, "ra rb rc rd re"), (901, "re rd rc rb ra"), (902, "w5 w5 w6 w6 w7")]
    frame = spark.createDataFrame(docs, "doc_id int, text string")
    scores = [
        {r.doc_id: (r.score, r.base_score) for r in language_model.score_texts(frame, F.col("doc_id") >= 900, common_words=n, common_pairs=n).collect()}
        for n in (10, 1_000_000)
    ]
    assert scores[0][900][0] > scores[0][901][0] + 5 and scores[0][900][0] > scores[0][900][1]
    assert scores[0][902][0] > scores[0][902][1]
    assert all(scores[0][i] == pytest.approx(scores[1][i]) for i in scores[0])
