"""Aligned tokens against an alignment of whole texts by the bytes of their tokens."""

import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from txnguard.llm import alignment

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def ends(tokens):
    out, at = [], 0
    for t in tokens:
        at += len(t)
        out.append(at)
    return out


def test_alignment_matches_whole_texts(spark, odd):
    both = alignment.tokenizer_pair(*FILES, None)
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], FILES[1]))
    # Made-up texts with odd spaces, rare characters, controls and the names of special tokens.
    texts = ["Plain words, plainly put. Plain words!", "  two  blanks \n\n and\tlines \r\n", " ", "\n", "𓀀𓀁 漢字鿿 🙂🙂 é é", "x<|endoftext|>y <s> </s><unk> <0x41>",
             "no▁token", "fine words no▁token", "a\x00b \x1c c\x85 d\xa0e 　f", "tail ", "x" * 5000 + " end", "don't it's we'll", "der die das Straße",
             "Yes!? No... 3.14; (a), 'b', a,b,, a.b ,c \uffff, d\uffff.", "x_. y_, é."]
    rows = odd.select("doc_id", "text", "n_words", "size").unionByName(
        spark.createDataFrame([(100 + i, t, 1, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int, size int"))
    want, links = [], Counter()
    for r in rows.collect():
        x, y = a.encode(" " + (r.text or ""), add_special_tokens=False).ids, b.encode(r.text or "", num_threads=1)
        spelled = {b"".join(both.a_bytes[i] for i in x), b"".join(both.b_bytes[i] for i in y)}
        if not r.text or spelled != {(" " + r.text).encode()}:
            x, y = [], []
        end_x, end_y = ends(both.a_bytes[i] for i in x), ends(both.b_bytes[i] for i in y)
        common = sorted(set(end_x) & set(end_y))
        groups = [(",".join(str(i) for i, e in zip(x, end_x) if s < e <= t), ",".join(str(i) for i, e in zip(y, end_y) if s < e <= t)) for s, t in zip([0, *common], common)]
        pairs = [(x[end_x.index(e)], y[end_y.index(e)]) for e in common]
        links.update(pairs)
        want.append((r.doc_id, len(x), len(y), len(common), ";".join(map("|".join, groups)), pairs))
    highest = Counter()
    for (_, j), n in links.items():
        highest[j] = max(highest[j], n)
    want = Counter((*w[:5], sum(links[p] == highest[p[1]] for p in w[5]), sum(links[p] for p in w[5])) for w in want)

    aligned = alignment.align_tokens(rows, *FILES)
    got = alignment.rate_links(aligned, *FILES).drop("pairs").collect()
    assert Counter(map(tuple, got)) == want
    assert sum(r.n_a == 0 for r in got) == sum(n for w, n in want.items() if w[1] == 0) == 4


def test_no_texts(spark, empty):
    assert alignment.rate_links(alignment.align_tokens(empty, *FILES), *FILES).count() == 0
