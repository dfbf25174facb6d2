"""Token ids written to files and read back."""

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from txnguard.llm import token_files
from txnguard.llm.token_codes import TokenFile, encode

WORDS = "word_bpe_49k.json"


@pytest.mark.parametrize("size", [0, 1, 7, 512, 4096, 5000])
def test_every_id_can_be_read_alone(size):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, 1 << rng.integers(1, 32, size)).astype(np.uint32)
    ids[: size // 5] = 70_000  # a run that goes on in every level
    data = encode(ids, pa.table({"doc_id": pa.array([7, None]), "start": [0, size]}))
    tokens = TokenFile(lambda start, n: data[start : start + n], len(data))
    assert tokens.ids == size and tokens.documents()["doc_id"].to_pylist() == [7, None]
    assert [tokens.token(i) for i in range(size)] == ids.tolist()
    for start, end in [(0, size), *np.sort(rng.integers(0, size + 1, (50, 2)), axis=1).tolist()]:
        assert tokens.tokens(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        tokens.token(size)


@pytest.mark.parametrize("ids_per_file", [30, 8_000_000])
def test_files_hold_all_ids_in_order(spark, odd, scratch, ids_per_file):
    # Made-up texts with odd spaces, marks, controls and the names of special tokens.
    texts = ["It's  NOT one word　here", "ÅNGSTRÖM é ́x", "a\x00b\x1cc \x85 d", "x<|endoftext|>y <|startoftext|>", "漢字 🙂🙂 don't", "ΌΣΟΣ ΣΑΣ", "J̌a, <|ENDOFTEXT|>.",
             "Yes!? No... 3.14,15; (a), 'b', I'll."]
    rows = odd.select("doc_id", "text").union(spark.createDataFrame([(100 - i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    folder = f"{scratch}/{ids_per_file}"
    token_files.write_token_files(rows, folder, WORDS, 2, ids_per_file=ids_per_file)
    got = token_files.read_token_files(spark, folder, ids_at_once=100).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORDS))
    want = sorted((r.doc_id is None, r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in rows.collect())
    read = [(r.doc_id is None, r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got]
    assert sorted(read) == want and [r[:2] for r in read] == [w[:2] for w in want]
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert (len(os.listdir(folder)) > 5) == (ids_per_file == 30) and not [f for f in os.listdir(folder) if f.startswith(".part")]


def test_no_documents(spark, empty, scratch):
    token_files.write_token_files(empty, f"{scratch}/none", WORDS, 2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
