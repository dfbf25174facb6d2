"""Tokenize a corpus into files of directly addressable token ids, and read them back."""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnguard.llm.token_codes import TokenFile, encode
from txnguard.llm.word_cache import WordCache, vocabulary_file

#: Ids from which a file is closed; it takes about 14 bytes of memory for each while it is written.
IDS_PER_FILE = 8_000_000


#: Marks that follow an unaccented letter or a digit.
_MARKS = re.compile(rb"[.,;:!?](?<=[a-z0-9].)")


def words_of(text: bytes) -> list[bytes]:
    """Cut a text where no token can go on, into parts that come again often.

    For tokenizers that lower case, drop white space, and part letters from marks. Texts with
    combining accents (U+0300 to U+037F) or names of special tokens keep their case: there,
    lowering first could change the result.
    """
    if b"\xcc" not in text and b"\xcd" not in text and b"<|" not in text:
        text = text.lower()
    return _MARKS.sub(rb" \g<0>", text).split()


@cache
def word_encoder(vocabulary: str, folder: str | None) -> WordCache:
    """Ids of the parts of a text, as little-endian 32-bit numbers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_file(vocabulary, folder))

    def ids(words: list[bytes]) -> Iterator[bytes]:
        for found in tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False):
            yield array("I", found.ids).tobytes()

    return WordCache(ids)


def _shared(path: str) -> tuple[fs.FileSystem, str]:
    """File system of a folder that driver and executors share, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def _writer(folder: str, vocabulary: str, vocabulary_folder: str | None, end_id: int, ids_per_file: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _shared(folder)
        words = word_encoder(vocabulary, vocabulary_folder)
        end = np.array([end_id], "<u4").tobytes()
        part, files = TaskContext.get().partitionId(), 0
        docs, texts, held = [], [], 0

        def close() -> pa.RecordBatch:
            nonlocal docs, texts, held, files
            ids = np.frombuffer(b"".join(texts), "<u4")
            starts = np.cumsum([0, *(len(t) // 4 for t in texts)])[:-1]
            name = f"part-{part:06d}-{files:06d}.dac"
            # A second attempt of this task writes the same bytes; readers see whole files only.
            temporary = f"{root}/.{name}-{uuid.uuid4().hex}"
            with store.open_output_stream(temporary) as out:
                out.write(encode(ids, pa.table({"doc_id": pa.array(docs, pa.int64()), "start": pa.array(starts, pa.int64())})))
            store.move(temporary, f"{root}/{name}")
            done = pa.RecordBatch.from_pydict({"file": [name], "ids": [len(ids)], "documents": [len(docs)]})
            docs, texts, held, files = [], [], 0, files + 1
            return done

        for b in batches:
            for doc, text in zip(b["id"], b["text"].cast(pa.binary())):
                ids = b"".join([*words.look_up(words_of(text.as_py())), end])
                docs.append(doc.as_py())
                texts.append(ids)
                held += len(ids) // 4
                if held >= ids_per_file:
                    yield close()
        if docs:
            yield close()

    return write


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    vocabulary_folder: str | None = None,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Write the token ids of all texts to ``folder``, in ascending order of the document id.

    ``folder`` must be new and shared by driver and executors. Each document's ids end with
    ``end_id``. ``token_codes`` describes the files; the list of files, in their order, is in
    the Parquet table ``files`` beside them.

    A null text is empty. Null ids come last. Rows that repeat an id stand next to each other,
    equal rows as often as they come.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    order = [F.asc_nulls_last("id"), F.xxhash64("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order, "text")
    _make_folder(folder)
    write = _writer(folder, vocabulary, vocabulary_folder, end_id, ids_per_file)
    rows.mapInArrow(write, "file string, ids long, documents long").write.parquet(f"{folder}/files")


def _make_folder(folder: str) -> None:
    store, root = _shared(folder)
    store.create_dir(root, recursive=True)


def _reader(folder: str, ids_at_once: int) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _shared(folder)
        for b in batches:
            for name, base in zip(b["file"].to_pylist(), b["base"].to_pylist()):
                with store.open_input_file(f"{root}/{name}") as source:
                    yield from _documents(TokenFile(lambda start, size: source.read_at(size, start), source.size()), base, ids_at_once)

    return read


def _documents(tokens: TokenFile, base: int, ids_at_once: int) -> Iterator[pa.RecordBatch]:
    docs = tokens.documents()
    starts = np.append(docs["start"].to_numpy(), tokens.ids)
    first = 0
    while first < len(docs):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + ids_at_once, "right")) - 1)
        ids = tokens.tokens(int(starts[first]), int(starts[last])).astype("<u4")
        ends = pa.py_buffer(((starts[first : last + 1] - starts[first]) * 4).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [
                docs["doc_id"].slice(first, last - first).combine_chunks(),
                pa.array(base + starts[first:last]),
                pa.array(np.diff(starts[first : last + 1])),
                pa.Array.from_buffers(pa.binary(), last - first, [None, ends, pa.py_buffer(ids)]),
            ],
            ["doc_id", "start", "n_tokens", "ids"],
        )
        first = last


def read_token_files(spark: SparkSession, folder: str, ids_at_once: int = 1_000_000) -> DataFrame:
    """The documents of a folder of token files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian 32-bit numbers).
    """
    files = spark.read.schema("file string, ids long, documents long").parquet(f"{folder}/files")
    # One row for each file, thus for some million ids.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    spread = placed.repartition(max(1, files.count()), "file")
    return spread.mapInArrow(_reader(folder, ids_at_once), "doc_id long, start long, n_tokens long, ids binary")
