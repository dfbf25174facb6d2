"""Align the tokens of a byte-level tokenizer with those of a sentence-piece tokenizer."""

from __future__ import annotations

import gc
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.llm.word_cache import WordCache, vocabulary_file

#: Put before a mark that follows a letter, so that it is looked up apart from the word before it.
_AFTER_LETTER = "\uffff"
_BLANKS = re.compile(r"(?<=\S) (?=\S)")
_MARKS = re.compile(r"[.,;:!?](?<=[A-Za-z].)")
_SPACE = "▁"
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def _bytes_of_letters() -> dict[str, int]:
    """Byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, all other bytes, in order, for the
    characters from U+0100.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Both tokenizers, the bytes of their tokens, and all pairs of tokens that can end together."""

    def __init__(self, byte_file: str, piece_file: str, folder: str | None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(vocabulary_file(byte_file, folder))
        self.a.encode_special_tokens = True  # their names are plain text
        self.b = SentencePieceProcessor(model_file=vocabulary_file(piece_file, folder))
        letters = _bytes_of_letters()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.is_byte = [bool(_BYTE_PIECE.fullmatch(p)) for p in pieces]
        self.b_bytes = [
            bytes.fromhex(p[3:5]) if byte else p.replace(_SPACE, " ").encode() for p, byte in zip(pieces, self.is_byte)
        ]
        self.a_names, self.b_names = ([str(i) for i in range(len(t))] for t in (self.a_bytes, self.b_bytes))
        # Whether pieces end before each blank between words, and before marks after letters. Byte-level tokens always do.
        self.parts_words = not any(re.search(f"[^{_SPACE}]{_SPACE}", p) for p in pieces)
        self.parts_marks = self.parts_words and not any(_MARKS.search(p) for p in pieces)

    @cached_property
    def pairs(self) -> np.ndarray:
        """Rows of two ids whose tokens can end together: one token's bytes end with the other's.

        This depends on the vocabularies alone, so a table with one entry for each pair is
        of the same size for every corpus.
        """
        found = set()
        for tokens, others, turned in ((self.a_bytes, self.b_bytes, False), (self.b_bytes, self.a_bytes, True)):
            by_bytes = defaultdict(list)
            for i, token in enumerate(others):
                by_bytes[token].append(i)
            for i, token in enumerate(tokens):
                for start in range(len(token)):
                    found.update((j, i) if turned else (i, j) for j in by_bytes.get(token[start:], ()))
        return np.array(sorted(found), np.int64)

    @cached_property
    def places(self) -> dict[tuple[int, int], int]:
        return {pair: i for i, pair in enumerate(map(tuple, self.pairs.tolist()))}

    @cached_property
    def words(self) -> WordCache:
        return WordCache(self.align)

    def align(self, words: list[str]) -> Iterator[tuple[int, int, int, str, bytes] | None]:
        """For each text, with a blank put before it: numbers of tokens and groups, groups, pairs.

        None where the tokens do not spell the text.
        """
        plain = [w.replace(_AFTER_LETTER, "a", 1) if w.startswith(_AFTER_LETTER) else w for w in words] if self.parts_marks else words
        found_a = self.a.encode_batch([" " + w for w in plain], add_special_tokens=False)
        found_b = self.b.encode(plain, return_type="proto", num_threads=1)
        for word, asked, a, b in zip(plain, words, found_a, found_b):
            text, a_ids, b_pieces = (" " + word).encode(), a.ids, b.pieces
            b_ids = [p.id for p in b_pieces]
            if b"".join([self.a_bytes[i] for i in a_ids]) != text or b"".join([self.b_bytes[i] for i in b_ids]) != text:
                yield None
                continue
            if len(text) == len(word) + 1:  # each character is a byte, so no token holds a part of one
                a_ends, b_ends = [end for _, end in a.offsets], [p.end + 1 for p in b_pieces]
            else:
                a_ends, b_ends = self._ends_by_offsets(word, a_ids, a.offsets), self._ends_by_spans(b_pieces, b_ids)
            a_names, b_names = [self.a_names[i] for i in a_ids], [self.b_names[i] for i in b_ids]
            b_after = dict(zip(b_ends, range(1, len(b_ends) + 1)))
            groups, pairs, i, j = [], array("i"), 0, 0
            for k, end in enumerate(a_ends, 1):
                m = b_after.get(end)
                if m:
                    groups.append(f"{','.join(a_names[i:k])}|{','.join(b_names[j:m])}")
                    pairs.append(self.places[a_ids[k - 1], b_ids[m - 1]])
                    i, j = k, m
            if word is not asked:  # without the letter put before the mark
                yield len(a_ids) - 1, len(b_ids) - 1, len(groups) - 1, ";".join(groups[1:]), pairs[1:].tobytes()
            else:
                yield len(a_ids), len(b_ids), len(groups), ";".join(groups), pairs.tobytes()

    def _ends_by_offsets(self, word: str, ids: list[int], offsets: list[tuple[int, int]]) -> list[int]:
        """Byte after each token of the first tokenizer.

        Offsets count characters. Where several tokens share a character, their own bytes part it.
        """
        at = range(len(word) + 2)
        if not word.isascii():
            at = [0, *np.cumsum([1, *(len(c.encode()) for c in word)]).tolist()]
        ends, end = [], 0
        for k, (_, stop) in enumerate(offsets):
            whole = k + 1 == len(offsets) or offsets[k + 1][0] >= stop
            end = at[stop] if whole else end + len(self.a_bytes[ids[k]])
            ends.append(end)
        return ends

    def _ends_by_spans(self, pieces, ids: list[int]) -> list[int]:
        """Byte after each token of the second; spans count from the blank put before the text.

        Of the byte tokens of a character only the last has a span, so each is one byte long.
        """
        ends, end = [], 0
        for piece, i in zip(pieces, ids):
            end = end + 1 if self.is_byte[i] else piece.end + 1
            ends.append(end)
        return ends

    def _whole(self, text: str) -> tuple[int, int, int, str, bytes] | None:
        return next(self.align([text]))

    def document(self, text: str) -> tuple[int, int, int, str, bytes]:
        """The same for a whole text; zeros where it is empty or its tokens do not spell it."""
        nothing = (0, 0, 0, "", b"")
        if not text:
            return nothing
        if _AFTER_LETTER in text or not self.parts_words:
            return self._whole(text) or nothing
        words = self.words.look_up(_BLANKS.split(_MARKS.sub(rf" {_AFTER_LETTER}\g<0>", text) if self.parts_marks else text))
        if None in words:
            return self._whole(text) or nothing
        a, b, groups, names, pairs = zip(*words)
        return sum(a), sum(b), sum(groups), ";".join(names), b"".join(pairs)


@cache
def tokenizer_pair(byte_file: str, piece_file: str, folder: str | None) -> TokenizerPair:
    """Both tokenizers, loaded once in each process."""
    return TokenizerPair(byte_file, piece_file, folder)


def align_tokens(
    docs: DataFrame,
    byte_file: str,
    piece_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    vocabulary_folder: str | None = None,
) -> DataFrame:
    """Where two tokenizers agree in each text.

    ``byte_file`` is a byte-level vocabulary of the tokenizers library (A), ``piece_file`` a
    sentence-piece model with byte fallback (B). B puts a blank before a text, so A gets one too.

    Returns one row per input row: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``groups`` (``a1,a2|b1;a3|b2``: ids of tokens between two places where tokens of both
    kinds end) and ``pairs``: for each group, the last A and B token, as 32-bit numbers of
    rows of ``TokenizerPair.pairs``.

    Character offsets and piece spans give the ends of tokens; the bytes of the tokens part
    characters that several tokens share. Words are aligned once and reused.

    Null and empty texts have no tokens, nor have texts that the tokens do not spell, such as
    those with U+2581.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizer_pair(byte_file, piece_file, vocabulary_folder)
        gc.disable()  # very many small tuples and no cycles among them: searching for those takes a third of the time
        try:
            for b in batches:
                for first in range(0, len(b), 64):
                    part = b.slice(first, 64)
                    rows = zip(*(both.document(t.as_py() or "") for t in part["text"]))
                    yield pa.RecordBatch.from_arrays([part["id"], *map(pa.array, rows)], ["id", "n_a", "n_b", "n_groups", "groups", "pairs"])
        finally:
            gc.enable()

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    aligned = texts.mapInArrow(align, f"id {kind}, n_a long, n_b long, n_groups long, groups string, pairs binary")
    return aligned.withColumnRenamed("id", id_col)


def count_pairs(aligned: DataFrame, size: int) -> np.ndarray:
    """How often each pair is linked in all texts; ``size`` is the number of pairs there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for b in batches:
            for pairs in b["pairs"]:
                np.add.at(total, np.frombuffer(pairs.as_buffer(), "<i4"), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": used, "n": total[used]})

    found = aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(size, np.int64)
    counts[found["pair"]] = found["n"]
    return counts


def rate_links(aligned: DataFrame, byte_file: str, piece_file: str, vocabulary_folder: str | None = None) -> DataFrame:
    """Add how well each text's links agree with the rest of the corpus.

    A link is two tokens of different kinds that end together. ``n_best`` counts the links
    whose pair is the most frequent of its B token, ties included; ``count_sum`` adds up the
    corpus-wide counts of all links. ``aligned`` is read twice: store it first.
    """
    pairs = tokenizer_pair(byte_file, piece_file, vocabulary_folder).pairs
    counts = count_pairs(aligned, len(pairs))
    highest = np.zeros(pairs[:, 1].max() + 1, np.int64)
    np.maximum.at(highest, pairs[:, 1], counts)
    best = counts == highest[pairs[:, 1]]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            links = [np.frombuffer(p.as_buffer(), "<i4") for p in b["pairs"]]
            n_best = pa.array([int(best[x].sum()) for x in links], pa.int64())
            total = pa.array([int(counts[x].sum()) for x in links], pa.int64())
            yield pa.RecordBatch.from_arrays([*b.columns, n_best, total], [*b.schema.names, "n_best", "count_sum"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema)
    return aligned.mapInArrow(rate, f"{kinds}, n_best long, count_sum long")
