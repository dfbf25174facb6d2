"""Vectorised words and word-window hashes for text columns inside Arrow tasks.

Texts are cut and hashed as whole arrays of bytes, in slices of about
``SLICE_BYTES``, so a task's memory does not grow with the number of rows or
with its batch size (a single longer text makes a slice of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


#: Marks of a separator, and of one that also ends a piece of text. UTF-8 has neither byte.
GAP, STOP = 0xFF, 0xFE


def _separated_by(separators: bytes, lower: bool, stops: bytes = b"") -> np.ndarray:
    """Byte table: a mark for separators, else the byte itself (A-Z lowered on request)."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = GAP
    table[np.frombuffer(stops, np.uint8)] = STOP
    return table


SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Words between white space, unchanged.
RAW_WORDS = _separated_by(SPACES, lower=False)
#: The same with A-Z lowered.
LOWER_WORDS = _separated_by(SPACES, lower=True)
#: Letters, digits and everything outside ASCII, with A-Z lowered.
PLAIN_WORDS = _separated_by(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)
#: Words between blanks and tabs with A-Z lowered; punctuation and line ends stop a piece.
PIECE_WORDS = _separated_by(b"\x20\x09", lower=True, stops=b".,;:!?\n\x0b\x0c\r")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), kept for the next slice."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[int(base)] = have = np.multiply.accumulate(have)
    return have[:n]


def window_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of codes[start:end] for each pair; equal runs have equal hashes wherever they stand."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(codes) + 1)[starts])


@dataclass
class Slice:
    """Words of the texts ``first`` to ``first + len(counts)`` of a column."""

    first: int
    counts: np.ndarray  # words of each text
    data: np.ndarray  # the slice's bytes after the byte table
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    codes: np.ndarray  # hash of each word

    def beginnings(self, words: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of the given words, each longer than that."""
        code = np.full(len(words), size, np.uint64)
        for i in range(size):
            code = code * _BASE + _BYTE_CODES[self.data[self.starts[words] + i]]
        return mix(code)

    @property
    def docs(self) -> np.ndarray:
        """Each word's text, counted from the slice's first."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def bounds(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.concatenate([[0], np.cumsum(self.counts)])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all windows of ``size`` words inside one text, and their texts."""
        room = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.codes))
        starts = np.flatnonzero(room >= size)
        return starts, self.docs[starts]

    def run_hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Signed 64-bit hashes of the ``size`` words from each start."""
        return window_hashes(self.codes, starts, starts + size).view(np.int64)


def slices(column: pa.Array, table: np.ndarray) -> Iterator[Slice]:
    """Cut a text column into slices of words; null has none."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        edge = offsets[first : last + 1] - offsets[first]
        data = table[raw[offsets[first] : offsets[last]]]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = data < STOP
        cut = edge[(edge > 0) & (edge < len(data))]  # a word ends with its text
        begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        begins[cut] |= inside[1:-1][cut]
        stops[cut - 1] |= inside[1:-1][cut - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        counts = np.diff(np.searchsorted(starts, edge))
        yield Slice(first, counts, data, starts, ends, window_hashes(_BYTE_CODES[data], starts, ends))
        first = last
