"""Directly addressable codes: token ids in a file, each readable without decoding others.

Ids are split into chunks of 8 bits. The first level holds the low chunk of every id and a
bitmap that says which ids go on; the next level holds the next chunk of those, and so on.
A directory counts the bits set before each block, so that the place of an id's next chunk
is one count away.

A file is: the levels (chunks, bitmap, directory each), an Arrow table of documents
(``doc_id``, and ``start``: the file's ids before it), a JSON footer with the places of all
these, the footer's length in 8 bytes, and ``MAGIC``.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa

MAGIC = b"DACODES1"
#: Bytes of a bitmap for each entry of its directory.
BLOCK = 64


def encode(ids: np.ndarray, docs: pa.Table) -> bytes:
    """The bytes of a file with these ids (unsigned) and documents."""
    sections: list[bytes] = []
    places: list[tuple[int, int]] = []
    size = 0

    def add(data: bytes) -> None:
        nonlocal size
        places.append((size, len(data)))
        sections.append(data)
        size += len(data)

    rest, levels = ids.astype(np.uint32), 0
    while levels == 0 or len(rest):
        goes_on = rest > 0xFF
        bitmap = np.packbits(goes_on, bitorder="little")
        add(rest.astype(np.uint8).tobytes())
        add(bitmap.tobytes())
        held = np.add.reduceat(np.bitwise_count(bitmap), np.arange(0, len(bitmap), BLOCK), dtype=np.uint64) if len(bitmap) else bitmap
        add((np.cumsum(held, dtype=np.uint64) - held).astype("<u8").tobytes())
        rest, levels = rest[goes_on] >> 8, levels + 1
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, docs.schema) as writer:
        writer.write_table(docs)
    add(sink.getvalue().to_pybytes())
    footer = json.dumps({"ids": len(ids), "levels": levels, "sections": places}).encode()
    return b"".join([*sections, footer, len(footer).to_bytes(8, "little"), MAGIC])


class TokenFile:
    """A file of token ids, read in parts.

    ``read(start, size)`` gives bytes of the file; ``size`` is the file's length.
    """

    def __init__(self, read: Callable[[int, int], bytes], size: int):
        tail = read(size - 16, 16)
        if tail[8:] != MAGIC:
            raise ValueError("not a file of token ids")
        length = int.from_bytes(tail[:8], "little")
        footer = json.loads(read(size - 16 - length, length))
        self._read, self._levels, self._sections = read, footer["levels"], footer["sections"]
        self.ids: int = footer["ids"]

    def _part(self, section: int, start: int, end: int) -> bytes:
        return self._read(self._sections[section][0] + start, end - start) if end > start else b""

    def _set_before(self, level: int, place: int) -> int:
        """Bits set in a level's bitmap before ``place``."""
        block = place // 8 // BLOCK
        if block * 8 >= self._sections[3 * level + 2][1]:  # the end of a bitmap that fills its last block
            return self._sections[3 * level + 3][1]
        before = int.from_bytes(self._part(3 * level + 2, block * 8, block * 8 + 8), "little")
        bits = int.from_bytes(self._part(3 * level + 1, block * BLOCK, place // 8 + (place % 8 > 0)), "little")
        return before + (bits & ((1 << (place - block * BLOCK * 8)) - 1)).bit_count()

    def token(self, place: int) -> int:
        """The id at ``place``, from a few bytes of each of its levels."""
        if not 0 <= place < self.ids:
            raise IndexError(place)
        value = 0
        for level in range(self._levels):
            value |= self._part(3 * level, place, place + 1)[0] << 8 * level
            if not self._part(3 * level + 1, place // 8, place // 8 + 1)[0] >> place % 8 & 1:
                break
            place = self._set_before(level, place)
        return value

    def tokens(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``."""
        out = np.zeros(end - start, np.uint32)
        held = np.arange(end - start)
        for level in range(self._levels):
            if start == end:
                break
            out[held] |= np.frombuffer(self._part(3 * level, start, end), np.uint8).astype(np.uint32) << np.uint32(8 * level)
            bits = np.frombuffer(self._part(3 * level + 1, start // 8, (end + 7) // 8), np.uint8)
            goes_on = np.unpackbits(bits, bitorder="little")[start % 8 :][: end - start].astype(bool)
            held = held[goes_on]
            start = self._set_before(level, start)
            end = start + len(held)
        return out

    def documents(self) -> pa.Table:
        return pa.ipc.open_stream(self._part(3 * self._levels, 0, self._sections[3 * self._levels][1])).read_all()
