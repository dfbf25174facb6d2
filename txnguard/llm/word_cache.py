"""Tokenizer results kept for the words that come again and again."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from typing import Any


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file; the folder may come from the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """What ``encode`` gives for each word, worked out once for all new words of a text.

    Emptied when the words in it pass ``limit`` characters, so memory stays bounded.
    """

    def __init__(self, encode: Callable[[list], Iterable[Any]], limit: int = 8_000_000):
        self._encode, self._limit, self._held, self._known = encode, limit, 0, {}

    def look_up(self, words: list) -> list:
        new = list(set(words).difference(self._known))
        if new:
            if self._held > self._limit:
                self._known, self._held = {}, 0
                new = list(set(words))
            self._known.update(zip(new, self._encode(new)))
            self._held += sum(map(len, new))
        return list(map(self._known.__getitem__, words))
