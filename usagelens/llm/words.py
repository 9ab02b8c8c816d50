"""Splitting texts into words, and hashing words, shingles and word sequences.

Texts are handled as UTF-8 bytes: every separator is an ASCII character, so
``bytes.split`` and ``bytes.translate`` find the same words as a regular
expression over the characters would, many times faster.
"""

from __future__ import annotations

import numpy as np
import xxhash

MAX_REMEMBERED = 100_000
"""Words whose hashes a task remembers before it starts afresh."""

_ALNUM = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
    for c in range(256))
_ODD = np.array([0x9E3779B97F4A7C15], dtype=np.uint64)
_ODD2 = np.array([0xD6E8FEB86659FD93], dtype=np.uint64)


def spaced_words(text: str | None) -> list[bytes]:
    """Words between white space (blank, tab, line breaks), with A-Z in lower case."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def alnum_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, with A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(_ALNUM).split() if text else []


class WordHashes(dict):
    """64-bit hashes of words, the same in every process."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > MAX_REMEMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive word hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, length, np.uint64)
    for i in range(length):
        out = (out ^ words[i:i + n]) * _ODD
        out ^= out >> np.uint64(29)
    return mixed(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all of its bits."""
    values = values * _ODD2
    values ^= values >> np.uint64(32)
    values = values * _ODD
    return values ^ (values >> np.uint64(32))


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of a text's ``length``-word shingles; a shorter
    text has its whole word sequence as the only one, an empty text none."""
    if not len(words):
        return np.empty(0, np.uint64)
    return np.unique(sequence_hashes(words, min(length, len(words))))


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as a Spark ``bigint``."""
    return values.view(np.int64)
