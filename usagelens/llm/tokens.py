"""Token ids of texts from a tokenizer file that splits at white space."""

from __future__ import annotations

import unicodedata
from itertools import chain

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from usagelens.llm.memory import RecentResults

REMEMBERED = 150_000
"""Words whose ids are remembered, at least; at most twice as many."""


class WordTokens:
    """Token ids (little-endian unsigned 32-bit) of words between white space.

    For a tokenizer that drops white space and puts text into lower case, the
    ids of a text are those of its words in turn, so each word is encoded once.
    Words of letters alone need neither normalization nor a pattern; they go to
    a tokenizer without these, many at a time.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self._whole = Tokenizer.from_file(path)
        self._letters = Tokenizer(self._whole.model)
        self._letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(" ", behavior="removed"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self._marks = {mark: _packed(self._whole.encode(chr(mark), add_special_tokens=False).ids) for mark in b".,!"}
        self._known = RecentResults(self._ids, remembered)

    def texts(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for NULL."""
        split = [t.encode("utf-8", "replace").lower().split() if t else [] for t in texts]
        self._known.prepare(chain.from_iterable(split))
        return [b"".join(map(self._known.__getitem__, words)) for words in split]

    def _ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word. A word of letters with a mark behind it is put
        together from both, so that it is encoded once for all marks."""
        out, plain, other = {}, {}, []
        for word in words:
            text, mark = word.decode(), word[-1] in self._marks
            stem = text[:-1] if mark else text
            if not (stem.isalpha() and stem.lower() == stem and unicodedata.is_normalized("NFC", stem)):
                other.append((word, text))
            elif mark and (known := self._known.remembered(word[:-1])):
                out[word] = known + self._marks[word[-1]]
            else:
                plain.setdefault(stem, []).append(word)
        out.update((word, _packed(e.ids)) for (word, _), e in zip(other, self._whole.encode_batch_fast(
            [text for _, text in other], add_special_tokens=False)))
        stems = list(plain)
        for i in range(0, len(stems), 1024):
            part = stems[i:i + 1024]
            e = self._letters.encode(" ".join(part), add_special_tokens=False)
            ids = _packed(e.ids)
            at = (np.searchsorted(np.array(e.word_ids), np.arange(len(part) + 1)) * 4).tolist()
            for stem, a, b in zip(part, at, at[1:]):
                for word in plain[stem]:
                    out[word] = ids[a:b] + self._marks.get(word[-1], b"")
        return [out[word] for word in words]


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
