"""License notices in texts, exact and with spelling errors.

A notice may differ from its phrase by a few characters. The phrase is cut
into one piece more than errors are allowed, so at least one piece stands in
the text unchanged. The pieces are searched first; only around the places
where one is found does the ``regex`` library look for the whole phrase with
bounded errors. It confirms the notice and tells where it stands.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.batches import map_batches
from usagelens.llm.words import alnum_words

# Phrases of license notices, in lower case without punctuation, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "released into the public domain": "public-domain",
}
LETTERS_PER_ERROR = 8


@dataclass(frozen=True)
class Notice:
    """A phrase with the pieces and the pattern that find it despite errors."""

    phrase: bytes
    label: str
    errors: int
    pieces: tuple[bytes, ...]
    pattern: regex.Pattern

    @classmethod
    def of(cls, phrase: str, label: str) -> Notice:
        text = phrase.encode()
        errors = len(text) // LETTERS_PER_ERROR
        ends = [len(text) * i // (errors + 1) for i in range(errors + 2)]
        return cls(text, label, errors, tuple(text[a:b] for a, b in zip(ends, ends[1:])), regex.compile(
            rb"(?<![^ ])(?:" + regex.escape(text, literal_spaces=True) + rb"){e<=%d}(?![^ ])" % errors,
            regex.BESTMATCH))

    def found(self, text: bytes) -> set[tuple[int, int, int]]:
        """Begin, end and number of errors of each place in ``text``, whose
        words are separated by one blank."""
        windows, margin = [], len(self.phrase) + self.errors + 1
        for piece in self.pieces:
            at = text.find(piece)
            while at >= 0:
                windows.append((max(0, at - margin), at + len(piece) + margin))
                at = text.find(piece, at + 1)
        found, reached = set(), 0
        for begin, end in sorted(windows):
            if end <= reached:
                continue
            reached = end
            for m in self.pattern.finditer(text, begin, end):
                found.add((m.start(), m.end(), sum(m.fuzzy_counts)))
        return found


def exact_places(text: bytes, phrase: bytes) -> list[int]:
    """Places where the phrase's words stand one after another; ``text`` and
    ``phrase`` have a blank before and after each word."""
    places, at = [], text.find(phrase)
    while at >= 0:
        places.append(at)
        at = text.find(phrase, at + 1)
    return places


def scan_licenses(documents: DataFrame, phrases: dict[str, str] | None = None,
                  more: dict[str, str] | None = None) -> DataFrame:
    """License notices in whole texts of ``documents`` (doc_id, text; other
    columns are ignored). Words are runs of letters and digits, in any case.

    Returns per row: ``doc_id``, ``n_words``, ``n_base`` (places where the words
    of one of ``phrases`` stand), ``first_word`` and ``last_word`` (the first and
    last of them, in words from 0; else NULL), ``base_labels`` and ``labels``
    (distinct, sorted, joined by commas; the latter also of ``more`` phrases and
    with one error in eight letters), ``score`` (1 for an exact notice, less by
    the share of wrong letters, 0 without any) and ``notices`` (label, first
    word, text as written and errors of each). NULL and empty texts have none.
    Repeated rows are judged each.
    """
    phrases = PHRASES if phrases is None else phrases
    more = MORE_PHRASES if more is None else more
    notice = pa.struct([("label", pa.string()), ("word", pa.int64()), ("text", pa.string()),
                        ("errors", pa.int32())])
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()),
        ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()),
        ("labels", pa.string()), ("score", pa.float64()), ("notices", pa.list_(notice))])
    exact = [(f" {p} ".encode(), label) for p, label in phrases.items()]
    texts = list({**more, **phrases}.items())

    def scan(batch):
        known = [Notice.of(p, label) for p, label in texts]
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            words = alnum_words(text)
            line = b" " + b" ".join(words) + b" "
            places = [(at, label) for phrase, label in exact for at in exact_places(line, phrase)]
            starts = [line.count(b" ", 0, at) for at, _ in sorted(places)]
            base = {label for _, label in places}
            found = [(n, *place) for n in known if any(p in line for p in n.pieces)
                     for place in sorted(n.found(line))]
            score = max((1 - errors / len(n.phrase) for n, _, _, errors in found), default=0.0)
            rows.append((
                doc_id, len(words), len(starts), starts[0] if starts else None,
                starts[-1] if starts else None, ",".join(sorted(base)),
                ",".join(sorted({*base, *(n.label for n, *_ in found)})), 1.0 if base else score,
                [{"label": n.label, "word": line.count(b" ", 0, begin) - 1, "errors": errors,
                  "text": line[begin:end].decode("utf-8", "replace")} for n, begin, end, errors in found]))
        return dict(zip(schema.names, map(list, zip(*rows)))) if rows else {n: [] for n in schema.names}

    return map_batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), scan, schema)
