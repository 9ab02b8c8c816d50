"""How the tokens of two tokenizers correspond, text by text and in a whole corpus.

The first tokenizer is a byte-level one of ``tokenizers``, the second one of
``sentencepiece``. Their spans in the text are coarse cuts: where a token holds
only a part of a character, or is a single byte of one, its decoded bytes tell where
it ends. Tokens then correspond if their bytes overlap.

Both tokenizers begin a new token at a blank or line break that follows another
character. A text is cut there into segments of a word or so, which are
tokenized once and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from usagelens.llm.batches import map_batches, stored
from usagelens.llm.memory import RecentResults

REMEMBERED = 250_000
"""Segments whose tokens a task remembers, at least; at most twice as many."""
LINKS_AT_ONCE = 4_000_000
"""Links that a task counts before it sends on the counts."""
FREQUENT_PAIRS = 1_000_000
"""So many counts of id pairs, the highest, go to every task; the rest are joined."""

# Leading white space and what follows it, up to a blank or line break.
_SEGMENT = re.compile(r"\s*\S+(?:[^\S \n]\s*\S+)*(?:[^\S \n]\s*\Z)?|\s+")
_WIDE_GAP = re.compile(r"\s[ \n]|\0|\s\Z")
_MARKS = ".,!"
"""A mark after a letter is a token of its own for both tokenizers."""


def segments(text: str) -> list[str]:
    """``text`` cut before each blank and line break that follows another character."""
    if _WIDE_GAP.search(text):
        return _SEGMENT.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[not text[0].strip():]


def byte_alphabet() -> dict[str, int]:
    """The bytes that the characters of byte-level tokens stand for: printable
    ones for themselves, characters from 256 on for the others in turn."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def refined(ends: np.ndarray, sure: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Byte ends of tokens: ``ends`` where these are ``sure``, else counted on from
    the last sure one by the decoded tokens' ``lengths``."""
    total = np.cumsum(lengths)
    last = np.maximum.accumulate(np.where(sure, np.arange(len(ends)), -1))
    return np.where(sure, ends, total + np.where(last < 0, 0, ends[last] - total[last]))


def _table(rows: list[tuple[int, ...]], columns: int) -> np.ndarray:
    return np.fromiter(chain.from_iterable(rows), np.int64, columns * len(rows)).reshape(-1, columns)


class TokenAligner:
    """Aligns tokens of two tokenizer files."""

    def __init__(self, first: str, second: str):
        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=second)
        alphabet, vocabulary = byte_alphabet(), self.first.get_vocab()
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = bytes(map(alphabet.get, token)) if all(c in alphabet for c in token) else token.encode()
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        if any("\n" in p or "▁" in p.lstrip("▁") or any(a.isalpha() and b in _MARKS for a, b in zip(p, p[1:]))
               for p in pieces):
            raise ValueError("the second tokenizer has tokens that reach across words")
        self.single_byte = np.array([self.second.is_byte(i) for i in range(len(pieces))])
        self.second_bytes = [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode()
                             for p, byte in zip(pieces, self.single_byte)]
        self.lengths = [np.array(list(map(len, b))) for b in (self.first_bytes, self.second_bytes)]
        # The text of an id inside a group, and at the end of its side of the group.
        self.names = [[f"{i}{end}" for i in range(len(b)) for end in (",", last)]
                      for b, last in ((self.first_bytes, "|"), (self.second_bytes, ";"))]
        self.code = np.uint32 if len(self.first_bytes) * len(pieces) < 1 << 32 else np.uint64
        self.marks = {}
        for mark in _MARKS:
            (names, codes, n), (word_names, word_codes, word_n) = self.aligned([f" a{mark}", " a"])
            self.marks[mark] = names[len(word_names):], codes[len(word_codes):], n - word_n
        self.words = RecentResults(self.aligned_words, REMEMBERED)

    def token_ends(self, text: str) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and byte ends of both tokenizers' tokens of ``text``, which begins with a blank."""
        tokens = self.first.encode(text, add_special_tokens=False)
        ids, spans = np.array(tokens.ids), _table(tokens.offsets, 2)
        characters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        at = np.concatenate([[0], np.cumsum(1 + (characters > 0x7F) + (characters > 0x7FF) + (characters > 0xFFFF))])
        whole = np.append(spans[1:, 0] >= spans[:-1, 1], True)
        first = ids, refined(at[spans[:, 1]], whole, self.lengths[0][ids])
        pieces = self.second.encode(text[1:], return_type="proto").pieces
        ids, begins, ends = _table([(p.id, p.begin, p.end) for p in pieces], 3).T
        part = self.single_byte[ids] & (begins == ends)
        return [first, (ids, refined(ends + 1, ~part, self.lengths[1][ids]))]

    def aligned(self, segments: list[str]) -> list[tuple[str, bytes, int] | None]:
        """For each segment the text of its groups, the codes of its links, and its
        numbers of tokens (the first's times 2**32, and the second's); None if the
        tokens of either tokenizer don't give back the segment."""
        if len(segments) > 1 and any(s[-1].isspace() for s in segments):
            # White space at the end of a text would join what follows it.
            out = dict(zip(inner := [s for s in segments if not s[-1].isspace()], self.aligned(inner)))
            return [out[s] if s in out else self.aligned([s])[0] for s in segments]
        if not segments:
            return []
        # A first word lets any segment stand after another one, as in its text.
        parts = [" a", *segments]
        text = "".join(parts)
        (a, a_ends), (b, b_ends) = self.token_ends(text)
        until = np.cumsum([len(p.encode()) for p in parts])
        ending = np.zeros(until[-1] + 1, np.uint8)
        ending[a_ends] += 1
        ending[b_ends] += 2
        cuts, groups = np.flatnonzero(ending), np.flatnonzero(ending == 3)
        codes = (a[np.searchsorted(a_ends, cuts)].astype(self.code) * self.code(len(self.second_bytes))
                 + b[np.searchsorted(b_ends, cuts)].astype(self.code))
        names, group = [], []
        for side, (ids, ends) in enumerate(((a, a_ends), (b, b_ends))):
            own = np.searchsorted(groups, ends)
            names += map(self.names[side].__getitem__, (2 * ids + (groups[own] == ends)).tolist())
            group.append(2 * own + side)
        order = np.argsort(np.concatenate(group), kind="stable").tolist()
        names = [names[i] for i in order]
        in_a, in_b, in_cuts = (np.searchsorted(x, until, "right").tolist() for x in (a_ends, b_ends, cuts))
        right = (b"".join(map(self.first_bytes.__getitem__, a.tolist())) == text.encode()
                 == b"".join(map(self.second_bytes.__getitem__, b.tolist())))
        out = []
        for i, segment in enumerate(segments):
            m, n = in_a[i], in_b[i]
            k, l = in_a[i + 1], in_b[i + 1]
            same = right or (b"".join(self.first_bytes[x] for x in a[m:k]) == segment.encode()
                             == b"".join(self.second_bytes[x] for x in b[n:l]))
            out.append(("".join(names[m + n:k + l]), codes[in_cuts[i]:in_cuts[i + 1]].tobytes(),
                        (k - m << 32) + l - n) if same else None)
        return out

    def aligned_words(self, segments: list[str]) -> list[tuple[str, bytes, int] | None]:
        """The same as ``aligned``; a word with a mark behind it is put together
        from both, so that it is tokenized once for all marks."""
        stems = [s[:-1] if s[-1] in _MARKS and s[-2:-1].isalpha() else s for s in segments]
        known = {s: self.words.remembered(s) for s in set(stems)}
        new = [s for s, result in known.items() if result is None]
        known.update(zip(new, self.aligned(new)))
        return [known[stem] and (known[stem] if stem is segment else tuple(
            a + b for a, b in zip(known[stem], self.marks[segment[-1]]))) for stem, segment in zip(stems, segments)]

    def texts(self, texts: list[str | None]) -> list[tuple[str, bytes, int]]:
        """What ``aligned`` tells of whole texts; nothing where it is None for a part."""
        split = [segments(" " + text) if text else [] for text in texts]
        self.words.prepare(chain.from_iterable(split))
        out = []
        for words in split:
            parts = list(map(self.words.__getitem__, words))
            if not all(parts):
                parts = []
            out.append(("".join([p[0] for p in parts]), b"".join([p[1] for p in parts]), sum([p[2] for p in parts])))
        return out


@lru_cache(maxsize=1)
def aligner(first: str, second: str) -> TokenAligner:
    """The aligner of two files, kept by the worker process."""
    return TokenAligner(first, second)


def _pair_counts(links: DataFrame, code: np.dtype) -> DataFrame:
    """How many links of all texts join each pair of ids: ``code`` and ``n``."""
    def counted(parts):
        found, n = np.unique(np.frombuffer(b"".join(parts), code), return_counts=True)
        return pa.RecordBatch.from_pydict({"code": found.astype(np.int64), "n": n})

    def run(batches):
        parts, size = [], 0
        for batch in batches:
            for part in batch.column("links").to_pylist():
                parts.append(part)
                size += len(part)
                if size >= LINKS_AT_ONCE * np.dtype(code).itemsize:
                    yield counted(parts)
                    parts, size = [], 0
        yield counted(parts)

    return links.select("links").mapInArrow(run, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))


def _with_count_sums(rows: DataFrame, counts: DataFrame, code: np.dtype, frequent: int) -> DataFrame:
    """``rows`` with ``n_best`` and ``count_sum`` of their ``links``.

    ``frequent`` bounds what every task gets of ``counts`` (code, n, best). Links
    with other pairs, if there are any, are looked up by a join."""
    spark = rows.sparkSession
    top = counts.orderBy(F.desc("n"), "code").limit(frequent).toArrow().sort_by("code")
    known = spark.sparkContext.broadcast(tuple(top.column(c).to_numpy() for c in ("code", "n", "best")))
    schema = pa.schema([("row", pa.int64()), ("n_best", pa.int64()), ("count_sum", pa.int64()),
                        ("others", pa.list_(pa.int64()))])

    def add_up(batch):
        codes, n, best = known.value
        links = [np.frombuffer(part, code).astype(np.int64) for part in batch.column("links").to_pylist()]
        ends = np.cumsum([0, *map(len, links)])
        links = np.concatenate([*links, np.empty(0, np.int64)])
        at = np.minimum(np.searchsorted(codes, links), max(len(codes) - 1, 0))
        found = codes[at] == links if len(codes) else np.zeros(len(links), bool)
        sums = [np.concatenate([[0], np.cumsum(np.where(found, values[at], 0))]) if len(codes) else np.zeros(len(links) + 1)
                for values in (best, n)]
        n_best, count_sum = (total[ends[1:]] - total[ends[:-1]] for total in sums)
        return {"row": batch.column("row"), "n_best": n_best.astype(np.int64), "count_sum": count_sum.astype(np.int64),
                "others": [links[a:b][~found[a:b]] for a, b in zip(ends, ends[1:])]}

    sums = map_batches(rows.select("row", "links"), add_up, schema)
    if counts.count() > frequent:
        sums = stored(sums, "link-counts")
        others = (sums.select("row", F.explode("others").alias("code")).groupBy("row", "code")
                  .agg(F.count(F.lit(1)).alias("links")).join(counts, "code").groupBy("row").agg(
                      F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                      F.sum(F.col("links") * F.col("n")).alias("count_sum")))
        sums = sums.drop("others").unionByName(others).groupBy("row").agg(
            F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("links").join(sums.select("row", "n_best", "count_sum"), "row")


def align_tokens(documents: DataFrame, first: str, second: str, describe: Callable[[str], str] = str,
                 frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Align the tokens of two tokenizer files on ``documents`` (doc_id, text; other
    columns are ignored).

    The first tokenizer gets a blank before each text, which the second adds
    itself. Tokens are cut into groups where tokens of both end; a link is a token
    of each with overlapping bytes. Returns per row, repeated ones too: ``doc_id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose
    id pair is the most frequent one of its second id, ties included),
    ``count_sum`` (of the counts of all links' id pairs in the corpus) and
    ``groups``: what ``describe`` makes of a text like ``a1,a2|b1;a3|b2``, the ids of
    both by group. NULL and empty texts, and texts that the tokens don't give back,
    have no tokens: zeros, and the description of ''.

    Texts are tokenized once; the ids of their links are kept in the work area.
    """
    aligned = aligner(first, second)
    code, pieces = aligned.code, len(aligned.second_bytes)
    numbers = ("n_a", "n_b", "n_groups", "n_links")
    schema = pa.schema([("doc_id", pa.int64()), *[(name, pa.int64()) for name in numbers],
                        ("groups", pa.string()), ("links", pa.binary())])

    def align(batch):
        found = aligner(first, second).texts(batch.column("text").to_pylist())
        return {"doc_id": batch.column("doc_id"), "n_a": [n >> 32 for _, _, n in found],
                "n_b": [n & 0xFFFFFFFF for _, _, n in found], "n_groups": [g.count(";") for g, _, _ in found],
                "n_links": [len(c) // np.dtype(code).itemsize for _, c, _ in found],
                "groups": [describe(g[:-1]) for g, _, _ in found], "links": [c for _, c, _ in found]}

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(map_batches(texts, align, schema).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = _pair_counts(rows, code).withColumn("b", F.col("code") % pieces)
    counts = stored(counts, "pair-counts")
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    counts = counts.join(highest, "b").select("code", "n", (F.col("n") == F.col("highest")).alias("best"))
    return _with_count_sums(rows, counts, code, frequent).select(
        "doc_id", *numbers, "n_best", "count_sum", "groups")
