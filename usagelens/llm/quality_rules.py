"""Quality rules for documents: counts, and distance from normal text.

Beside plain counts, a document is compared with its language: how often
letters, capitals, digits and other kinds of characters occur, and how often
each of the language's most common short words does. Both histograms are held
against those of all documents in the language by the Jensen-Shannon distance.
Texts that are too short for a meaningful histogram pass.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.batches import map_batches
from usagelens.llm.words import WordHashes, sequence_hashes

COMMON_WORDS = 40
SHORT = 5
"""Longest common words, in bytes."""
LEAST_CHARACTERS = 200
LEAST_WORDS = 100
"""Shorter texts aren't held against the histograms."""
FARTHEST_CHARACTERS = 0.35
FARTHEST_WORDS = 0.45

# Kinds of characters: lower-case and upper-case ASCII letters, digits, white
# space, sentence marks, other ASCII characters, and all others (by UTF-8 byte).
_KINDS = np.array([
    0 if 97 <= c <= 122 else 1 if 65 <= c <= 90 else 2 if 48 <= c <= 57 else 3 if chr(c).isspace() and c < 128
    else 4 if chr(c) in ".,;:!?'\"()-" else 5 if c < 128 else 6 for c in range(256)], np.uint8)
KINDS = 7
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def character_histogram(raw: bytes) -> np.ndarray:
    return np.bincount(_KINDS[np.frombuffer(raw, np.uint8)], minlength=KINDS)


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance (0 to 1) of two histograms."""
    p, q = p / max(1, p.sum()), q / max(1, q.sum())
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return float(np.sqrt(max(0.0, parts.sum() / 2)))


def repeated_words(hashes: np.ndarray, window: int = 3) -> int:
    """Words that lie in a run of ``window`` words which the text has twice or more."""
    runs = sequence_hashes(hashes, window)
    _, which, count = np.unique(runs, return_inverse=True, return_counts=True)
    covered = np.zeros(len(hashes) + 1, np.int64)
    at = np.flatnonzero(count[which] > 1)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + window, -1)
    return int((np.cumsum(covered) > 0).sum())


def language_references(documents: DataFrame) -> dict[str | None, tuple[np.ndarray, dict[bytes, int]]]:
    """Histograms of all ``documents`` (text, lang) for each language: kinds of
    characters, and the counts of the most common short words; the word b""
    stands for all others."""
    def count(batch):
        found: dict[str | None, Counter] = {}
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            raw = (text or "").encode("utf-8", "replace")
            counts = found.setdefault(lang, Counter())
            words = raw.translate(_PLAIN).split()
            short = [w for w in words if len(w) <= SHORT]
            counts.update(short)
            counts[b""] += len(words) - len(short)
            for kind, n in enumerate(character_histogram(raw).tolist()):
                counts[kind] += n
        rows = [(lang, k if isinstance(k, int) else None, None if isinstance(k, int) else k, n)
                for lang, counts in found.items() for k, n in counts.items()]
        return {name: [r[i] for r in rows] for i, name in enumerate(("lang", "kind", "word", "n"))}

    totals = map_batches(documents.select("text", "lang"), count, pa.schema([
        ("lang", pa.string()), ("kind", pa.int32()), ("word", pa.binary()), ("n", pa.int64())])).groupBy(
        "lang", "kind", "word").agg(F.sum("n").alias("n")).persist()
    try:
        words = totals.where("length(word) > 0")
        rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
        common = words.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS).collect()
        all_words = {r["lang"]: r["n"] for r in totals.where("word is not null").groupBy("lang").agg(
            F.sum("n").alias("n")).collect()}
        kinds = totals.where("kind is not null").collect()
    finally:
        totals.unpersist()
    out = {lang: (np.zeros(KINDS), {}) for lang in all_words}
    for r in kinds:
        out[r["lang"]][0][r["kind"]] = r["n"]
    for r in common:
        out[r["lang"]][1][bytes(r["word"])] = r["n"]
    for lang, (_, counts) in out.items():
        counts[b""] = all_words[lang] - sum(counts.values())
    return out


def check_quality(documents: DataFrame, references: dict) -> DataFrame:
    """Check whole texts of ``documents`` (doc_id, text, lang; other columns are
    ignored) against counts and the ``references`` of their language.

    Returns per row: ``doc_id``, ``n_words`` (between white space),
    ``word_chars`` (characters in them), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in runs of three that the text has twice or more),
    ``base_failed`` (under 50 words, or over half of them repeated), ``kept``
    (neither that nor too far from the language), ``character_distance`` and
    ``word_distance`` (NULL for texts too short to tell). A NULL text has no
    words. A language without a reference is not compared. Repeated rows are
    judged each.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
        ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("character_distance", pa.float64()),
        ("word_distance", pa.float64())])
    hashes = WordHashes()

    def check(batch):
        rows = []
        for doc_id, text, lang in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "lang"))):
            raw = (text or "").encode("utf-8", "replace")
            words = raw.split()
            lines = [line for line in raw.split(b"\n") if line.strip()]
            repeated = repeated_words(hashes.of(words))
            letters = b"".join(words)
            characters, common = distances(raw, *references[lang]) if lang in references else (None, None)
            failed = len(words) < 50 or 100 * repeated > 50 * len(words)
            rows.append((
                doc_id, len(words), len(letters) - len(letters.translate(None, _KEEP)),
                len(raw) - len(raw.translate(None, b"#*$%&|<>")), len(lines) - len(set(lines)), repeated,
                failed, not failed and (characters or 0) <= FARTHEST_CHARACTERS
                and (common or 0) <= FARTHEST_WORDS, characters, common))
        return dict(zip(schema.names, map(list, zip(*rows)))) if rows else {n: [] for n in schema.names}

    return map_batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang"),
                       check, schema)


# All bytes but those that continue a UTF-8 character: one for each character.
_KEEP = bytes(c for c in range(256) if not 128 <= c < 192)


def distances(raw: bytes, kinds: np.ndarray, common: dict[bytes, int]) -> tuple[float | None, float | None]:
    """Distances of a text's characters and common words from a reference."""
    words = raw.translate(_PLAIN).split()
    counts = Counter(w for w in words if w in common)
    mine = np.array([counts[w] if w else len(words) - counts.total() for w in common], float)
    return (distance(character_histogram(raw), kinds) if len(raw) >= LEAST_CHARACTERS else None,
            distance(mine, np.array(list(common.values()), float)) if len(words) >= LEAST_WORDS else None)
