"""Benchmark passages in training documents, found by winnowing.

Of every run of six consecutive 5-word sequences, the one with the smallest
hash is kept as a fingerprint. Two texts that share any ten words in a row
share one of these runs, hence a fingerprint. Fingerprints of documents and of
benchmark items are joined, and each match is extended word by word to the
left and right; it counts if it reaches ten words. So every shared passage of
ten words or more is found, and nothing else. An item of fewer words has one
fingerprint, its whole text, and is looked up among all sequences of that length.

A fingerprint travels with the few words around it that the extension needs,
so texts are never shuffled, and a bitmap of fixed size drops nearly all
document fingerprints that no item has before the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.batches import map_batches, stored
from usagelens.llm.membership import maybe_in, membership_bitmap
from usagelens.llm.words import WordHashes, alnum_words, sequence_hashes, signed

GRAM = 5

_MATCH = pa.struct([("fingerprint", pa.int64()), ("span", pa.int32()), ("position", pa.int64()),
                    ("before", pa.int32()), ("words", pa.binary())])


def _gram(span: int) -> int:
    """Words in the fingerprints for matches of ``span`` words."""
    return GRAM if span >= 2 * GRAM else span


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the hashes that are the smallest of some ``window`` in a row."""
    n = len(hashes) - window + 1
    if n <= 0:
        return np.empty(0, np.int64)
    least = hashes[:n].copy()
    for i in range(1, window):
        np.minimum(least, hashes[i:i + n], out=least)
    kept = np.zeros(len(hashes), bool)
    for i in range(window):
        kept[i:i + n] |= hashes[i:i + n] == least
    return np.flatnonzero(kept)


def fingerprints(words: np.ndarray, span: int, bitmap: np.ndarray | None = None) -> list[dict]:
    """Fingerprints of a text that guarantee matches of ``span`` words: the
    sequence's hash, its position, and the words around it that a match of
    ``span`` words may include. Only those in ``bitmap``, if given."""
    gram = _gram(span)
    around = span - gram
    hashes = sequence_hashes(words, gram)
    at = winnow(hashes, around + 1)
    if bitmap is not None:
        at = at[maybe_in(bitmap, hashes[at])]
    return [{"fingerprint": h, "span": span, "position": p, "before": min(p, around),
             "words": words[max(0, p - around):p + span].tobytes()}
            for h, p in zip(signed(hashes[at]).tolist(), at.tolist())]


def extended(words: np.ndarray, before: int, item: np.ndarray, item_before: int,
             gram: int) -> tuple[int, int]:
    """Words to the left and to the right of a common sequence that also agree;
    (-1, -1) if the sequence itself doesn't, which only its hash suggested."""
    if not np.array_equal(words[before:before + gram], item[item_before:item_before + gram]):
        return -1, -1
    left = min(before, item_before)
    differs = np.flatnonzero(words[before - left:before][::-1]
                             != item[item_before - left:item_before][::-1])
    left = int(differs[0]) if len(differs) else left
    a, b = words[before + gram:], item[item_before + gram:]
    right = min(len(a), len(b))
    differs = np.flatnonzero(a[:right] != b[:right])
    return left, int(differs[0]) if len(differs) else right


def _item_fingerprints(benchmark: DataFrame, span: int) -> DataFrame:
    hashes = WordHashes()

    def found(batch):
        rows = []
        for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
            words = hashes.of(alnum_words(text))
            if len(words):
                rows += [f | {"item_id": item} for f in fingerprints(words, min(span, len(words)))]
        return {n: [r[n] for r in rows] for n in schema.names}

    schema = pa.schema([("item_id", pa.int64()), *(f for f in _MATCH if f.name != "position")])
    return map_batches(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text"),
                       found, schema)


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """Words of ``documents`` (doc_id, text) that lie in a passage of ``span``
    or more words which a ``benchmark`` item (item_id, text) has too, or in an
    occurrence of a whole shorter item. Other columns are ignored.

    ``span`` is at least 10, for which the fingerprints are made. Returns one
    row per document row: ``doc_id``, ``n_words``, ``n_hit``, ``n_items`` (items
    found), ``items_sha256`` (of their ids, sorted as strings and joined by
    commas), ``contaminated`` (n_hit > 0) and ``text_hash`` (``xxhash64`` of the
    text). NULL and empty texts have no words and no hits; so have all
    documents if there are no items. Repeated rows are judged each. Items with
    a NULL item_id mark words but aren't counted; a repeated item_id counts once.
    """
    if span < 2 * GRAM:
        raise ValueError(f"span must be at least {2 * GRAM}")
    items = stored(_item_fingerprints(benchmark, span), "item-fingerprints")
    bitmap = membership_bitmap(items, F.col("fingerprint"))
    spans = sorted(r["span"] for r in items.select("span").distinct().collect())
    hashes = WordHashes()

    def candidates(batch):
        n, matches = [], []
        for text in batch.column("text").to_pylist():
            words = hashes.of(alnum_words(text))
            n.append(len(words))
            matches.append([m for s in spans for m in fingerprints(words, s, bitmap.value)])
        return {"doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"),
                "n_words": n, "matches": matches}

    judged = stored(map_batches(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                         F.xxhash64("text").alias("text_hash")),
        candidates, pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()),
                               ("n_words", pa.int64()), ("matches", pa.list_(_MATCH))]))
        .withColumn("row", F.monotonically_increasing_id()), "document-fingerprints")

    def extend(batch):
        out = {"row": [], "item_id": [], "first": [], "end": []}
        for r in batch.to_pylist():
            gram = _gram(r["span"])
            left, right = extended(np.frombuffer(r["words"], np.uint64), r["before"],
                                   np.frombuffer(r["item_words"], np.uint64), r["item_before"], gram)
            if left + gram + right >= r["span"]:
                for name, value in (("row", r["row"]), ("item_id", r["item_id"]),
                                    ("first", r["position"] - left),
                                    ("end", r["position"] + gram + right)):
                    out[name].append(value)
        return out

    pairs = judged.select("row", F.inline("matches")).join(
        items.withColumnsRenamed({"before": "item_before", "words": "item_words"}),
        ["fingerprint", "span"])
    hits = map_batches(pairs, extend, pa.schema([(n, pa.int64()) for n in
                                                 ("row", "item_id", "first", "end")]))
    found = hits.groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("first", "end"))).alias("parts"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    covered = F.aggregate(
        "parts", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda s, p: F.struct(
            (s["n"] + F.greatest(F.lit(0), p["end"] - F.greatest(p["first"], s["end"]))).alias("n"),
            F.greatest(s["end"], p["end"]).alias("end")), lambda s: s["n"])
    found = found.select("row", covered.alias("hit"), "items")
    n_hit = F.coalesce("hit", F.lit(0).cast("long"))
    return judged.drop("matches").join(found, "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"), "text_hash")


def without_benchmark(documents: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """The rows of ``documents``, with all their columns, that share no passage
    with ``benchmark``: see ``benchmark_overlap``."""
    leaked = stored(benchmark_overlap(documents, benchmark, span).where("contaminated").select(
        F.xxhash64("doc_id", "text_hash").alias("key")).distinct(), "leaked-documents")
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64(
        F.col("doc_id").cast("long"), F.xxhash64("text")).alias("key"))
    return rows.join(leaked, "key", "left_anti").select("document.*")
