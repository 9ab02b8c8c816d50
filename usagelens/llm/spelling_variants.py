"""Grouping spellings that differ in one character, by pivotal bigrams.

Bigrams are ranked from rare to frequent. Of each word's rarest ones (its prefix)
two that don't overlap are its pivots. One edit can't change both, so a near word
holds one of the pivots, at the same place or shifted by the edit. If that word's
prefix ends no earlier in the ranking, the pivot is in its prefix; otherwise the
roles are swapped. A join of pivots with prefixes on bigram, place and length
therefore meets every pair of near words, and few others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.batches import map_batches, stored

SLOTS = 1 << 16
"""Bigrams are counted in so many slots, whatever the alphabet. Those that share
a slot count as the same one, which at most adds pairs to compare."""

_EDITS = ((0, 0), (0, 1), (1, 1), (0, -1), (-1, -1))
"""How one edit can change a bigram's place and the word's length."""


def bigram_slots(word: str) -> list[int]:
    """The slot of each bigram of ``word``."""
    return [(ord(a) * 257 + ord(b)) % SLOTS for a, b in zip(word, word[1:])]


def bigram_counts(words: DataFrame) -> np.ndarray:
    """How many words of ``words`` have a bigram in each slot, repeats counted."""
    def count(batch):
        slots = [s for w in batch.column("word").to_pylist() for s in bigram_slots(w)]
        found, counts = np.unique(np.array(slots, np.int32), return_counts=True)
        return {"slot": found, "n": counts}

    schema = pa.schema([("slot", pa.int32()), ("n", pa.int64())])
    rows = map_batches(words.select("word"), count, schema).groupBy("slot").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(SLOTS, np.int64)
    counts[[r.slot for r in rows]] = [r.n for r in rows]
    return counts


def rare_bigrams(slots: list[int], rank: list[int], count: list[int]) -> tuple[list[int], tuple[int, int], int]:
    """Places of a word's prefix bigrams and of its two pivots, and the prefix's last rank.

    The prefix holds the three rarest bigrams, and all of the last one's rank; three
    places always include two that don't overlap. The pivots are the pair with the
    smallest total count: the best partner to the left of each place is carried along."""
    last = sorted(rank[s] for s in slots)[2]
    prefix = [i for i, s in enumerate(slots) if rank[s] <= last]
    best, pivots, partner, at = None, (0, 0), None, 0
    for i in prefix:
        while prefix[at] <= i - 2:
            if partner is None or count[slots[prefix[at]]] < count[slots[partner]]:
                partner = prefix[at]
            at += 1
        if partner is not None and (best is None or count[slots[partner]] + count[slots[i]] < best):
            best, pivots = count[slots[partner]] + count[slots[i]], (partner, i)
    return prefix, pivots, last


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs (``word``, ``near``) of ``words`` (word: distinct) that
    differ by one inserted, deleted or replaced character. Words of fewer than
    four characters have none."""
    words = words.where(F.char_length("word") >= 4)
    count = bigram_counts(words)
    rank = np.empty(SLOTS, np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(SLOTS)
    count, rank = count.tolist(), rank.tolist()
    place = pa.list_(pa.struct([("slot", pa.int32()), ("place", pa.int32())]))
    schema = pa.schema([("word", pa.string()), ("last", pa.int32()), ("prefix", place), ("pivots", place)])

    def signatures(batch):
        out = {name: [] for name in schema.names}
        for word in batch.column("word").to_pylist():
            slots = bigram_slots(word)
            prefix, pivots, last = rare_bigrams(slots, rank, count)
            at = lambda places: [{"slot": slots[i], "place": i} for i in places]
            for name, value in zip(schema.names, (word, last, at(prefix), at(pivots))):
                out[name].append(value)
        return out

    signed = stored(map_batches(words.select("word"), signatures, schema), "bigrams")
    length = F.char_length("word")
    edits = F.array(*[F.struct(F.lit(p).alias("place"), F.lit(n).alias("length")) for p, n in _EDITS])
    pivots = (signed.select("word", "last", length.alias("length"), F.explode("pivots").alias("p"))
              .select("word", "last", "length", "p", F.explode(edits).alias("e"))
              .select("word", "last", F.col("p.slot").alias("slot"), (F.col("p.place") + F.col("e.place")).alias("place"),
                      (F.col("length") + F.col("e.length")).alias("length")))
    prefixes = signed.select(F.col("word").alias("near"), F.col("last").alias("near_last"),
                             length.alias("length"), F.explode("prefix").alias("p")).select(
        "near", "near_last", "length", "p.slot", "p.place")
    pairs = (pivots.join(prefixes, ["slot", "place", "length"])
             .where((F.col("last") <= F.col("near_last")) & (F.col("word") != F.col("near"))
                    & (F.levenshtein("word", "near", 1) == 1)).select("word", "near"))
    return pairs.union(pairs.select("near", "word")).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, which is where the links of ``forms`` (word, form:
    no circles, one form a word) end. Each round doubles the links that are followed."""
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = stored(links.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "forms")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.drop("moved")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Link each of ``words`` (word: distinct and not NULL, n: its count) to the
    spelling it is a variant of.

    Returns per word: ``word``, ``form`` (the most frequent near word, the first in
    code-point order of equally frequent ones, if it has at least ``times`` the
    word's count; else NULL), ``root`` (where forms of forms end; the word itself
    without a form), ``n``, ``n_near`` (how many near words it has) and ``form_n``.
    Counts rise along forms, so there are no circles.
    """
    words = stored(words.select("word", F.col("n").cast("long").alias("n")), "words")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct(-F.col("near_n"), F.col("near")))
    near = (near_words(words).join(counts, "near").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")))
    near_n = -F.col("best.col1")
    has_form = near_n >= F.col("n") * times
    linked = stored(words.join(near, "word", "left").select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has_form, near_n).alias("form_n")), "variants")
    ends = roots(linked.where("form IS NOT NULL"))
    return linked.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
