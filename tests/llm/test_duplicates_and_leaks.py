"""Near duplicates and benchmark passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import bag
from usagelens.llm import near_duplicates as module
from usagelens.llm.components import connected_components
from usagelens.llm.decontamination import benchmark_overlap, winnow, without_benchmark
from usagelens.llm.near_duplicates import (
    estimated_similarity,
    near_duplicates,
    one_of_each_group,
    sketch,
)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def grouped(rows, k):
    """(doc_id, set size, smallest doc_id of the group) by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        n = min(k, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            old, new = group[i], group[j]
            group = [new if g == old else g for g in group]
    out = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None]
        component = min(ids, default=None) if sets[i] else doc_id
        out.append((doc_id, len(sets[i]), component, doc_id == component))
    return out


@pytest.mark.parametrize("block_shingles", [1_000_000, 150])
def test_groups_are_those_of_all_pairs(documents, odd_documents, block_shingles):
    got = near_duplicates(documents, words=4, block_shingles=block_shingles)
    rows = got.select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert bag(rows) == bag(grouped(odd_documents, 4))


def test_near_copies_of_long_texts_are_found(spark):
    # Made-up pairs whose copies differ in every 45th word; some leave a bucket of the sketch empty.
    rnd, rows = random.Random(8), []
    for n in range(1000, 2500, 40):
        words = [f"w{rnd.randrange(10**6)}" for _ in range(n)]
        copy = [f"x{i}" if i % 45 == 7 else w for i, w in enumerate(words)]
        rows += [(len(rows), " ".join(words)), (len(rows) + 1, " ".join(copy))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), words=4)
    want = grouped(rows, 4)
    assert sum(kept for *_, kept in want) == len(rows) // 2
    assert bag(got.select("doc_id", "n_shingles", "component_id", "kept").collect()) == bag(want)


def test_no_task_gets_a_large_neighbourhood(spark, monkeypatch):
    # Made-up copies of two texts that are neighbours of each other, but no near copies.
    words, rows, largest = [f"w{i}" for i in range(100)], [], []
    for i in range(300):
        copy = [f"x{w}" for w in words[:20]] + words[20:] if i % 2 else list(words)
        copy[30 + i % 65] = f"y{i}"
        rows.append((i, " ".join(copy)))
    compare = module._linked

    def watched(dealt, percent):
        sizes = dealt.groupBy("cell", "block").agg((F.sum(F.length("shingles")) / 8).alias("n"))
        largest.append(sizes.agg(F.max("n")).first()[0])
        return compare(dealt, percent)

    monkeypatch.setattr(module, "_linked", watched)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 4, block_shingles=3000)
    assert bag(got.select("doc_id", "n_shingles", "component_id", "kept").collect()) == bag(grouped(rows, 4))
    assert len(largest) == 2 and max(largest) < 3 * 3000


def test_one_row_of_each_group_stays_as_it_was(documents, odd_documents):
    kept = one_of_each_group(documents, words=4)
    assert kept.columns == documents.columns
    want = {component for doc_id, n, component, _ in grouped(odd_documents, 4)}
    got = [r.doc_id for r in kept.collect()]
    assert set(got) == want
    assert len([d for d in got if d not in (7, None)]) == len(want - {7, None})


def test_empty_tables(documents):
    none = documents.where("false")
    assert near_duplicates(none).count() == 0
    assert one_of_each_group(none).count() == 0
    items = none.selectExpr("doc_id AS item_id", "text")
    assert benchmark_overlap(none, items).count() == 0
    assert benchmark_overlap(documents, items).where("contaminated").count() == 0


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(3)
    for shared, own in ((900, 50), (500, 500), (8, 1)):
        values = rng.integers(0, 2**63, shared + 2 * own, dtype=np.uint64) * np.uint64(2)
        a, b = np.unique(values[:shared + own]), np.unique(values[own:])
        size = np.array([shared + own])
        got = estimated_similarity(sketch(a)[None], sketch(b)[None], size, size)[0]
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert abs(got - true) < (0.12 if shared > 100 else 0.35)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def overlaps(rows, items, span=10):
    """What benchmark_overlap returns, by looking up every window."""
    split = lambda text: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = {}
    for item, text in items:
        words = split(text)
        n = min(span, len(words))
        for i in range(len(words) - n + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(str(item))
    out = []
    for doc_id, text in rows:
        words, hit, found = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if names := windows.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= names
        out.append((doc_id, len(words), len(hit), len(found),
                    hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return out


def test_every_shared_passage_is_found(spark, documents, odd_documents):
    long_text = next(t for d, t in odd_documents if d == 6).split()
    near_copy = next(t for d, t in odd_documents if d and d > 10)
    # Made-up items: passages of 10, 9 and 300 words, a near copy, and short ones.
    items = [(1, " ".join(long_text[100:110])), (20, "x " + " ".join(long_text[500:509]) + " y"),
             (3, "y " + " ".join(long_text[-300:])), (4, near_copy), (4, near_copy), (5, "Amber"), (6, "amber; stone"),
             (7, None), (8, " - "), (9, " ".join(long_text[40:46]))]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    got = benchmark_overlap(documents, table)
    assert bag(got.drop("text_hash").collect()) == bag(overlaps(odd_documents, items))
    clean = without_benchmark(documents, table)
    assert clean.columns == documents.columns
    assert clean.count() == got.where("not contaminated").count() > 0


def test_winnowing_keeps_a_hash_in_every_window():
    hashes = np.random.default_rng(1).integers(0, 9, 500, dtype=np.uint64)
    kept = winnow(hashes, 6)
    assert all(((kept >= i) & (kept < i + 6)).any() for i in range(495))
