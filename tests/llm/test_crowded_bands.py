"""Near copies among many pages that share sentences."""

from __future__ import annotations

import numpy as np

from usagelens.llm.near_duplicates import BUCKETS, _neighbourhoods, _with_centres, sketch


def test_near_copies_meet_in_crowded_bands(spark, pages=12_000, copies=300):
    # Made-up pages of 106 sentences from a pool of 200, ten shingles each.
    random = np.random.default_rng(3)
    pool = random.integers(1 << 63, size=(200, 10), dtype=np.uint64) * np.uint64(2)
    rows, pairs = [], []
    for i in range(pages):
        own = pool[random.permutation(200)[:106]].ravel()
        rows.append((i * 7919 % 1_000_003, len(own), sketch(np.sort(own)).tobytes()))
        if i < copies:  # 86 of 1,060 shingles replaced: a similarity of 0.85
            copy = own.copy()
            copy[random.permutation(len(own))[:86]] = random.integers(1 << 63, size=86, dtype=np.uint64)
            rows.append((2_000_000 + i, len(copy), sketch(np.sort(copy)).tobytes()))
            pairs.append((rows[-2][0], rows[-1][0]))
    assert len(rows[0][2]) == 2 * BUCKETS
    sets = spark.createDataFrame(rows, "set_id long, n_shingles long, sketch binary").repartition(8)
    groups = {r.node: r.component for r in _neighbourhoods(sets).collect()}
    found = sum(a in groups and groups[a] == groups.get(b) for a, b in pairs)
    assert found >= 0.99 * copies, found
    assert len(groups) < 0.1 * pages, len(groups)


def test_sets_find_their_centres_without_a_join(spark):
    # Keys 64 and 65 are of bands 0 and 1. Sets 3 to 99 share both; sets 2 and 100 share
    # another key of band 1.
    members = spark.createDataFrame([(i, key) for i in range(3, 100) for key in (64, 65)] + [(2, 129), (100, 129)],
                                    "set_id long, key long")
    pairs = _with_centres(members)
    assert "Join" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, pairs.collect())) == [(i, 3, 0b11) for i in range(4, 100)] + [(100, 2, 0)]
