"""Fingerprints, spelling variants and token alignment against brute force."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from usagelens.llm.fingerprints import LEAST, containment, cut, fingerprint, fingerprint_documents
from usagelens.llm.memory import RecentResults
from usagelens.llm.spelling_variants import spelling_variants
from usagelens.llm.token_alignment import TokenAligner, align_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_fingerprints_of_odd_documents(documents, odd_documents):
    rows = fingerprint_documents(documents).collect()
    assert len(rows) == len(odd_documents) and "kept" in rows[0].asDict()
    prints = {}
    for r in rows:
        assert prints.setdefault((r.text or "").lower().strip(), r.fingerprint) == r.fingerprint
        words = (r.text or "").split()
        assert len(r.fingerprint) == min(len({*zip(*[words[i:] for i in range(5)])}), LEAST) or len(words) > 300 or len(words) < 5
        assert (len(r.fingerprint) == 0) == (not words)
    assert fingerprint_documents(documents.where("false")).count() == 0


def test_containment_of_unequal_texts(spark):
    rnd = random.Random(3)
    book = [f"w{rnd.randrange(10**9)}" for _ in range(30_000)]  # made-up words
    parts = {"chapter": book[5_000:8_000], "half": book[:1_000] + [f"x{i}" for i in range(1_000)], "other": [f"y{i}" for i in range(900)]}
    df = spark.createDataFrame([(name, " ".join(words), " ".join(book)) for name, words in parts.items()], "name string, a string, b string")
    df = df.select("name", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    both = F.concat("a", "b")
    rows = df.select("name", containment(F.col("a"), F.col("b")).alias("share"), containment(F.col("a"), cut(both)).alias("joint")).collect()
    share = {r.name: r.share for r in rows}
    assert share["chapter"] > 0.98 and abs(share["half"] - 0.5) < 0.12 and share["other"] == 0
    assert all(r.joint > 0.99 for r in rows)


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_all_near_words_are_found(spark):
    rnd = random.Random(11)
    words = {"aaaaaa", "aaaaaaa", "ababab", "bababa", "ab", "a", "éa日本語x", "éa日本語y"}
    while len(words) < 900:  # made-up words of few letters, so that most have near ones
        words.add("".join(rnd.choice("abcd") for _ in range(rnd.randint(6, 9))))
    counts = {w: 5 * 6 ** rnd.randrange(5) for w in words}
    df = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n bigint, near string")
    rows = {r.word: r for r in spelling_variants(df).collect()}
    forms, neighbours = {}, {}
    for w in words:
        neighbours[w] = [v for v in words if near(w, v)] if len(w) > 3 else []
        best = min(neighbours[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 5 * counts[w] else None
    assert len(rows) == len(words) and any(forms.get(forms[w]) for w in words)
    for w, r in rows.items():
        root = w
        while forms[root]:
            root = forms[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (forms[w], root, counts[w], len(neighbours[w]), counts.get(forms[w]))
    assert spelling_variants(df.where("false")).count() == 0


def test_frequent_keys_stay_remembered():
    asked = []
    results = RecentResults(lambda keys: (asked.extend(keys), [k * 2 for k in keys])[1], size=50)
    for lot in range(200):
        keys = [1, 2, 3, *range(100 + 40 * lot, 140 + 40 * lot), *range(60 + 40 * lot, 100 + 40 * lot)]
        results.prepare(keys)
        assert [results[k] for k in keys] == [2 * k for k in keys]
        assert len(results) + len(results.earlier) < 300
    assert asked.count(2) < 5


def plain_alignment(aligner: TokenAligner, text: str | None):
    """Ids of both tokenizers, the groups and the linked id pairs, token by token."""
    text = " " + text if text else ""
    a = aligner.first.encode(text, add_special_tokens=False).ids
    b = aligner.second.encode(text[1:]) if text else []
    parts = [[aligner.first_bytes[i] for i in a], [aligner.second_bytes[i] for i in b]]
    if any(b"".join(p) != text.encode() for p in parts) or not text:
        return [], [], "", []
    ends = [list(accumulate(map(len, p))) for p in parts]
    links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b)
             if max(ends[0][i] - len(parts[0][i]), ends[1][j] - len(parts[1][j])) < min(ends[0][i], ends[1][j])]
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append("|".join(",".join(str(x) for x, e in zip(ids, side) if start < e <= end) for ids, side in zip((a, b), ends)))
        start = end
    return a, b, ";".join(groups), links


# Made-up texts with split characters, marks, control characters and special token strings.
ODD_TEXTS = ["  a  b ", "ﬁ é é", "a\nb", "\n\n a\n b \n", "▁x y", "a\tb　c\xa0d", "日本語😀 € ꧁꧂", "</s> <|endoftext|>x", "\x00a", ")\r",
             "x)\r\n y);\r \r\n", "\x1c\x1dx \x1f", "ṏ̃ 𝔘𝔫 ", "don't we'll 's", " ", "\n", "x, y. z! é.. 5.", ".", None, ""]


@pytest.mark.parametrize("frequent", [1_000_000, 40, 0])
def test_alignment_equals_that_of_single_tokens(spark, odd_documents, frequent):
    texts = ODD_TEXTS + [t and t[:3000] for _, t in odd_documents] + ODD_TEXTS[::-1]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, links string, row int")
    aligner = TokenAligner(*FILES)
    plain = [plain_alignment(aligner, t) for t in texts]
    counts = Counter(link for *_, links in plain for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    rows = {r.doc_id: tuple(r)[1:] for r in align_tokens(df, *FILES, frequent=frequent).collect()}
    assert len(rows) == len(texts)
    for i, (a, b, groups, links) in enumerate(plain):
        assert rows[i] == (len(a), len(b), groups.count("|"), len(links), sum(counts[k] == best[k[1]] for k in links),
                           sum(counts[k] for k in links), groups), repr(texts[i])[:80]


def test_alignment_of_no_documents(documents):
    assert align_tokens(documents.where("false"), *FILES).count() == 0
