"""Packing and sharding: nothing is lost, and every limit holds."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from usagelens.llm.packing import best_fit_decreasing, pack_documents
from usagelens.llm.sharding import shard_documents
from usagelens.llm.tokens import WordTokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_by_word_ids_equal_those_of_whole_texts():
    # Made-up texts with marks, scripts and special token strings.
    texts = ["Hello, World! it's 12.5% a.b", "É É éa.  x y.", "ΣΑΣ. İstanbul,", "<|endoftext|> x<|startoftext|>.",
             "''s don't ... ,", "日本語。 ﬁ. ǅ.", "\x1fa\x1c b\x85c", "", " \n", None, "x" * 5000]
    plain = Tokenizer.from_file(TOKENIZER)
    for text, ids in zip(texts, WordTokens(TOKENIZER).texts(texts)):
        want = plain.encode(text, add_special_tokens=False).ids if text else []
        assert np.frombuffer(ids, "<u4").tolist() == want


def test_best_fit_takes_the_tightest_open_sequence():
    sequence, offset = best_fit_decreasing(np.array([6, 7, 3, 4, 2, 8]), 10)
    assert sequence.tolist() == [2, 1, 1, 2, 0, 0]
    assert offset.tolist() == [0, 0, 7, 6, 8, 0]


@pytest.mark.parametrize("group_pieces", [200_000, 30])
def test_packed_sequences_hold_all_tokens(documents, odd_documents, group_pieces):
    plain, capacity = Tokenizer.from_file(TOKENIZER), 512
    rows = pack_documents(documents, TOKENIZER, capacity, group_pieces).toPandas()
    want = []
    for doc_id, text in odd_documents:
        ids = np.array((plain.encode(text, add_special_tokens=False).ids if text else []) + [0], "<u4")
        want += [(-1 if doc_id is None else doc_id, start, len(ids[start:start + capacity]),
                  zlib.crc32(ids[start:start + capacity].tobytes())) for start in range(0, len(ids), capacity)]
    got = rows.fillna({"doc_id": -1})[["doc_id", "start", "length", "ids_crc32"]]
    assert sorted(map(tuple, got.astype(int).to_numpy().tolist())) == sorted(want)
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = (sequence.offset + sequence.length).tolist()
        assert sequence.offset.tolist() == [0, *ends[:-1]] and ends[-1] <= capacity
    if group_pieces > len(rows):
        assert rows.sequence_id.nunique() <= 1.05 * rows.length.sum() / capacity + 1


def test_shards_follow_from_the_key_and_grow_into_the_new_one(documents, odd_documents):
    rows = shard_documents(documents, shards=7, rows_at_once=3).collect()
    more = {r.doc_id: r.shard for r in shard_documents(documents, shards=8).collect()}
    assert len(rows) == len(odd_documents)
    assert len({(r.doc_id, r.shard) for r in rows}) == len({d for d, _ in odd_documents})
    for shard in range(7):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard == more[r.doc_id] and r.grown_shard in (r.shard, 7) for r in rows)
    texts = {(d, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t in odd_documents}
    assert {(r.doc_id, r["size"], r.text_crc32) for r in rows} == texts


def test_shards_are_even(spark):
    ids = spark.range(20_000).selectExpr("id AS doc_id", "'a' AS text")
    sizes = [r["count"] for r in shard_documents(ids, 40).groupBy("shard").count().collect()]
    assert len(sizes) == 40 and min(sizes) > 400 and max(sizes) < 600
    assert shard_documents(ids.where("false")).count() == 0
