"""Packing documents into training sequences by best-fit decreasing.

Documents are tokenized where they lie; only lengths and checksums move.
Pieces are dealt into groups of about ``group_pieces`` at random, and each
group is packed on its own: longest piece first, into the open sequence that
it fills best. The open sequences are found through a segment tree over the
remaining capacities. A group leaves at most a few sequences partly empty,
which is nothing beside the tens of thousands that it fills.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.batches import map_batches, stored
from usagelens.llm.tokens import REMEMBERED, WordTokens

END = (0).to_bytes(4, "little")


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree that counts
    those in each range of capacities."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, capacity: int, sequence: int) -> None:
        self.at[capacity].append(sequence)
        self._change(capacity, 1)

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the sequence with the least capacity of at least ``length``;
        its capacity and number, or None if no open sequence has room."""
        node = length + self.leaves
        if not self.count[node]:
            while node & 1 or not self.count[node + 1]:
                node >>= 1
                if not node:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._change(capacity, -1)
        return capacity, self.at[capacity].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths are 1 to ``capacity``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, free = 0, OpenSequences(capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = free.take_tightest(length)
        if found is None:
            found = capacity, opened
            opened += 1
        room, sequence[i] = found
        offset[i] = capacity - room
        if room > length:
            free.add(room - length, found[1])
    return sequence, offset


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, remembered: int) -> DataFrame:
    """The pieces of each document's token ids: see ``pack_documents``."""
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def pieces(batch):
        out = {name: [] for name in schema.names}
        ids = _tokens(tokenizer, remembered).texts(batch.column("text").to_pylist())
        for doc_id, mine in zip(batch.column("doc_id").to_pylist(), ids):
            mine += END
            for piece, start in enumerate(range(0, len(mine), 4 * capacity)):
                part = mine[start:start + 4 * capacity]
                for name, value in zip(schema.names, (doc_id, piece, start // 4, len(part) // 4,
                                                      zlib.crc32(part))):
                    out[name].append(value)
        return out

    return map_batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
                       pieces, schema)


@lru_cache(maxsize=1)
def _tokens(path: str, remembered: int) -> WordTokens:
    """The tokenizer and the words that it knows, kept by the worker process."""
    return WordTokens(path, remembered)


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048,
                   group_pieces: int = 200_000, remembered: int = REMEMBERED) -> DataFrame:
    """Pack ``documents`` (doc_id, text; other columns are ignored) into
    sequences of at most ``capacity`` tokens.

    A document is the ids of its text and a closing id 0, so a NULL or empty
    text has length 1. One that is longer than ``capacity`` is cut into pieces
    of that length and a rest. Returns per piece: ``doc_id``, ``piece`` (from
    0), ``start`` (the document's ids before it), ``length``, ``ids_crc32`` (of
    the little-endian unsigned 32-bit ids), ``sequence_id`` and ``offset`` (its
    place in the sequence, without gaps). Repeated rows are packed each;
    doc_id may be NULL. A task keeps the ids of up to twice ``remembered`` words;
    fewer take less memory and more time.
    """
    pieces = stored(token_pieces(documents, tokenizer, capacity, remembered), "pieces")
    groups = pieces.count() // group_pieces + 1

    def pack(table):
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"),
                               ("ids_crc32", "ascending")])
        sequence, offset = best_fit_decreasing(table.column("length").to_numpy(), capacity)
        ids = sequence * groups + table.column("group").to_numpy()
        return (table.drop_columns(["group"]).append_column("sequence_id", pa.array(ids))
                .append_column("offset", pa.array(offset)))

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("group", group).groupBy("group").applyInArrow(
        pack, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
              "sequence_id bigint, offset bigint")
