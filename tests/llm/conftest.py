"""Made-up documents with odd rows for the text operators."""

from __future__ import annotations

import random

import pytest

WORDS = "river stone cloud amber violet kettle orbit lantern meadow copper puzzle harbor".split()


@pytest.fixture(scope="session")
def odd_documents():
    """(doc_id, text): chains of near copies, repeated rows and ids, ties, NULLs,
    blank, short and very long texts. All made up for the tests."""
    rnd = random.Random(5)
    text = lambda n: " ".join(rnd.choice(WORDS) + str(rnd.randrange(50)) for _ in range(n))
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "Amber"), (4, "amber"), (5, "amber stone"), (None, None),
            (None, "amber stone"), (6, text(30_000)), (7, "Été, 日本!"), (7, "other text with the same id")]
    for group in range(6):
        words = text(60).split()
        for _ in range(12):
            words = list(words)
            words[rnd.randrange(60)] = rnd.choice(WORDS)
            rows.append((len(rows) + 10, " ".join(words)))
    rows += rows[-3:] + [(500, rows[-1][1].upper())]
    rnd.shuffle(rows)
    return rows


@pytest.fixture
def documents(spark, odd_documents):
    """The odd documents with columns whose names the operators use themselves."""
    df = spark.createDataFrame(odd_documents, "doc_id bigint, text string")
    return df.selectExpr("doc_id", "text", "1 AS key", "'x' AS kept", "2 AS document", "'en' AS lang",
                         "'s' AS source", "3 AS set_id", "4 AS text_hash", "5 AS score")
