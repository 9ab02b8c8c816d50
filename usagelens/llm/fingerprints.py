"""Fingerprints of texts that tell how much of one text another contains.

A fingerprint keeps every shingle hash of a text below a fixed share of all
hashes, so it grows with the text, and a short text's fingerprint can be looked
up in that of a book. A text with few hashes there keeps its ``LEAST`` smallest
ones. Either way all hashes up to some limit are known, and two texts are compared
up to the lower of their limits. The fingerprint of a joint text is the union of
both, cut by the same rule. All steps are Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
SHARE = 10
"""One in so many hashes is kept of a long text."""
LEAST = 32
"""So many hashes are kept of any text that has them."""

_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_BOUND = _LOWEST + (1 << 64) // SHARE


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, also if it is used many times."""
    return F.transform(F.array(value), body)[0]


def cut(hashes: Column) -> Column:
    """The fingerprint, in ascending order, of a text or several with these hashes."""
    return _let(F.filter(hashes, lambda h: h < _BOUND), lambda below: F.when(
        F.size(below) >= LEAST, F.array_sort(F.array_distinct(below))).otherwise(
        F.slice(F.array_sort(F.array_distinct(hashes)), 1, LEAST)))


def shingle_hashes(text: Column, words: int = WORDS) -> Column:
    """Hashes of all runs of ``words`` words between white space, in lower case. A
    shorter text has its whole word sequence as the only one, an empty one none."""
    # Past the end of a short text stand NULLs, which a hash leaves out.
    runs = lambda w: F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - words, F.lit(0))),
                                 lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(words)]))
    split = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")
    return _let(split, lambda w: F.when(F.size(w) > 0, runs(w)).otherwise(F.array().cast("array<bigint>")))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: an array of hashes, empty for NULL and texts
    without words. Equal texts have equal fingerprints."""
    return _let(shingle_hashes(text), cut)


def containment(inner: Column, outer: Column) -> Column:
    """The estimated share of one text's shingles that are in the other, by their
    fingerprints: 0 to 1, and 1 for equal fingerprints, also empty ones.

    It is 0 if the inner text has no shingle up to the limit of the outer one, as
    happens to texts of a few words beside very long ones."""
    limit = lambda f: F.when(F.size(f) < LEAST, F.lit(_HIGHEST)).otherwise(
        F.greatest(F.element_at(f, -1), F.lit(_BOUND - 1)))
    known = lambda f: F.size(F.filter(f, lambda h: h <= F.least(limit(inner), limit(outer))))
    share = known(F.array_intersect(inner, outer)) / F.greatest(known(inner), F.lit(1))
    return F.when(inner == outer, 1.0).otherwise(share)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with the fingerprint of their column ``text``, in ``fingerprint``.

    Every row is treated by itself; other columns stay, but one of that name."""
    return documents.withColumn("fingerprint", fingerprint(F.col("text")))


def hex_digits(hashes: Column) -> Column:
    """A fingerprint as a string of 16 digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")
