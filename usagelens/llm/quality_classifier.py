"""Document quality from the text and from the site that it comes from.

1. A linear machine over the telling words and the shape of a text gives the
   log-odds that it is good.
2. The share of good documents of each host, and of each path within a host,
   is estimated from all labelled documents by empirical Bayes: a host's share
   is drawn towards that of all documents, a path's towards its host's, the
   more so the fewer labelled documents there are. How strongly is itself
   estimated, from the spread between hosts or paths.
3. The path's log-odds, relative to all documents, are added to the text's.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.batches import map_batches, stored
from usagelens.llm.linear import fit_problems
from usagelens.llm.words import alnum_words

LEXICON = 500
"""Most features that the text model keeps, the most telling ones first."""
LEAST_DOCUMENTS = 5
LEAST_EVIDENCE = 2.0
"""A feature can be kept if this many labelled documents have it and it alone
shifts the log-odds by this much."""

_UPPER = bytes(range(65, 91))
_SYMBOLS = b"#*$%&|<>!{}[]=_"


def text_features(text: str | None) -> set[bytes]:
    """Distinct words of a whole text, and marks of its shape: the shares of
    capitals, of symbols, and of words that equal the one before them. Each is
    given as all the steps that it passes."""
    words = alnum_words(text)
    if not words:
        return {b"# no words"}
    raw = text.encode("utf-8", "replace")
    steps = {"capitals": 10 * (len(raw) - len(raw.translate(None, _UPPER))) / len(raw),
             "symbols": min(10, 50 * (len(raw) - len(raw.translate(None, _SYMBOLS))) / len(raw)),
             "stuttered": 5 * sum(map(eq, words, words[1:])) / len(words)}
    return set(words) | {f"# {name} {passed}".encode() for name, step in steps.items()
                       for passed in range(1, int(step) + 1)}


@dataclass
class TextModel:
    """A linear machine over the features in ``places``."""

    places: dict[bytes, int]
    weights: np.ndarray

    def log_odds(self, text: str | None) -> float:
        row = feature_row(text, self.places)
        return 4 * float(row @ self.weights[:-1] + self.weights[-1])


def feature_row(text: str | None, places: dict[bytes, int]) -> np.ndarray:
    """The text's features among ``places``, scaled to length 1."""
    row = np.zeros(len(places), np.float32)
    found = [places[f] for f in text_features(text) & places.keys()]
    row[found] = 1 / np.sqrt(max(1, len(found)))
    return row


@dataclass
class QualityModel:
    """The text model, and the site table that ``site_table`` makes."""

    text: TextModel
    sites: DataFrame


def _logit(share: Column) -> Column:
    return F.log(share / (1 - share))


def _shrunk(groups: DataFrame, good: str, n: str, towards: str, name: str) -> DataFrame:
    """Add the posterior share ``name`` of each row of ``groups``: its own
    share ``good / n``, drawn towards the share in column ``towards``."""
    within = F.sum(F.col(towards) * (1 - F.col(towards)))
    m = groups.agg(
        F.sum(F.col(n) * F.pow(F.col(good) / F.col(n) - F.col(towards), 2)).alias("spread"),
        within.alias("chance"), F.sum(n).alias("n"),
        F.avg(F.col(towards) * (1 - F.col(towards))).alias("variance")).first()
    between = max(((m["spread"] or 0) - (m["chance"] or 0)) / max(m["n"] or 1, 1), 1e-6)
    strength = float(np.clip((m["variance"] or 0) / between, 2.0, 10_000.0))
    return groups.withColumn(name, (F.col(good) + strength * F.col(towards)) / (F.col(n) + strength))


def site_table(labelled: DataFrame) -> DataFrame:
    """Posterior log-odds of each path of ``labelled`` (host, path, good),
    relative to those of all rows: host, path, path_odds, host_odds."""
    paths = labelled.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.sum(F.col("good").cast("long")).alias("good"))
    total = paths.agg(F.sum("good"), F.sum("n")).first()
    overall = ((total[0] or 0) + 1) / ((total[1] or 0) + 2)
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    hosts = _shrunk(hosts.withColumn("overall", F.lit(overall)), "host_good", "host_n", "overall", "host_share")
    both = paths.join(hosts.select(F.col("host").alias("h"), "host_share"), F.expr("host <=> h"))
    both = _shrunk(both, "good", "n", "host_share", "path_share")
    base = float(np.log(overall / (1 - overall)))
    return both.select("host", "path", (_logit(F.col("path_share")) - base).alias("path_odds"),
                       (_logit(F.col("host_share")) - base).alias("host_odds"))


def _fit_text_model(labelled: DataFrame) -> TextModel:
    """Learn from all rows of ``labelled`` (text, good)."""
    def count(batch):
        seen = {True: Counter(), False: Counter()}
        for text, good in zip(batch.column("text").to_pylist(), batch.column("good").to_pylist()):
            seen[good].update(text_features(text))
        features = list(seen[True].keys() | seen[False].keys())
        return {"feature": features, "good": [seen[True][f] for f in features],
                "bad": [seen[False][f] for f in features]}

    size = {r["good"]: r["count"] for r in labelled.groupBy("good").count().collect()}
    if len(size) < 2:
        return TextModel({}, np.zeros(1, np.float32))
    counts = map_batches(labelled, count, pa.schema(
        [("feature", pa.binary()), ("good", pa.int64()), ("bad", pa.int64())])).groupBy("feature").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    evidence = F.log(((F.col("good") + 0.5) / (size[True] + 1)) / ((F.col("bad") + 0.5) / (size[False] + 1)))
    telling = (counts.where(F.col("good") + F.col("bad") >= LEAST_DOCUMENTS)
               .select("feature", F.abs(evidence).alias("evidence"))
               .where(F.col("evidence") >= LEAST_EVIDENCE)
               .orderBy(F.desc("evidence"), "feature").limit(LEXICON).collect())
    places = {bytes(r["feature"]): i for i, r in enumerate(telling)}

    def rows(batch):
        return {"problem": ["good"] * batch.num_rows,
                "side": [1 if good else -1 for good in batch.column("good").to_pylist()],
                "profile": [feature_row(t, places).tobytes() for t in batch.column("text").to_pylist()]}

    samples = map_batches(labelled, rows, pa.schema(
        [("problem", pa.string()), ("side", pa.int32()), ("profile", pa.binary())]))
    return TextModel(places, fit_problems(samples)["good"])


def fit_quality_model(labelled: DataFrame, text_rows: int = 20_000) -> QualityModel:
    """Learn from ``labelled`` (doc_id, text, host, path, good: boolean).

    The text model is fitted on about ``text_rows`` rows, chosen by a hash of
    doc_id; the site table counts all rows. Rows whose ``good`` is NULL are
    ignored. Without good or without bad rows, texts carry no evidence.
    """
    labelled = labelled.where("good is not null")
    share = min(1.0, text_rows / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(1_000_000 * share)))
    return QualityModel(_fit_text_model(stored(chosen.select("text", "good"), "labelled-texts")),
                        stored(site_table(labelled), "sites"))


def with_quality(documents: DataFrame, model: QualityModel, host: Column, path: Column) -> DataFrame:
    """``documents`` as the struct column ``document``, judged by its whole
    ``text`` and by the site that ``host`` and ``path`` name: ``text_odds``,
    ``site_odds``, ``score`` (probability of being good), ``kept``."""
    text_model = model.text

    @F.pandas_udf("double")
    def log_odds(texts: pd.Series) -> pd.Series:
        return texts.map(text_model.log_odds)

    judged = documents.select(F.struct("*").alias("document"), log_odds("text").alias("text_odds"),
                              host.alias("host"), path.alias("path"))
    paths = model.sites.select(F.col("host").alias("h"), F.col("path").alias("p"), "path_odds")
    hosts = model.sites.groupBy(F.col("host").alias("g")).agg(F.first("host_odds").alias("host_odds"))
    site = F.coalesce("path_odds", "host_odds", F.lit(0.0))
    score = 1 / (1 + F.exp(-(F.col("text_odds") + site)))
    return (judged.join(paths, F.expr("host <=> h and path <=> p"), "left")
            .join(hosts, F.expr("host <=> g"), "left")
            .select("document", "text_odds", site.alias("site_odds"), score.alias("score"),
                    (score >= 0.5).alias("kept")))


def classify_quality(documents: DataFrame, model: QualityModel, host: Column, path: Column) -> DataFrame:
    """Judge each row of ``documents`` (doc_id, text, and what ``host`` and
    ``path`` need; other columns are ignored): see ``with_quality``.

    Returns ``doc_id``, ``text_odds``, ``site_odds``, ``score`` and ``kept``
    (score of at least 0.5). A path without labelled documents counts as its
    host, an unknown host as the average site; NULL hosts and paths are sites
    like any other. A NULL or empty text has the evidence of texts without
    words. Repeated rows are judged each.
    """
    return with_quality(documents, model, host, path).select(
        "document.doc_id", "text_odds", "site_odds", "score", "kept")
