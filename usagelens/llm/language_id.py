"""Language identification in two steps: the family, then the language.

Linear support vector machines, one for each pair, choose among the language
families and then among the languages of the chosen family. Closely related
languages are thus told apart by machines that have seen no others.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.batches import map_batches
from usagelens.llm.linear import fit_problems, letter_profile

UNKNOWN = "und"

# Language codes by family; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"),
    "indic": ("hi", "bn", "ur", "mr", "gu", "pa", "ne"),
    "turkic": ("tr", "az", "kk", "uz"),
    "semitic": ("ar", "he", "mt"),
    "uralic": ("fi", "et", "hu"),
}


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


@dataclass
class LanguageModel:
    """Languages by family, and the weights of the machine for each pair."""

    families: dict[str, list[str]]
    machines: dict[str, np.ndarray] = field(default_factory=dict)

    def predict(self, profiles: np.ndarray) -> list[tuple[str, float]]:
        """The language of each profile, and how sure its least sure choice is."""
        margins = {pair: profiles @ w[:-1] + w[-1] for pair, w in self.machines.items()}
        out = []
        for row in range(len(profiles)):
            family, sure = _choice(sorted(self.families), margins, row)
            language, surer = _choice(self.families[family], margins, row)
            out.append((language, min(sure, surer)))
        return out


def _pair(a: str, b: str) -> str:
    return f"{a}|{b}"


def _choice(names: list[str], margins: dict[str, np.ndarray], row: int) -> tuple[str, float]:
    """The name that wins the most pairs, ties by summed margins; its least
    margin as a probability."""
    won = {name: [] for name in names}
    for a, b in combinations(names, 2):
        margin = float(margins[_pair(a, b)][row])
        won[a].append(margin)
        won[b].append(-margin)
    best = max(names, key=lambda n: (sum(m > 0 for m in won[n]), sum(won[n])))
    return best, 1 / (1 + float(np.exp(-4 * min(won[best], default=9.0))))


def fit_language_model(labelled: DataFrame, rows_per_language: int = 500) -> LanguageModel | None:
    """Learn from ``labelled`` (doc_id, text, lang); None if it has no usable rows.

    About ``rows_per_language`` rows of each language are used, chosen by a
    hash of doc_id; this bounds the work of fitting, whatever the table's size.
    Rows with a NULL text or lang are ignored.
    """
    labelled = labelled.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    families: dict[str, list[str]] = {}
    for language in sorted(counts):
        families.setdefault(family_of(language), []).append(language)
    model = LanguageModel(families)
    sides: dict[str, list[tuple[str, int]]] = {language: [] for language in counts}
    for a, b in combinations(sorted(families), 2):
        for side, name in ((1, a), (-1, b)):
            for language in families[name]:
                sides[language].append((_pair(a, b), side))
    for members in families.values():
        for a, b in combinations(members, 2):
            sides[a].append((_pair(a, b), 1))
            sides[b].append((_pair(a, b), -1))
    if not any(sides.values()):
        return model
    share = F.element_at(F.create_map(*[F.lit(x) for language, n in counts.items()
                                        for x in (language, min(1.0, rows_per_language / n))]), F.col("lang"))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def samples(batch):
        rows = [(problem, side, profile) for text, language in
                zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist())
                for profile in [letter_profile(text).tobytes()] for problem, side in sides[language]]
        return {name: [r[i] for r in rows] for i, name in enumerate(("problem", "side", "profile"))}

    model.machines = fit_problems(map_batches(chosen.select("text", "lang"), samples, pa.schema(
        [("problem", pa.string()), ("side", pa.int32()), ("profile", pa.binary())])))
    return model


def language_of(model: LanguageModel | None):
    """A function of a text column: its ``lang_pred`` and ``score`` (0 to 1)."""
    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = [(UNKNOWN, 0.0)] * len(texts)
        readable = [i for i, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
        for start in range(0, len(readable), 200):
            part = readable[start:start + 200]
            for i, result in zip(part, model.predict(np.stack([letter_profile(texts[i]) for i in part]))):
                found[i] = result
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return identify


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of each row of ``documents`` (doc_id, text; other columns
    are ignored), from its whole text alone.

    Returns ``doc_id``, ``lang_pred`` and ``score``. A NULL text, one without a
    letter, and every text if ``model`` is None, is ``und`` with score 0.
    Repeated rows are judged each.
    """
    return documents.select("doc_id", language_of(model)("text").alias("found")).select(
        "doc_id", "found.lang_pred", "found.score")


def in_known_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose text has a language."""
    return documents.where(language_of(model)("text")["lang_pred"] != UNKNOWN)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of learning: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))
