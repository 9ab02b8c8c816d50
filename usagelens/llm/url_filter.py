"""Allowing and blocking URLs by rules, and by the words in their names.

Rules name a host and the beginning of a path, and the longest that fits
decides. Where none does, the names decide: each part of the host and of the
path is split into the most probable sequence of words, by a Viterbi search
over word frequencies, and a multinomial naive Bayes model compares how often
the words occur in the names of unwanted sites and in ordinary text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.batches import map_batches

LEXICON = 50_000
"""Most frequent words that the word model keeps."""

# Words in the names of advertising, gambling, adult, pharmacy and spam sites.
UNWANTED = (
    "ad", "ads", "adserver", "banner", "click", "clicks", "popup", "promo", "track", "tracker",
    "tracking", "bet", "bets", "betting", "bingo", "bonus", "casino", "gamble", "gambling", "jackpot",
    "lottery", "poker", "roulette", "slot", "slots", "win", "winner", "adult", "cam", "cams", "erotic",
    "escort", "naked", "nude", "porn", "sex", "sexy", "xxx", "cheap", "cialis", "diet", "drugs",
    "pharmacy", "pill", "pills", "viagra", "clickbait", "crack", "farm", "free", "loan", "loans",
    "payday", "spam", "torrent", "warez",
)


@dataclass
class WordModel:
    """Word counts of ordinary text and of unwanted names."""

    ordinary: dict[str, int]
    unwanted: Counter = field(default_factory=lambda: Counter(UNWANTED))
    unwanted_share: float = 0.05

    def __post_init__(self):
        self.total = sum(self.ordinary.values()) + len(self.unwanted) + 1
        self.longest = max(map(len, [*self.ordinary, *self.unwanted]))
        self.split: dict[str, list[str]] = {}

    def chance(self, word: str) -> float:
        """Probability of a word in ordinary text; for an unknown one it falls
        tenfold with each letter."""
        count = max(self.ordinary.get(word, 0), word in self.unwanted)
        return count / self.total if count else 10 / self.total / 10 ** min(len(word), 200)

    def words(self, name: str) -> list[str]:
        """The most probable split of ``name`` into words."""
        if name not in self.split:
            if len(self.split) > LEXICON:
                self.split.clear()
            best, back = [0.0], [0]
            for end in range(1, len(name) + 1):
                score, begin = max((best[begin] + math.log(self.chance(name[begin:end])), begin)
                                   for begin in range(max(0, end - self.longest), end))
                best.append(score)
                back.append(begin)
            found, end = [], len(name)
            while end:
                found.append(name[back[end]:end])
                end = back[end]
            self.split[name] = found[::-1]
        return self.split[name]

    def unwanted_odds(self, words: list[str]) -> float:
        """Log-odds that a name with these words is unwanted. Word chances of
        unwanted names are half their own counts and half ordinary text."""
        n = self.unwanted.total()
        return math.log(self.unwanted_share / (1 - self.unwanted_share)) + sum(
            math.log(0.5 + 0.5 * self.unwanted[word] / n / self.chance(word)) for word in words)


def fit_word_model(texts: DataFrame, column: str = "text") -> WordModel:
    """Count the words of a text column; the ``LEXICON`` most frequent stay."""
    words = texts.select(F.explode(F.regexp_extract_all(F.lower(column), F.lit("([a-z]{1,30})"))).alias("word"))
    found = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(LEXICON).collect()
    return WordModel({r["word"]: r["count"] for r in found})


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    host = F.regexp_extract(_after_scheme(url), "^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path, like ``example.com/en/``) whose
    host is ``host`` or a parent domain and whose path begins ``path``; else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = (host == domain) | F.endswith(host, F.lit("." + domain))
        found = F.when(fits & F.startswith(path, F.lit(slash + rest)), F.lit(rule)).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: dict[str, str], model: WordModel) -> DataFrame:
    """Judge each row of ``pages`` (page_id, url; other columns are ignored).

    ``rules`` maps rules to ``allow`` or ``block``. Returns ``page_id``,
    ``host``, ``path``, ``rule`` (the one that decided, or NULL), ``verdict``,
    ``words`` (of the host and path, without the top-level domain) and
    ``unwanted_odds``. A URL that is NULL or has no ``://`` has an empty host and
    path, no words, and is allowed. Repeated rows are judged each.
    """
    def words(batch):
        found = []
        for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
            names = re.findall("[a-z]+", host.rpartition(".")[0]) + re.findall("[a-z]+", path.lower())
            found.append([word for name in names for word in model.words(name)])
        return {**{n: batch.column(n) for n in ("page_id", "host", "path", "rule")}, "words": found,
                "unwanted_odds": [model.unwanted_odds(w) for w in found]}

    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parts = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"),
                         path.alias("path"), longest_rule(host, path, rules).alias("rule"))
    judged = map_batches(parts, words, pa.schema([
        ("page_id", pa.int64()), ("host", pa.string()), ("path", pa.string()), ("rule", pa.string()),
        ("words", pa.list_(pa.string())), ("unwanted_odds", pa.float64())]))
    verdict = F.when(F.col("unwanted_odds") > 0, "block").otherwise("allow")
    for rule, decided in rules.items():
        verdict = F.when(F.col("rule") == rule, decided).otherwise(verdict)
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "words", "unwanted_odds")
