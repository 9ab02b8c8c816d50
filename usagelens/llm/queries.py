"""The text operators applied to the tables of a data folder.

Each function takes the session and the folder, and reads whole tables.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.decontamination import benchmark_overlap
from usagelens.llm.html_extraction import extract_main_text, fit_extraction_model
from usagelens.llm.language_id import fit_language_model, held_out, identify_languages
from usagelens.llm.licenses import scan_licenses
from usagelens.llm.near_duplicates import near_duplicates
from usagelens.llm.packing import pack_documents
from usagelens.llm.quality_classifier import QualityModel, classify_quality, fit_quality_model
from usagelens.llm.quality_rules import check_quality, language_references
from usagelens.llm.sharding import shard_documents
from usagelens.llm.token_alignment import align_tokens
from usagelens.llm.url_filter import fit_word_model, judge_urls
from usagelens.sources.tables import table_path

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

SITE = ("source", "lang")
"""Columns of ``documents`` that stand for the host and for the path on it."""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file() -> str:
    """The tokenizer of packed sequences, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL allowed or blocked. Word frequencies come from page titles."""
    pages = _table(spark, folder, "pages")
    titles = pages.select(F.regexp_extract("html", "(?i)<title[^>]*>([^<]*)", 1).alias("text"))
    return judge_urls(pages, URL_RULES, fit_word_model(titles))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), words=4, percent=80)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of documents that stand in passages of ten words of the benchmark."""
    return benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document. One in five is held out of learning."""
    documents = _table(spark, folder, "documents")
    model = fit_language_model(documents.where(~held_out()))
    return identify_languages(documents, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt out to 40 shards."""
    return shard_documents(_table(spark, folder, "documents"), shards=40)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of all documents, held against their language."""
    documents = _table(spark, folder, "documents")
    return check_quality(documents, language_references(documents))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, folder, "pages"), fit_extraction_model())


def quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn what good documents are: those labelled as of high quality and not
    toxic. One in five is held out of learning."""
    good = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), False).when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), True)
    host, path = SITE
    labelled = documents.where(~held_out()).select(
        "doc_id", "text", F.col(host).alias("host"), F.col(path).alias("path")).join(
        labels.select("doc_id", good.alias("good")), "doc_id")
    return fit_quality_model(labelled)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is good, from its text and its source."""
    documents = _table(spark, folder, "documents")
    model = quality_model(documents, _table(spark, folder, "labels"))
    return classify_quality(documents, model, *map(F.col, SITE))


def _digest(text: str) -> str:
    return text and hashlib.sha256(text.encode()).hexdigest()


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer correspond on all documents,
    with a digest of the groups."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokens(_table(spark, folder, "documents"), *files, describe=_digest).withColumnRenamed(
        "groups", "groups_sha256")
