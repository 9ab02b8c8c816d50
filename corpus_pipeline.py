"""From a table of raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the data folder, which also holds ``labels`` and ``benchmark``. All stages but the
last return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.batches import stored
from usagelens.llm.decontamination import without_benchmark
from usagelens.llm.language_id import fit_language_model, held_out, in_known_language
from usagelens.llm.near_duplicates import one_of_each_group
from usagelens.llm.packing import pack_documents
from usagelens.llm.quality_classifier import with_quality
from usagelens.llm.queries import SITE, quality_model, tokenizer_file
from usagelens.sources.tables import table_path


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a language."""
    return in_known_language(docs, fit_language_model(docs.where(~held_out())))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more probably good than not, by their text and source."""
    model = quality_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return with_quality(docs, model, *map(F.col, SITE)).where("kept").select("document.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return without_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 2048 tokens. Python processes also hold what the stages
    before remember, so fewer words are remembered here."""
    return pack_documents(docs, tokenizer_file(), remembered=40_000)


STAGES = [
    ("language", keep_readable),
    ("quality", keep_good),
    ("near duplicates", keep_one_copy),
    ("decontamination", keep_unseen),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
