"""Language and quality models by their accuracy on held-out rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from usagelens.llm.language_id import (
    fit_language_model,
    held_out,
    identify_languages,
    in_known_language,
)
from usagelens.llm.quality_classifier import fit_quality_model, site_table, with_quality
from usagelens.llm.queries import document_languages, document_quality


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).join(truth, "doc_id").where("held_out")
    right, score = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.max("score")).first()
    assert right > 0.97 and score <= 1


def test_texts_without_letters_have_no_language(documents):
    model = fit_language_model(documents.withColumn("lang", F.expr("if(doc_id % 2 = 0, 'en', 'fr')")))
    found = {r.doc_id: r for r in identify_languages(documents, model).collect()}
    assert {found[i].lang_pred for i in (0, 1, 2)} == {"und"}
    assert found[3].lang_pred in ("en", "fr")
    known = in_known_language(documents, model)
    assert known.columns == documents.columns and known.count() == documents.count() - 4
    assert fit_language_model(documents.where("false")) is None
    assert {r.lang_pred for r in identify_languages(documents, None).collect()} == {"und"}
    single = fit_language_model(documents)
    assert {r.lang_pred for r in identify_languages(documents.where("doc_id > 2"), single).collect()} == {"en"}


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = document_quality(spark, folder).join(labels, "doc_id").where(held_out())
    shares = {(r.quality, r.toxic): r.kept for r in found.groupBy("quality", "toxic").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1, 0] > 0.97 and shares[0, 0] < 0.05 and shares[1, 1] < 0.2


def test_sparse_sites_are_drawn_towards_the_rest(spark):
    # Made-up labels: a large bad host, large good ones, and one bad row on a small host.
    rows = [("bad", "a", i % 10 == 0) for i in range(200)] + [("small", "a", False), (None, None, True)]
    rows += [(f"good{i % 5}", "a", i % 10 != 0) for i in range(1000)]
    odds = {r.host: r.path_odds for r in site_table(
        spark.createDataFrame(rows, "host string, path string, good boolean")).collect()}
    assert odds["bad"] < -2 < odds["small"] < 0 < odds["good1"]


def test_quality_without_labels(documents):
    rows = documents.withColumns({"host": F.lit("h"), "path": F.lit(None).cast("string"),
                                  "good": F.lit(None).cast("boolean")})
    judged = with_quality(rows, fit_quality_model(rows), F.col("host"), F.col("path"))
    assert judged.count() == rows.count()
    assert {r.score for r in judged.select("score").distinct().collect()} == {0.5}
    assert judged.select("document.*").columns == rows.columns
