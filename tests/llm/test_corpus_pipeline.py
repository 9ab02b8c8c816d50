"""The corpus pipeline over tables with NULLs and repeated rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_drop_rows(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    names, left = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == names
        assert 0 < docs.count() < left
        left = docs.count()
    packed = corpus_pipeline.pack(spark, docs, odd_dir)
    assert packed.where("piece = 0").count() == left
