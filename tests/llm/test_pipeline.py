"""The corpus pipeline on the small test tables."""

from __future__ import annotations

import os
from pathlib import Path

import corpus_pipeline


def test_stages_keep_the_columns_and_tokens_come_out(spark, data_dir):
    spark.sparkContext.environment["PYTHONPATH"] = str(Path(corpus_pipeline.__file__).parent)
    source = os.fspath(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, source)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    tokens = corpus_pipeline.run(spark, source)
    assert 0 < tokens.count() < docs.count()
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, source).count() == 0
