"""The corpus pipeline as a whole, on the smallest test tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import queries
from orderlens.llm.jaccard_join import link_groups


def test_stages_and_packed_tokens(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, kept, folder).checkpoint()
        assert now.columns == columns, name
        assert now.exceptAll(kept).isEmpty() and not now.isEmpty(), name
        kept = now
    groups = link_groups(kept.select("doc_id", "text"), "text", "doc_id")
    assert groups.select("component_id").distinct().count() == kept.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, folder)
    tokens = queries.with_token_counts(kept).select("doc_id", F.col("n_tokens").cast("long"))
    whole = packed.groupBy("doc_id").agg(F.sum("segment_tokens").alias("n_tokens"))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, tokens.where("n_tokens > 0").collect()))
    assert corpus_pipeline.STAGES[-1][1](spark, kept.limit(0), folder).count() == 0
