"""From raw documents to packed training batches, stage by stage.

Each stage takes the documents that the one before it kept. All but the last return rows of the same
columns. ``run`` writes each stage's result as Parquet below the checkpoint folder and reads it again,
so a lost executor costs at most the work of one stage.

Null, empty and very short texts fail the quality rules and go there. Of rows repeated with the same doc_id, all
pass or none; packing places each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import decontamination, importance, jaccard_join, quality_rules
from orderlens.llm.queries import good_examples, pack_by_tokens, table
from orderlens.session import ensure_checkpoint_dir, work_path


def sample_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that resemble labelled good ones."""
    ensure_checkpoint_dir(spark)
    return importance.resample(docs, "text", "doc_id", good_examples(spark, sf_dir))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose figures are usual for their language and source."""
    return quality_rules.keep_good(docs, "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    ensure_checkpoint_dir(spark)
    return jaccard_join.one_of_each_group(docs, "text", "doc_id")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_items(docs, "text", table(spark, sf_dir, "benchmark"), "text")


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the segments of the remaining documents in training batches."""
    return pack_by_tokens(spark, docs)


STAGES = [
    ("quality classifier", sample_by_quality),
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
