"""Jobs over a folder with the tables documents, labels, benchmark and pages, one Parquet each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (cross_entropy, decontamination, importance, jaccard_join, neighbour_graph, packing, quality_rules,
                           token_counts, toxicity, warc)
from orderlens.session import ensure_checkpoint_dir, work_path

TOKENIZER = "word_bpe_49k.json"
CONTEXT = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def good_examples(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "labels").where("quality = 1").select("doc_id")


def sampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of each document against labelled good ones, and whether it is in the sample."""
    ensure_checkpoint_dir(spark)
    documents = table(spark, folder, "documents")
    ratios = importance.target_ratios(documents, "text", "doc_id", good_examples(spark, folder))
    weighted = importance.with_log_weights(documents, "text", ratios, ["doc_id"]).checkpoint()
    least = importance.least_sampled(weighted, "doc_id")
    return weighted.withColumn("kept", importance.sample_key("doc_id") >= least)


def with_token_counts(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit; ``tokenizers`` is the folder of tokenizer files (default: TOKENIZER_DIR)."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_counts.count_tokens(documents, "text", path, context=CONTEXT, keep=["doc_id"])


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of each document."""
    return with_token_counts(table(spark, folder, "documents"), tokenizers)


def document_cross_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-entropy difference of each document between labelled good documents and all."""
    return cross_entropy.cross_entropy_difference(
        table(spark, folder, "documents"), "text", "doc_id", good_examples(spark, folder), keep=["doc_id"])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives below the checkpoint folder, and report what the archives hold."""
    pages = table(spark, folder, "pages")
    path = work_path(spark, "archives")
    warc.write_archives(warc.with_revisits(pages, "page_id", "html"), path, "page_id", "url", "html")
    return warc.read_records(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row for each document and item."""
    return decontamination.find_items(
        table(spark, folder, "documents"), "text", table(spark, folder, "benchmark"), "item_id", "text", keep=["doc_id"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures of each document and the verdict of rules that follow its language and source."""
    ensure_checkpoint_dir(spark)
    stats = quality_rules.text_statistics(table(spark, folder, "documents"), "text", ["doc_id", "lang", "source"]).checkpoint()
    judged = quality_rules.judge(stats, quality_rules.group_limits(stats, "lang", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "failed_rates")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document; a quarter of the labels is held out of the training."""
    ensure_checkpoint_dir(spark)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = toxicity.toxicity_scores(table(spark, folder, "documents"), "text", "doc_id",
                                      table(spark, folder, "labels").where(~held_out), "toxic", keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document's segments in training batches."""
    return pack_by_tokens(spark, table(spark, folder, "documents"))


def pack_by_tokens(spark: SparkSession, documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Count the tokens of each text, and cut and pack the texts by these counts.

    The counts are checkpointed, since packing reads them twice. Null and empty texts have no segment, and
    repeated rows are packed one by one.
    """
    ensure_checkpoint_dir(spark)
    lengths = with_token_counts(documents, tokenizers).select("doc_id", "n_tokens").checkpoint()
    return packing.pack(lengths, "doc_id", "n_tokens", context=CONTEXT)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies of each document: 80 % of their five-word shingles in common."""
    ensure_checkpoint_dir(spark)
    return jaccard_join.link_groups(table(spark, folder, "documents").select("doc_id", "text"), "text", "doc_id")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector, found in a neighbour graph of all."""
    ensure_checkpoint_dir(spark)
    found = neighbour_graph.nearest_neighbours(table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0)
    return found.withColumnRenamed("id", "vec_id")
