"""Return-reason job: scrub and classify every line, summarise, and refresh the review queue.

The classified lines (no raw reason text) are written first and the summaries are computed from
that table, so folding and rule matching run once per line however many summaries follow.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import learn
from orderlens.operators import returns as rt
from orderlens.operators.orders import KEY
from orderlens.plans.inputs import classified_lines, default_output_root, previous_queue, rules
from orderlens.session import new_run_id
from orderlens.sources import sinks

LINES_TABLE = "classified_return_lines"
REASON_SUMMARY = "reason_summary"
PRODUCT_SUMMARY = "product_summary"
PRODUCT_REASON = "product_reason"
MONTHLY_REASON = "monthly_reason"
TONE_SUMMARY = "tone_summary"
REVIEW_QUEUE = "review_queue"
METHODS = "return_text_methods"

LINE_COLUMNS = (KEY, "talep_tarihi", "normalized_reason", "primary_category", "detected_categories",
                "nlp_confidence", "category_count", "product_type", "model_category", "model_sentiment",
                "effective_category")

TONE_SUMMARY_SCHEMA = "sentiment string, return_lines bigint, unique_orders bigint, share_of_return_lines double"


METHODS_SCHEMA = "reason_method string, tone_method string, review_queue_rows bigint"


def largest_first(summary: DataFrame) -> DataFrame:
    """A summary (one row per category, product type or tone) in the order people read it, as one file."""
    return summary.orderBy(F.desc("return_lines"), summary.columns[0]).coalesce(1)


def tone_summary(scored: DataFrame) -> DataFrame:
    """Per model tone: lines, distinct orders, share among scored lines (unscored excluded)."""
    # Lines without a tone are dropped after counting. A filter before it would make Spark score each line several times.
    return rt.share_summary(scored, "model_sentiment", "sentiment", skip_null=True)


def return_text_run(spark: SparkSession, input_dir: str, output_root: str,
                    reason_model: PipelineModel | None = None, tone_model: PipelineModel | None = None,
                    run_id: str | None = None, continue_queue: bool = False) -> str:
    """Classify, summarise and write; returns the run id. Personal data never reaches a
    written text column: only the folded (scrubbed) reason is stored.

    The new review queue takes its labels from the input folder's labelled queue or, with
    ``continue_queue``, from the queue that is published below ``output_root``. That one stays
    in place until the new queue is complete.
    """
    run_id = run_id or new_run_id()
    previous = sinks.read_latest(spark, output_root, REVIEW_QUEUE) if continue_queue else previous_queue(spark, input_dir)
    category_rules, _ = rules(spark, input_dir)
    lines = classified_lines(spark, input_dir)
    lines = learn.apply_model(reason_model, lines, "model_category")
    lines = learn.apply_model(tone_model, lines, "model_sentiment")
    lines = lines.withColumn("effective_category", F.coalesce("model_category", "primary_category"))
    sinks.write_run_table(lines.select(*LINE_COLUMNS), output_root, LINES_TABLE, run_id)
    stored = spark.read.parquet(sinks.run_path(output_root, LINES_TABLE, run_id))

    outputs = {
        REASON_SUMMARY: largest_first(rt.share_summary(stored, "effective_category", "primary_category")),
        PRODUCT_SUMMARY: largest_first(rt.share_summary(stored, "product_type")),
        MONTHLY_REASON: rt.monthly_reasons(stored, "effective_category"),
    }
    counts = rt.product_reason_counts(stored, "effective_category")
    outputs[PRODUCT_REASON] = counts
    outputs["product_reason_matrix"] = rt.product_reason_matrix(counts, category_rules)
    outputs[TONE_SUMMARY] = (largest_first(tone_summary(stored)) if tone_model is not None
                             else spark.createDataFrame([], TONE_SUMMARY_SCHEMA))
    outputs[REVIEW_QUEUE] = rt.build_review_queue(stored, previous,
                                                  extra_columns=("model_category", "model_sentiment"))
    for name, df in outputs.items():
        sinks.write_run_table(df, output_root, name, run_id)
    queue_rows = spark.read.parquet(sinks.run_path(output_root, REVIEW_QUEUE, run_id)).count()
    methods = spark.createDataFrame([(*learn.methods(reason_model, tone_model), queue_rows)], METHODS_SCHEMA)
    sinks.write_run_table(methods, output_root, METHODS, run_id)
    sinks.publish_run(spark, output_root, run_id, [LINES_TABLE, *outputs, METHODS])
    return run_id


def published_queue(spark: SparkSession, output_root: str) -> DataFrame | None:
    """The current review queue, for people to label; None before the first run."""
    return sinks.read_latest(spark, output_root, REVIEW_QUEUE)


def store_labels(spark: SparkSession, output_root: str, labelled: DataFrame) -> str:
    """Publish the review queue with the labels that people typed into it; returns the run id.

    ``labelled`` is the published queue with other manual_category and manual_sentiment values. Fails with
    ValueError if its review ids are not those of the published queue, so that no row gets lost on the way.
    """
    current = published_queue(spark, output_root)
    ids = [df.agg(F.count("*"), F.count_distinct("review_id"), F.sum(F.xxhash64("review_id").cast("decimal(38,0)"))).first()
           for df in (current, labelled)]
    if ids[0] != ids[1]:
        raise ValueError("the labelled rows are not those of the published review queue")
    run_id = new_run_id()
    sinks.write_run_table(labelled.select(*current.columns), output_root, REVIEW_QUEUE, run_id)
    sinks.publish_run(spark, output_root, run_id, [REVIEW_QUEUE])
    return run_id


def return_text_report(spark: SparkSession, input_dir: str, output_root: str | None = None) -> DataFrame:
    """Whole return-reason run by the keyword rules; returns the published category summary."""
    root = output_root or default_output_root(spark, input_dir)
    run_id = return_text_run(spark, input_dir, root)
    return spark.read.parquet(sinks.run_path(root, REASON_SUMMARY, run_id))


def review_queue_export(spark: SparkSession, input_dir: str, output_root: str | None = None) -> DataFrame:
    """The new review queue with labels carried over, as published by the return-reason run."""
    root = output_root or default_output_root(spark, input_dir)
    run_id = return_text_run(spark, input_dir, root)
    return spark.read.parquet(sinks.run_path(root, REVIEW_QUEUE, run_id)).select(*rt.QUEUE_COLUMNS)
