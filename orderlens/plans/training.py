"""Training jobs for the reason and tone classifiers, and scoring with the saved models.

Models are saved as versioned runs under ``<output_root>/models`` (Spark ML persistence), their
metrics next to them; scoring loads the newest committed model or falls back to the rules.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from orderlens.functions.text import clean_headers
from orderlens.operators import learn
from orderlens.operators import returns as rt
from orderlens.operators.orders import KEY
from orderlens.plans.inputs import classified_lines, default_output_root
from orderlens.plans.returns_run import tone_summary as summarise_tones
from orderlens.session import new_run_id
from orderlens.sources import sinks
from orderlens.sources import tables as tb

log = logging.getLogger(__name__)

REASON_MODEL = "reason_model"
TONE_MODEL = "tone_model"
REQUIRED_REASON_COLUMNS = ("review_id", "normalized_reason", "manual_category", "primary_category")
REQUIRED_TONE_COLUMNS = ("review_id", "normalized_reason", "manual_sentiment")

METRIC_COLUMNS = ("model", "evaluation", "row_count", "class_count", "accuracy", "macro_f1", "weighted_f1")


def _models_root(output_root: str) -> str:
    return f"{output_root.rstrip('/')}/models"


def _train(spark: SparkSession, rows: DataFrame, model_name: str, output_root: str,
           baseline: bool, cfg: learn.ClassifierConfig) -> str:
    rows = rows.cache()
    balance = learn.class_balance(rows).collect()  # one row per class
    k = learn.fold_count(balance)
    # All fits read the same terms, made here once. The final fit runs beside those of the folds, since each is many short jobs.
    folded = learn.with_hashed_terms(learn.stratified_folds(rows, k)).checkpoint()
    with ThreadPoolExecutor(1) as pool:
        final = pool.submit(inheritable_thread_target(learn.fit_text_classifier), folded, cfg=cfg)
        oof = learn.out_of_fold_predictions(folded, k, cfg=cfg)
        model = final.result()
    metrics = learn.classification_metrics(oof, classes_from_predictions=True).select(
        F.lit("tfidf_logistic").alias("model"), F.lit(f"stratified_oof_{k}").alias("evaluation"), "*")
    if baseline:
        base = learn.classification_metrics(
            rows.withColumnRenamed("primary_category", "predicted"), classes_from_predictions=False
        ).select(F.lit("rule_baseline").alias("model"), F.lit("same_rows").alias("evaluation"), "*")
        metrics = base.unionByName(metrics)
    run_id = new_run_id()
    root = _models_root(output_root)
    model.write().save(sinks.run_path(root, model_name, run_id))
    sinks.write_run_table(metrics.select(*METRIC_COLUMNS).coalesce(1), root, f"{model_name}_metrics", run_id)
    sinks.publish_run(spark, root, run_id, [model_name, f"{model_name}_metrics"])
    rows.unpersist()
    return run_id


def raw_queue(spark: SparkSession, input_dir: str) -> DataFrame:
    """The labelled queue with the columns that its files really have, headers cleaned."""
    queue = spark.read.parquet(tb.table_path(input_dir, "review_queue_labeled"))
    return queue.toDF(*clean_headers(queue.columns))


def train_reason_run(spark: SparkSession, input_dir: str, output_root: str,
                     cfg: learn.ClassifierConfig = learn.ClassifierConfig()) -> str:
    learn.require_columns(raw_queue(spark, input_dir), REQUIRED_REASON_COLUMNS)
    queue = tb.read_review_queue(spark, input_dir)
    return _train(spark, learn.reason_training_rows(queue), REASON_MODEL, output_root, True, cfg)


def train_tone_run(spark: SparkSession, input_dir: str, output_root: str,
                   cfg: learn.ClassifierConfig = learn.ClassifierConfig()) -> str:
    learn.require_columns(raw_queue(spark, input_dir), REQUIRED_TONE_COLUMNS)
    queue = tb.read_review_queue(spark, input_dir)
    return _train(spark, learn.tone_training_rows(queue), TONE_MODEL, output_root, False, cfg)


def _metrics(spark: SparkSession, output_root: str, model_name: str, run_id: str) -> DataFrame:
    return spark.read.parquet(sinks.run_path(_models_root(output_root), f"{model_name}_metrics", run_id))


def train_reason_classifier(spark: SparkSession, input_dir: str, output_root: str | None = None) -> DataFrame:
    """Train, evaluate (rule baseline + out-of-fold), save; returns the metrics table."""
    root = output_root or default_output_root(spark, input_dir)
    return _metrics(spark, root, REASON_MODEL, train_reason_run(spark, input_dir, root))


def train_tone_classifier(spark: SparkSession, input_dir: str, output_root: str | None = None) -> DataFrame:
    root = output_root or default_output_root(spark, input_dir)
    return _metrics(spark, root, TONE_MODEL, train_tone_run(spark, input_dir, root))


def load_model(spark: SparkSession, output_root: str, model_name: str) -> PipelineModel | None:
    run_id = sinks.latest_run(spark, _models_root(output_root), model_name)
    if run_id is None:
        return None
    return PipelineModel.load(sinks.run_path(_models_root(output_root), model_name, run_id))


def model_or_train(spark: SparkSession, input_dir: str, output_root: str, model_name: str) -> PipelineModel | None:
    """The newest saved model, training one first when none exists yet; None if the labels don't allow it.

    Without a model, scoring reports the method "rule_based" or "not_trained" (see :func:`scored_lines`).
    """
    model = load_model(spark, output_root, model_name)
    if model is None:
        try:
            (train_reason_run if model_name == REASON_MODEL else train_tone_run)(spark, input_dir, output_root)
        except learn.TrainingDataError:
            return None
        model = load_model(spark, output_root, model_name)
    return model


def scored_lines(spark: SparkSession, input_dir: str, reason_model: PipelineModel | None,
                 tone_model: PipelineModel | None) -> tuple[DataFrame, str, str]:
    """Classified lines with model columns; also the method names used for reason and tone."""
    lines = classified_lines(spark, input_dir)
    lines = learn.apply_model(reason_model, lines, "model_category")
    lines = learn.apply_model(tone_model, lines, "model_sentiment")
    lines = lines.withColumn("effective_category", F.coalesce("model_category", "primary_category"))
    reason_method, tone_method = learn.methods(reason_model, tone_model)
    log.info("return lines are scored with reason method %s and tone method %s", reason_method, tone_method)
    return lines, reason_method, tone_method


def apply_reason_model(spark: SparkSession, input_dir: str, output_root: str | None = None) -> DataFrame:
    """Every line with rule category, model category (non-blank text) and effective category."""
    root = output_root or default_output_root(spark, input_dir)
    lines, _, _ = scored_lines(spark, input_dir, model_or_train(spark, input_dir, root, REASON_MODEL), None)
    return lines.select(KEY, "normalized_reason", "primary_category", "model_category", "effective_category")


def apply_tone_model(spark: SparkSession, input_dir: str, output_root: str | None = None) -> DataFrame:
    root = output_root or default_output_root(spark, input_dir)
    lines, _, _ = scored_lines(spark, input_dir, None, model_or_train(spark, input_dir, root, TONE_MODEL))
    return lines.select(KEY, "normalized_reason", "model_sentiment")


def reason_summary_effective(spark: SparkSession, input_dir: str, output_root: str | None = None) -> DataFrame:
    root = output_root or default_output_root(spark, input_dir)
    lines, _, _ = scored_lines(spark, input_dir, model_or_train(spark, input_dir, root, REASON_MODEL), None)
    return rt.share_summary(lines, "effective_category", "primary_category")


def tone_summary(spark: SparkSession, input_dir: str, output_root: str | None = None) -> DataFrame:
    root = output_root or default_output_root(spark, input_dir)
    lines, _, _ = scored_lines(spark, input_dir, None, model_or_train(spark, input_dir, root, TONE_MODEL))
    return summarise_tones(lines)


def oof_reason_predictions(spark: SparkSession, input_dir: str,
                           cfg: learn.ClassifierConfig = learn.ClassifierConfig()) -> DataFrame:
    """Out-of-fold predictions of the reason classifier for every training row."""
    rows = learn.reason_training_rows(tb.read_review_queue(spark, input_dir)).cache()
    k = learn.fold_count(learn.class_balance(rows).collect())
    folded = learn.with_hashed_terms(learn.stratified_folds(rows, k)).cache()
    return learn.out_of_fold_predictions(folded, k, cfg=cfg).select("review_id", "label", "predicted", "fold")


def model_period_check(spark: SparkSession, input_dir: str, start: str = "2025-01-01",
                       cfg: learn.ClassifierConfig = learn.ClassifierConfig()) -> DataFrame:
    """Accuracy of the reason classifier and of the keyword rules on labels given since ``start``.

    The classifier learns from the labels given before. Labels come from the dated copies of the review queue,
    each row counting at the refresh that first has a usable label for it.
    """
    history = spark.read.parquet(tb.table_path(input_dir, "review_queue_history"))
    return period_accuracy(learn.first_labelled_rows(history), start, cfg)


def period_accuracy(rows: DataFrame, start: str, cfg: learn.ClassifierConfig = learn.ClassifierConfig()) -> DataFrame:
    """Per refresh since ``start``: rows, and the shares that the rules and a model of the earlier rows get right."""
    earlier = F.col("refreshed_at") < F.lit(start).cast("timestamp_ntz")
    past = rows.where(earlier)
    if past.select("label").distinct().count() < 2:
        raise learn.TrainingDataError(f"need at least two label classes before {start}")
    tested = learn.predict(learn.fit_text_classifier(past, cfg=cfg), rows.where(~earlier), "predicted")
    return tested.groupBy("refreshed_at").agg(
        F.count("*").alias("row_count"), *(F.avg(F.coalesce(F.col(guess) == F.col("label"), F.lit(False)).cast("double")).alias(name)
                                           for guess, name in (("primary_category", "rule_accuracy"), ("predicted", "model_accuracy"))))
