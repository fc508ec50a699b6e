"""Single-table analyses over the raw inputs below ``input_dir``.

Each function takes ``(spark, input_dir)``, reads only the tables it needs and returns a lazy
DataFrame; nothing is written. The bigger jobs that write tables live in ``prepare``,
``returns_run``, ``statistics_run``, ``training`` and ``refresh``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import clean_headers, fold_text
from orderlens.operators import learn
from orderlens.operators import orders as ops
from orderlens.operators import returns as rt
from orderlens.operators import stats as st
from orderlens.plans.inputs import (
    analysis_orders, checked_export_rows, classified_lines, export_rows, rules, typed_lines,
)
from orderlens.sources import tables as tb

KEY = ops.KEY


# ---------------------------------------------------------------- orders

def header_cleaning(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw and canonical header of every column of the four raw inputs (fails on a collision)."""
    rows = []
    for name in (*tb.EXPORT_TAGS, "return_requests"):
        raw = spark.read.parquet(tb.table_path(input_dir, name)).columns
        cleaned = clean_headers(raw)
        rows += [(name, i + 1, r, c) for i, (r, c) in enumerate(zip(raw, cleaned))]
    return spark.createDataFrame(rows, "source string, position int, raw_header string, clean_header string")


def orders_union(spark: SparkSession, input_dir: str) -> DataFrame:
    return export_rows(spark, input_dir).select(
        "source_dataset", KEY, "tarih", "fatura_tarihi", "siparis_sureci", "doviz_cinsi", "tutar",
        "gecen_sure_dk", "kargo_takip_no")


def duplicate_order_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    return ops.duplicate_keys(export_rows(spark, input_dir))


def clean_return_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    return ops.clean_strings(tb.read_return_lines(spark, input_dir, with_position=False))


def lenient_return_casts(spark: SparkSession, input_dir: str) -> DataFrame:
    return typed_lines(spark, input_dir).select(
        KEY, "talep_tarihi", "iade_nedeni", "urun_adi", "siparis_edilen_miktar", "iade_edilecek_miktar")


def return_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return ops.return_summary(typed_lines(spark, input_dir))


def orders_with_returns(spark: SparkSession, input_dir: str) -> DataFrame:
    rows = checked_export_rows(spark, input_dir)
    joined = ops.attach_returns(rows, ops.return_summary(typed_lines(spark, input_dir)))
    return joined.select(KEY, "source_dataset", "return_line_count", "return_request_date",
                         "has_return_request")


def unmatched_return_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    unmatched = ops.unmatched_lines(typed_lines(spark, input_dir), export_rows(spark, input_dir))
    return unmatched.select(KEY, "talep_tarihi", "urun_adi", "alt_urun_adi", "iade_nedeni",
                            "siparis_edilen_miktar", "iade_edilecek_miktar")


def domestic_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    return ops.domestic_orders(export_rows(spark, input_dir)).select(KEY, "doviz_cinsi", "tutar")


def _final_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    rows = checked_export_rows(spark, input_dir)
    return ops.attach_returns(ops.domestic_orders(rows), ops.return_summary(typed_lines(spark, input_dir)))


def status_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    return ops.with_status_flags(_final_orders(spark, input_dir)).select(
        KEY, "status_norm", "is_delivered", "is_cancelled", "is_returned", "has_return_request",
        "is_invoiced", "is_gift_voucher", "is_offer", "amount_missing", "realized_sales_amount",
        "cancelled_order_amount", "returned_order_amount")


def privacy_projection(spark: SparkSession, input_dir: str) -> DataFrame:
    rows = checked_export_rows(spark, input_dir)
    return ops.drop_private(ops.domestic_orders(rows)).select(
        KEY, "source_dataset", "tarih", "fatura_tarihi", "siparis_sureci", "doviz_cinsi", "tutar", "kdv",
        "gecen_sure_dk", "hediye_ceki", "kampanya", "kargo_toplami", "hizmet_bedeli", "il_teslimat",
        "odeme_tipi", "banka", "platform")


def calendar_features(spark: SparkSession, input_dir: str) -> DataFrame:
    df = ops.with_calendar_features(_final_orders(spark, input_dir))
    parts = ["year", "month", "day", "day_of_week", "week_of_year", "quarter", "is_weekend"]
    cols = [f"{p}_{x}" for p in ("order", "invoice", "return_request") for x in parts]
    return df.select(KEY, "order_date", "invoice_date", "order_hour", "order_minute", *cols)


def cyclic_features(spark: SparkSession, input_dir: str) -> DataFrame:
    rows = checked_export_rows(spark, input_dir)
    return ops.with_cyclic_features(ops.domestic_orders(rows)).select(
        KEY, "order_month_sin", "order_month_cos", "order_day_of_week_sin", "order_day_of_week_cos",
        "order_hour_sin", "order_hour_cos")


def date_lags(spark: SparkSession, input_dir: str) -> DataFrame:
    return ops.with_date_lags(_final_orders(spark, input_dir)).select(KEY, "invoice_lag_days", "return_lag_days")


def kpi_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return ops.kpi_summary(checked_export_rows(spark, input_dir))


def coverage_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return ops.coverage_summary(checked_export_rows(spark, input_dir), typed_lines(spark, input_dir))


# ---------------------------------------------------------------- statistics

def top_cities(spark: SparkSession, input_dir: str) -> DataFrame:
    return st.top_cities(ops.domestic_orders(export_rows(spark, input_dir)))


def order_dimension_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    orders = ops.domestic_orders(export_rows(spark, input_dir))
    return st.dimension_groups(orders, keep=(KEY,))


def _stats_orders(spark: SparkSession, input_dir: str, check_keys: bool = False) -> DataFrame:
    return analysis_orders(spark, input_dir, check_keys=check_keys)


def group_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    return st.group_rates(_stats_orders(spark, input_dir))


def approx_group_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    return st.group_rates(_stats_orders(spark, input_dir), approximate_median=True).select(
        "dimension", "group_value", "order_count", "cancelled_rate", "returned_rate", "median_order_amount")


def top_rate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    return st.top_rate_groups(st.group_rates(_stats_orders(spark, input_dir)))


def peak_rate_group(spark: SparkSession, input_dir: str) -> DataFrame:
    return st.peak_rate_group(st.group_rates(_stats_orders(spark, input_dir)))


def duration_bands(spark: SparkSession, input_dir: str) -> DataFrame:
    return st.duration_bands(_stats_orders(spark, input_dir, check_keys=True))


def contingency_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return st.contingency_counts(_stats_orders(spark, input_dir))


def chi_square_tests(spark: SparkSession, input_dir: str) -> DataFrame:
    return st.chi_square_tests(st.contingency_counts(_stats_orders(spark, input_dir)))


def welch_t_tests(spark: SparkSession, input_dir: str) -> DataFrame:
    return st.welch_t_tests(_stats_orders(spark, input_dir))


def significant_relations(spark: SparkSession, input_dir: str) -> DataFrame:
    orders = _stats_orders(spark, input_dir)
    return st.significant_relations(st.chi_square_tests(st.contingency_counts(orders)),
                                    st.welch_t_tests(orders))


def report_metadata(spark: SparkSession, input_dir: str) -> DataFrame:
    return st.report_metadata(ops.domestic_orders(export_rows(spark, input_dir)))


# ---------------------------------------------------------------- return reasons

def scrubbed_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    lines = tb.read_return_lines(spark, input_dir, with_position=False)
    return lines.select("iade_nedeni", fold_text(F.col("iade_nedeni")).alias("normalized_reason"))


def reason_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    category_rules, _ = rules(spark, input_dir)
    lines = tb.read_return_lines(spark, input_dir, with_position=False)
    return rt.classify_reasons(lines, category_rules).select(
        "iade_nedeni", "normalized_reason", "primary_category", "detected_categories", "nlp_confidence")


def product_types(spark: SparkSession, input_dir: str) -> DataFrame:
    _, product_rules = rules(spark, input_dir)
    lines = tb.read_return_lines(spark, input_dir, with_position=False)
    return rt.classify_products(lines, product_rules).select("urun_adi", "product_type")


def monthly_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    return rt.monthly_reasons(classified_lines(spark, input_dir))


def product_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return rt.share_summary(classified_lines(spark, input_dir), "product_type")


def product_reason_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return rt.product_reason_counts(classified_lines(spark, input_dir))


def product_reason_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    category_rules, _ = rules(spark, input_dir)
    return rt.product_reason_matrix(rt.product_reason_counts(classified_lines(spark, input_dir)), category_rules)


def canonical_reason_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return learn.canonical_reason_labels(tb.read_review_queue(spark, input_dir)).select(
        "review_id", "normalized_reason", "label")


def canonical_tone_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return learn.canonical_tone_labels(tb.read_review_queue(spark, input_dir)).select(
        "review_id", "normalized_reason", "sentiment", "is_training")


def class_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    return learn.class_balance(learn.reason_training_rows(tb.read_review_queue(spark, input_dir)))


def stratified_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    rows = learn.reason_training_rows(tb.read_review_queue(spark, input_dir))
    k = learn.fold_count(learn.class_balance(rows).collect())
    return learn.stratified_folds(rows, k).select("review_id", "label", "fold")


def word_tfidf(spark: SparkSession, input_dir: str) -> DataFrame:
    return learn.word_tfidf(tb.read_review_queue(spark, input_dir))


def char_tfidf(spark: SparkSession, input_dir: str) -> DataFrame:
    return learn.char_tfidf(tb.read_review_queue(spark, input_dir))


def rule_baseline_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    rows = learn.reason_training_rows(tb.read_review_queue(spark, input_dir))
    return learn.classification_metrics(rows.withColumnRenamed("primary_category", "predicted"),
                                        classes_from_predictions=False).select(
        "row_count", "accuracy", "macro_f1", "weighted_f1")
