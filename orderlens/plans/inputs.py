"""Shared input assembly for the jobs: each function reads the raw tables below ``input_dir``."""

from __future__ import annotations

import hashlib

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import orders as ops
from orderlens.operators import returns as rt
from orderlens.session import checkpoint_root
from orderlens.sources import tables as tb


def default_output_root(spark: SparkSession, input_dir: str) -> str:
    """Stable output folder for an input folder, below the shared checkpoint root.

    Jobs write versioned runs there (see :mod:`orderlens.sources.sinks`), so repeated calls
    publish new versions and later jobs (e.g. scoring) find the models earlier jobs saved.
    """
    digest = hashlib.sha1(input_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/orderlens/out/{digest}"


def export_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union of the three order exports, string cells cleaned, tagged by source."""
    return ops.union_exports(tb.read_order_exports(spark, input_dir))


def typed_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return-request lines, cleaned and leniently typed, with stored positions."""
    return ops.typed_return_lines(tb.read_return_lines(spark, input_dir))


def checked_export_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export rows after the order-key uniqueness check (raises on a repeated key)."""
    rows = export_rows(spark, input_dir)
    ops.assert_unique_keys(rows)
    return rows


def analysis_orders(spark: SparkSession, input_dir: str, check_keys: bool = True) -> DataFrame:
    """Domestic orders with status flags and has_return_request, for the statistics."""
    rows = checked_export_rows(spark, input_dir) if check_keys else export_rows(spark, input_dir)
    summary = ops.return_summary(typed_lines(spark, input_dir))
    return ops.with_status_flags(ops.attach_returns(ops.domestic_orders(rows), summary))


def rules(spark: SparkSession, input_dir: str) -> tuple[list[rt.Rule], list[rt.Rule]]:
    """(category rules, product rules) in priority order."""
    return (rt.load_rules(tb.read_category_rules(spark, input_dir), "category"),
            rt.load_rules(tb.read_product_rules(spark, input_dir), "product_type"))


def classified_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every return line with folded reason, rule categories and product type."""
    category_rules, product_rules = rules(spark, input_dir)
    return rt.classify_lines(tb.read_return_lines(spark, input_dir), category_rules, product_rules)


def previous_queue(spark: SparkSession, input_dir: str) -> DataFrame | None:
    """The previous labelled review queue, or None when it is missing or unreadable.

    The queue is read once in full here, so that damage inside its files shows before it is used.
    """
    try:
        queue = tb.read_review_queue(spark, input_dir)
        queue.write.format("noop").mode("overwrite").save()
        return queue
    except (PySparkException, Py4JJavaError, ValueError):
        return None
