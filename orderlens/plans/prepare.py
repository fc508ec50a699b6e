"""Order preparation job: exports + return lines -> orders table, unmatched lines, quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import orders as ops
from orderlens.plans.inputs import default_output_root, export_rows, typed_lines
from orderlens.session import new_run_id
from orderlens.sources import sinks
from orderlens.sources.tables import POS

ORDERS_TABLE = "orders"
UNMATCHED_TABLE = "unmatched_return_lines"
QUALITY_TABLE = "quality_report"

# Return lines keep their place in the raw table, which orders the reasons of a return summary.
UNMATCHED_COLUMNS = (POS, "siparis_no", "talep_tarihi", "urun_adi", "alt_urun_adi", "iade_nedeni",
                     "siparis_edilen_miktar", "iade_edilecek_miktar")


def prepare_orders_run(spark: SparkSession, input_dir: str, output_root: str,
                       run_id: str | None = None) -> str:
    """Run the preparation and publish its tables; returns the run id.

    Fails with :class:`DuplicateOrderKeyError` before writing anything when an order key
    repeats. The orders table is partitioned by order year so that later reads of a period
    prune files.
    """
    run_id = run_id or new_run_id()
    rows = export_rows(spark, input_dir)
    ops.assert_unique_keys(rows)
    lines = typed_lines(spark, input_dir)
    summary = ops.return_summary(lines)

    orders = ops.build_orders_table(rows, summary)
    sinks.write_run_table(orders, output_root, ORDERS_TABLE, run_id, partition_by=["order_year"])
    written = [ORDERS_TABLE]

    # Lines and orders are matched once. The report counts the stored result.
    unmatched = ops.unmatched_lines(lines, rows)
    unmatched = unmatched.select(*[c for c in UNMATCHED_COLUMNS if c in unmatched.columns])
    unmatched = spark.read.schema(unmatched.schema).parquet(sinks.write_run_table(unmatched, output_root, UNMATCHED_TABLE, run_id))
    if not unmatched.isEmpty():
        written.append(UNMATCHED_TABLE)

    report = ops.quality_report(rows, lines, unmatched).coalesce(1)
    sinks.write_run_table(report, output_root, QUALITY_TABLE, run_id)
    written.append(QUALITY_TABLE)
    sinks.publish_run(spark, output_root, run_id, written, empty=[t for t in [UNMATCHED_TABLE] if t not in written])
    return run_id


def prepare_orders(spark: SparkSession, input_dir: str, output_root: str | None = None) -> DataFrame:
    """Whole order preparation; returns the published data-quality report (metric, value)."""
    root = output_root or default_output_root(spark, input_dir)
    run_id = prepare_orders_run(spark, input_dir, root)
    return spark.read.parquet(sinks.run_path(root, QUALITY_TABLE, run_id)).select(
        "metric", F.col("value").cast("bigint"))


def orders_table(spark: SparkSession, input_dir: str, output_root: str | None = None) -> DataFrame:
    """The analysis-ready orders table as written by the preparation job."""
    root = output_root or default_output_root(spark, input_dir)
    run_id = prepare_orders_run(spark, input_dir, root)
    return spark.read.parquet(sinks.run_path(root, ORDERS_TABLE, run_id))
