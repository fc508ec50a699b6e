"""Return lines whose order arrives late: match the stored unmatched lines again with each later export.

Order preparation stores the return lines whose order is in no export. :func:`retry_unmatched` takes those out
whose order has come since, and adds the return summaries of these orders to the table of late summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import orders as ops
from orderlens.plans.prepare import UNMATCHED_TABLE
from orderlens.session import new_run_id
from orderlens.sources import sinks

SUMMARIES = "late_return_summaries"
RUN = "retried_at"


def retry_unmatched(spark: SparkSession, output_root: str, export_rows: DataFrame) -> int:
    """Match the stored unmatched lines with the orders of an export; returns how many lines it resolved.

    Orders count in every currency, and a key that several export rows share counts once. Lines without a key
    stay stored. The summaries are written before the resolved lines leave the stored table: a retry after a
    crash writes them again, and readers take the newest of each order. A repeated retry changes nothing.
    """
    stored = sinks.read_latest(spark, output_root, UNMATCHED_TABLE)
    if stored is None:
        return 0
    # The keys of the stored lines are few beside all orders; only orders with such a key are of interest.
    waiting = stored.select(ops.KEY).where(F.col(ops.KEY).isNotNull()).distinct()
    arrived = waiting.join(export_rows.select(ops.KEY), ops.KEY, "left_semi").checkpoint()
    resolved = stored.join(arrived, ops.KEY, "left_semi")
    found = resolved.count()
    if not found:
        return 0
    run_id = new_run_id()
    ops.return_summary(resolved).withColumn(RUN, F.lit(run_id)).write.mode("append").parquet(f"{output_root.rstrip('/')}/{SUMMARIES}")
    rest = stored.where(F.col(ops.KEY).isNull()).unionByName(stored.where(F.col(ops.KEY).isNotNull()).join(arrived, ops.KEY, "left_anti"))
    sinks.write_run_table(rest, output_root, UNMATCHED_TABLE, run_id)
    sinks.publish_run(spark, output_root, run_id, [UNMATCHED_TABLE])
    return found


def late_summaries(spark: SparkSession, output_root: str) -> DataFrame | None:
    """Return summary of each order that came late; None if there is none."""
    rows = sinks.read_if_present(spark, f"{output_root.rstrip('/')}/{SUMMARIES}")
    return None if rows is None else ops.latest_rows(rows, [ops.KEY], RUN)
