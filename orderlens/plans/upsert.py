"""Keeping a current orders table: merge later export batches into it by order key.

A merge appends the batch to the table's folder, marked with the time of the merge; older rows stay as they
are. The current table has, for each key, the row of its latest batch. A merge therefore costs as much as
its batch, however large the table is, and a repeated merge changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import orders as ops
from orderlens.session import new_run_id
from orderlens.sources import sinks

MERGED = "merged_at"


def batch_orders(export_rows: DataFrame) -> DataFrame:
    """A batch reduced to domestic orders with a key, status_norm added, personal data dropped."""
    domestic = ops.domestic_orders(export_rows.where(F.col(ops.KEY).isNotNull()))
    return ops.drop_private(domestic.withColumn("status_norm", ops.status_norm(F.col("siparis_sureci"))))


def merge_batch(table: str, batch: DataFrame) -> None:
    """Create the table at the path ``table`` from ``batch``, or upsert ``batch`` into it.

    Fails when the batch holds one key twice. A key already present takes the batch row, new
    keys are inserted, none is deleted.
    """
    ops.assert_batch_unique(batch)
    batch.withColumn(MERGED, F.lit(new_run_id())).write.mode("append").parquet(table)


def current_orders(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest row of each key; None before the first merge."""
    rows = sinks.read_if_present(spark, table)
    return None if rows is None else ops.latest_rows(rows, [ops.KEY], MERGED)


def compact(spark: SparkSession, table: str, target: str) -> None:
    """Write the newest rows alone to a new folder, which can take the table's place."""
    rows = spark.read.parquet(table)
    ops.latest_rows(rows, [ops.KEY], MERGED, keep_version=True).write.mode("errorifexists").parquet(target)
