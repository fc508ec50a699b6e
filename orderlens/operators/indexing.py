"""Distributed dense row numbering (1..N) without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead each row
gets ``monotonically_increasing_id`` (partition id in the upper bits, position in the lower 33
bits), the tagged rows are checkpointed so that the ids are stable, per-partition row counts
(one row per partition) give running offsets, and the offsets are broadcast back. The broadcast
side has exactly one row per partition, so its size is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import ensure_checkpoint_dir

_LOW_BITS = 33


def with_dense_index(df: DataFrame, name: str, order_by: list[Column] | None = None,
                     start: int = 1) -> DataFrame:
    """Add ``name`` = distinct consecutive integers start..start+N-1.

    With ``order_by`` the numbering follows that global order (range-partitioned sort, so hot
    values are split across tasks); without it, it follows the partition order of ``df``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    base = df.orderBy(*order_by) if order_by else df
    tagged = base.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: the running sum over it is small by construction.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    within = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    return (
        tagged.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, (F.col("_off") + within + F.lit(start)).cast("bigint"))
        .drop("_mid", "_part", "_off")
    )
