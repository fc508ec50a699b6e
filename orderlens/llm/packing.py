"""Packing of texts into training batches with little padding.

All rows of a batch are padded to the length of their bucket. From the histogram of all lengths,
dynamic programming finds the bucket boundaries with the least padding in total. Batches are then
filled inside each bucket up to a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.llm.wordarrays import without

PACKED = ["segment", "segment_start", "segment_tokens", "bucket_length", "batch_id", "batch_row"]
# Rows that are numbered together; each such group may end with one batch that isn't full.
ROWS_TOGETHER = 50_000


def bucket_lengths(counts: np.ndarray, buckets: int) -> list[int]:
    """The at most ``buckets`` lengths to pad to that waste the fewest tokens.

    ``counts[n]`` is the number of rows of n tokens. Each row is padded to the next chosen length.
    """
    lengths = np.flatnonzero(counts)
    lengths = lengths[lengths > 0]
    if not len(lengths):
        return []
    rows = np.append(0, np.cumsum(counts[lengths]))
    # Padded size of rows i..j-1 is lengths[j-1] * (rows[j] - rows[i]); real tokens are the same for any choice.
    best = np.append(0.0, np.full(len(lengths), np.inf))
    chosen = []
    for _ in range(min(buckets, len(lengths))):
        now, begin = best.copy(), np.full(len(lengths) + 1, -1)
        for j in range(1, len(lengths) + 1):
            cost = best[:j] + lengths[j - 1] * (rows[j] - rows[:j]).astype(float)
            i = int(np.argmin(cost))
            if cost[i] < now[j]:
                now[j], begin[j] = cost[i], i
        chosen.append(begin)
        best = now
    found, j = [], len(lengths)
    for begin in reversed(chosen):
        if j > 0 and begin[j] >= 0:
            found.append(int(lengths[j - 1]))
            j = begin[j]
    return found[::-1]


def pack(df: DataFrame, key: str, tokens: str, context: int = 2048, buckets: int = 16,
         budget: int = 65_536, seed: int = 1) -> DataFrame:
    """One row for each segment of each text, with its bucket and its place in a batch.

    ``tokens`` is the token count of a text. Longer texts than ``context`` are cut into segments that
    begin at ``segment_start``, so no token is lost; texts with null or 0 tokens have no segment. A
    batch holds at most ``budget`` tokens, padding included (one row if a row alone has more).
    Repeated and null keys are packed row by row. Other columns are kept; those named as in PACKED
    are replaced. ``df`` is read twice.
    """
    df = without(df, PACKED)
    count = F.col(tokens).cast("long")
    segments = df.where(count > 0).withColumn("segment", F.explode(F.sequence(F.lit(0), ((count - 1) / context).cast("int")))).withColumn(
        "segment_start", F.col("segment") * F.lit(context).cast("long")).withColumn(
        "segment_tokens", F.least(count - F.col("segment_start"), F.lit(context)).cast("int"))

    histogram = df.where(count > 0).select(
        F.explode(F.expr(f"""array(
            struct(int(pmod({tokens} - 1, {context}) + 1) as length, 1L as n),
            struct({context} as length, bigint(({tokens} - 1) div {context}) as n))""")).alias("part")).groupBy(
        "part.length").agg(F.sum("part.n").alias("n")).collect()
    counts = np.zeros(context + 1, np.int64)
    for length, n in histogram:
        counts[length] = n
    lengths = bucket_lengths(counts, buckets)
    if not lengths:
        return segments.select("*", *(F.lit(0).cast(t).alias(c) for c, t in zip(PACKED[3:], ("int", "string", "int")))).limit(0)

    # Large buckets are numbered in several groups, so that no task orders a whole bucket.
    filled = np.append(0, np.cumsum(counts))[np.array([0, *lengths]) + 1]
    groups = F.array(*(F.lit(int(n // ROWS_TOGETHER + 1)) for n in np.diff(filled)))
    bucket = sum((F.col("segment_tokens") > n).cast("int") for n in lengths[:-1]) if len(lengths) > 1 else F.lit(0)
    noise = F.xxhash64(F.col(key), F.col("segment"), F.lit(seed))
    placed = segments.withColumn("_bucket", bucket if len(lengths) > 1 else F.lit(0)).withColumn(
        "bucket_length", F.element_at(F.array(*map(F.lit, lengths)), F.col("_bucket") + 1)).withColumn(
        "_noise", noise).withColumn("_group", F.pmod("_noise", F.element_at(groups, F.col("_bucket") + 1)))
    row = F.row_number().over(Window.partitionBy("bucket_length", "_group").orderBy("_noise", key, "segment")) - 1
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("bucket_length")))
    return placed.withColumn("_row", row).withColumn(
        "batch_id", F.concat_ws("-", "bucket_length", "_group", F.floor(F.col("_row") / per_batch))).withColumn(
        "batch_row", (F.col("_row") % per_batch).cast("int")).drop("_bucket", "_noise", "_group", "_row")
