"""Totals over a whole table (fixed-width counters of texts, exact ranks) and bounded example sets."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.wordarrays import TextBlock, blocks

COLLECTED_VALUES = 10_000


def summed_counters(df: DataFrame, text: str, size: int, add: Callable[[np.ndarray, pa.RecordBatch, TextBlock], None]) -> np.ndarray:
    """``size`` 64-bit counters that ``add`` raises for every block of texts, summed over all tasks.

    Executors sum them pairwise in a tree, so the driver receives a few arrays of this fixed size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.int64)
        for batch in batches:
            for part, block in blocks(batch, text):
                add(counters, part, block)
        yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(counters.tobytes(), 1)], pa.binary())], names=["counters"])

    def read(packed: bytes) -> np.ndarray:
        return np.frombuffer(zlib.decompress(packed), np.int64)

    parts = df.mapInArrow(run, "counters binary").rdd.map(lambda row: bytes(row[0]))
    if not parts.getNumPartitions():
        return np.zeros(size, np.int64)
    return read(parts.treeReduce(lambda a, b: zlib.compress((read(a) + read(b)).tobytes(), 1)))


def kth_largest(df: DataFrame, column: str, k: int) -> float | None:
    """The exact k-th largest value of a double column (None if it has fewer than k values).

    Each pass counts the values in 4096 equal steps of the range that must hold the answer, until
    few enough are left to look at. Nulls don't count. ``df`` is read once a pass: store it first.
    """
    value = F.col(column)
    low, high, n = df.where(value.isNotNull()).agg(F.min(value), F.max(value), F.count(value)).first()
    if k < 1 or n < k:
        return None
    while n > COLLECTED_VALUES and low < high:
        width = (high - low) / 4096
        if low + width == low:
            break
        steps = df.where(value.between(low, high)).groupBy(F.floor((value - low) / width).alias("step")).agg(
            F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for _, n, low, high in sorted(steps.collect(), reverse=True):
            if k <= n:
                break
            k -= n
    if low == high:
        return low
    rest = df.where(value.between(low, high)).groupBy(value.alias("value")).count().orderBy(F.desc("value"))
    for found, n in rest.toLocalIterator():
        if k <= n:
            return found
        k -= n
    return None


def mark_all(df: DataFrame, key: str, examples: DataFrame, flag: str, broadcast_keys: int = 2_000_000) -> DataFrame:
    """df with a boolean ``flag``: whether its key is among those of ``examples``, however many they are.

    Up to ``broadcast_keys`` keys are sent to every task; more are joined by a shuffle.
    """
    ids = examples.select(F.col(key).alias("_example")).where("_example is not null").distinct().checkpoint()
    if ids.count() <= broadcast_keys:
        ids = F.broadcast(ids)
    return df.join(ids, F.col(key) == F.col("_example"), "left").withColumn(flag, F.col("_example").isNotNull()).drop("_example")


def mark_examples(df: DataFrame, key: str, examples: DataFrame, most: int, flag: str = "_is_example") -> DataFrame:
    """df with a boolean ``flag``: whether its key is among at most ``most`` keys of ``examples``.

    The keys are chosen by hash, so that the choice is even and repeatable, and their bound makes it
    safe to send them to every task.
    """
    ids = examples.select(F.col(key).alias("_example")).where("_example is not null").distinct()
    ids = ids.orderBy(F.xxhash64("_example"), "_example").limit(most)
    return df.join(F.broadcast(ids), F.col(key) == F.col("_example"), "left").withColumn(
        flag, F.col("_example").isNotNull()).drop("_example")
