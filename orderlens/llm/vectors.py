"""Vectors of an array column: choice of the usable rows, and their numbers as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, key: str, vector: str, **extra: Column) -> DataFrame:
    """(id, vector, and ``extra`` columns) of the rows with a key and a whole vector of finite numbers.

    Vectors of another length than the most frequent one are left out, and so are empty ones.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                     *(column.alias(name) for name, column in extra.items()))
    size = df.where(F.size(vector) > 0).agg(F.mode(F.size(vector), deterministic=True)).first()[0] or 1
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & (F.size("vector") == size) & finite)


def matrix(column: pa.Array) -> np.ndarray:
    """The lists of an Arrow column, all of one length, as rows of a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def stacked(column: pa.Array, dtype: type) -> np.ndarray:
    """Binary cells of one size as rows of a matrix."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)
