"""Counts of what a table's columns hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.text import clean_cell

LONGEST_PLAIN = 63
# Values of these types are compared as they are, which is faster than as text.
PLAIN_TYPES = (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.TimestampType, T.TimestampNTZType, T.DateType)


def cell_value(field: T.StructField) -> Column:
    """The cell as a value that is equal for equal cells; null for null, NaN and blank cells.

    Numbers and times stay as they are, everything else is text. Text is cleaned first.
    """
    cell = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return clean_cell(cell)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(cell), cell)  # grouping takes -0.0 for 0.0
    return cell if isinstance(field.dataType, PLAIN_TYPES) else cell.cast("string")


def short_text(text: Column) -> Column:
    """Long text is replaced by its SHA-256, which no shorter text can equal."""
    return F.when(F.length(text) > LONGEST_PLAIN, F.sha2(text, 256)).otherwise(text)


def profile_columns(df: DataFrame) -> DataFrame:
    """column_name, row_count, filled_count and distinct_count of every column; each column is read once.

    Each row turns into one row per column: its place, and its value in the column of its type. These are counted
    within each task before the shuffle, and a frequent value is one row behind it, so no column gathers in one task.
    Text is counted apart from numbers and times, so that a task holds only one of both.
    """
    types = [f.dataType.simpleString() if isinstance(f.dataType, PLAIN_TYPES) else "string" for f in df.schema.fields]
    text = [i for i, kind in enumerate(types) if kind == "string"]
    plain = [i for i, kind in enumerate(types) if kind != "string"]
    columns = df.sparkSession.createDataFrame([*enumerate(df.columns)], "place int, column_name string")
    counts = reduce(DataFrame.unionByName, (_value_counts(df, places, types) for places in (text, plain) if places))
    return columns.join(counts, "place", "left").drop("place").fillna(0)


def _value_counts(df: DataFrame, places: list[int], types: list[str]) -> DataFrame:
    """place, row_count, filled_count and distinct_count of the columns at ``places``, in one pass."""
    kinds = sorted({types[i] for i in places})
    # Values get columns of their own before they are stacked, so that each cell is cleaned once.
    values = df.select(*(cell_value(df.schema.fields[i]).alias(f"_{i}") for i in places))
    stacked = [x for i in places for x in (F.lit(i), *(F.col(f"_{i}") if kind == types[i] else F.lit(None).cast(kind) for kind in kinds))]
    cells = values.select(F.stack(F.lit(len(places)), *stacked).alias("place", *kinds))
    if kinds == ["string"]:
        cells = cells.withColumn("string", short_text(F.col("string")))
    filled = F.coalesce(*(F.when(F.col(kind).isNotNull(), True) for kind in kinds))
    return cells.groupBy("place", *kinds).agg(F.count("*").alias("n")).groupBy("place").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(filled, F.col("n"))).alias("filled_count"), F.count(filled).alias("distinct_count"))
