"""CSV files as people export them from spreadsheets: with a header, quoted text and line breaks in cells.

A cell may hold line breaks, so Spark cannot split a file: each file is one task. Large exports should
come as a folder of several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.functions.text import clean_headers
from orderlens.sources.tables import conform

FORMAT = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class MissingColumnError(ValueError):
    """Raised when a file lacks a column that its table cannot do without."""


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as a folder of CSV files, every cell in quotes."""
    df.write.options(**FORMAT, quoteAll="true").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, required: tuple[str, ...] = ()) -> DataFrame:
    """Read one file or a folder of files by column name, with the types of ``schema``.

    Headers are cleaned first. Columns that the files lack are left out, and so are undeclared ones. Cells
    that don't fit their type become null. Fails with :class:`MissingColumnError` where a ``required`` column
    is missing; a file whose header differs from the others' fails when it is read.
    """
    names = spark.read.options(**FORMAT).csv(path).columns
    found = clean_headers(names)
    missing = [c for c in required if c not in found]
    if missing:
        raise MissingColumnError(f"{path} lacks the columns {missing}; it has {found}")
    text = T.StructType([T.StructField(n, T.StringType()) for n in names])
    rows = spark.read.options(**FORMAT, enforceSchema="false").schema(text).csv(path)
    return conform(rows, T.StructType([f for f in schema.fields if f.name in found]))
