"""Intake of CSV exports: load them into typed tables, prepare the orders, report what arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.orders import KEY
from orderlens.operators.profile import profile_columns
from orderlens.plans.prepare import prepare_orders_run
from orderlens.session import new_run_id
from orderlens.sources import tables as tb
from orderlens.sources.csv_files import read_csv

CSV_TABLES = {**dict.fromkeys(tb.EXPORT_TAGS, tb.ORDER_EXPORT_SCHEMA), "return_requests": tb.RETURN_LINE_SCHEMA}


def load_csv_exports(spark: SparkSession, csv_dir: str, target_dir: str) -> None:
    """Write ``<csv_dir>/<table>.csv`` of all four exports as typed tables, which every job can take as its input.

    All headers are checked before anything is written.
    """
    loaded = {name: read_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", schema, required=(KEY,)) for name, schema in CSV_TABLES.items()}
    for name, rows in loaded.items():
        rows.write.mode("errorifexists").parquet(tb.table_path(target_dir, name))


def csv_intake(spark: SparkSession, csv_dir: str, output_root: str) -> DataFrame:
    """Load the CSV exports, prepare the orders from them, and return what arrived in each column.

    Typed tables are kept below ``<output_root>/intake``, one folder for each call. The orders, unmatched lines and
    quality report are published as by the preparation job, which fails if an order key repeats.
    Returns source_table, column_name, row_count, filled_count and distinct_count.
    """
    tables = f"{output_root.rstrip('/')}/intake/{new_run_id()}"
    load_csv_exports(spark, csv_dir, tables)
    prepare_orders_run(spark, tables, output_root)
    parts = [profile_columns(spark.read.parquet(tb.table_path(tables, name))).select(F.lit(name).alias("source_table"), "*") for name in CSV_TABLES]
    return reduce(DataFrame.unionByName, parts)
