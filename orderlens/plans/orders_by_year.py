"""Stored orders by order year, so that a corrected export of one year replaces that year alone.

Every year is published by itself: a correction writes a new folder with its own rows, and the files of
other years stay as they are. Readers take the newest publication of each year.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import new_run_id
from orderlens.sources import sinks

TABLE = "orders_by_year"
YEAR = "order_year"
# Name of the folder that Spark writes for rows without a year.
NO_YEAR = "__HIVE_DEFAULT_PARTITION__"


def _write(spark: SparkSession, root: str, orders: DataFrame, replaced: list[str]) -> str:
    """Write the orders and publish their years; ``replaced`` years without orders become empty."""
    run_id = new_run_id()
    path = sinks.write_run_table(orders, root, TABLE, run_id, partition_by=[YEAR])
    # One value for each folder just written.
    years = [NO_YEAR if r[0] is None else str(r[0]) for r in spark.read.schema(orders.schema).parquet(path).select(YEAR).distinct().collect()]
    sinks.publish_run(spark, root, run_id, [f"{TABLE}/{y}" for y in years], empty=[f"{TABLE}/{y}" for y in replaced if y not in years])
    return run_id


def store_orders(spark: SparkSession, root: str, orders: DataFrame) -> str:
    """Store orders (with an ``order_year``, null for orders without a date); returns the run id.

    Years that the orders hold replace the stored ones.
    """
    return _write(spark, root, orders, [])


def restate_year(spark: SparkSession, root: str, year: int, correction: DataFrame) -> str:
    """Replace all stored orders of a year by its corrected export, which may be empty.

    Fails with ValueError, and replaces nothing, if the correction holds an order of another year or without one.
    """
    other = correction.where(~F.col(YEAR).eqNullSafe(F.lit(year))).select(YEAR).limit(1).collect()
    if other:
        raise ValueError(f"the correction of {year} holds an order of {other[0][0]}")
    return _write(spark, root, correction, [str(year)])


def stored_orders(spark: SparkSession, root: str) -> DataFrame | None:
    """The current orders of all years; None if nothing is stored. Filters on order_year skip whole folders."""
    runs = sinks.published_runs(spark, root).where(F.col("table").startswith(f"{TABLE}/"))
    newest = runs.groupBy("table").agg(F.max_by(F.when(F.col("has_rows"), F.col("run_id")), "run_id").alias("run_id")).collect()
    folders: dict[str, list[str]] = {}
    for table, run_id in newest:
        if run_id:
            folders.setdefault(run_id, []).append(f"{YEAR}={table.split('/')[1]}")
    parts = []
    for run_id, years in folders.items():
        base = sinks.run_path(root, TABLE, run_id)
        parts.append(spark.read.option("basePath", base).parquet(*(f"{base}/{y}" for y in years)).withColumn(YEAR, F.col(YEAR).cast("int")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else None
