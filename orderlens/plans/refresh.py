"""Full refresh: order preparation, the return-reason run and the statistics run, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import prepare, returns_run, statistics_run, training
from orderlens.plans.inputs import default_output_root
from orderlens.sources import sinks


def full_refresh(spark: SparkSession, input_dir: str, output_root: str | None = None,
                 use_models: bool = True) -> DataFrame:
    """Rebuild every output from fresh inputs; each stage publishes a new version of its tables.

    The statistics run reads the orders table the preparation just published. Saved models
    (if any) are used for the model columns of the return-reason run. Returns one row per
    published table with its run id and row count.
    """
    root = output_root or default_output_root(spark, input_dir)
    prep_run = prepare.prepare_orders_run(spark, input_dir, root)
    reason_model = training.load_model(spark, root, training.REASON_MODEL) if use_models else None
    tone_model = training.load_model(spark, root, training.TONE_MODEL) if use_models else None
    text_run = returns_run.return_text_run(spark, input_dir, root, reason_model, tone_model)
    orders = spark.read.parquet(sinks.run_path(root, prepare.ORDERS_TABLE, prep_run))
    stats_run = statistics_run.statistical_run(spark, orders, root)

    parts = []
    for run_id in (prep_run, text_run, stats_run):
        for table in sinks.run_tables(spark, root, run_id):
            df = spark.read.parquet(sinks.run_path(root, table, run_id))
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table"), F.lit(run_id).alias("run_id"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
