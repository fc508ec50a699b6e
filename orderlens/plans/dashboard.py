"""Every table that the shop's dashboard shows, refreshed in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import orders as ops
from orderlens.operators import stats as st
from orderlens.plans import returns_run, statistics_run, training
from orderlens.plans.inputs import checked_export_rows, default_output_root, typed_lines
from orderlens.session import new_run_id
from orderlens.sources import sinks

RANKED_GROUPS = "ranked_groups"
OUTCOMES = ("cancelled", "returned")


def ranked_groups(rates: DataFrame, most: int = 15) -> DataFrame:
    """The groups of each dimension with the highest rate of each outcome, with numerator and interval."""
    parts = []
    for outcome in OUTCOMES:
        top = st.top_rate_groups(rates, most, outcome).select("dimension", "group_value", "rank")
        parts.append(top.join(rates, ["dimension", "group_value"]).select(
            "dimension", F.lit(outcome).alias("outcome"), "rank", "group_value", F.col(f"{outcome}_count").alias("event_count"), "order_count",
            F.col(f"{outcome}_rate").alias("rate"), F.col(f"{outcome}_ci_low").alias("ci_low"), F.col(f"{outcome}_ci_high").alias("ci_high")))
    return reduce(DataFrame.unionByName, parts)


def dashboard_refresh(spark: SparkSession, input_dir: str, output_root: str | None = None) -> DataFrame:
    """Write all tables of the dashboard; returns the groups with the highest cancellation and return rates.

    Published below the output root: headline figures, data coverage, the tables of the statistics run, the
    summaries of the return-reason run (largest first, with saved models where there are any), the method that
    scored the lines with the size of the review queue, and the ranked groups. Fails before writing anything if
    an order key repeats.
    """
    root, run_id = output_root or default_output_root(spark, input_dir), new_run_id()
    rows, lines = checked_export_rows(spark, input_dir), typed_lines(spark, input_dir)
    returns_run.return_text_run(spark, input_dir, root, training.load_model(spark, root, training.REASON_MODEL),
                                training.load_model(spark, root, training.TONE_MODEL))
    statistics_run.statistical_report(spark, input_dir, root, check_keys=False)
    rates = sinks.read_latest(spark, root, "group_rates")
    tables = {"kpi_summary": ops.kpi_summary(rows), "coverage_summary": ops.coverage_summary(rows, lines), RANKED_GROUPS: ranked_groups(rates)}
    for name, df in tables.items():
        sinks.write_run_table(df, root, name, run_id)
    sinks.publish_run(spark, root, run_id, list(tables))
    return spark.read.parquet(sinks.run_path(root, RANKED_GROUPS, run_id))
