"""Statistics job over prepared orders: group rates, bands, chi-square and Welch tests, metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import stats as st
from orderlens.plans.inputs import analysis_orders, default_output_root
from orderlens.session import new_run_id
from orderlens.sources import sinks

STATS_COLUMNS = ("tarih", "il_teslimat", "odeme_tipi", "platform", "banka", "kampanya", "tutar",
                 "gecen_sure_dk", "kargo_toplami", "hizmet_bedeli", "is_cancelled", "is_returned",
                 "has_return_request")


def statistical_run(spark: SparkSession, orders: DataFrame, output_root: str,
                    min_size: int = st.MIN_GROUP_SIZE, chi_min_size: int = st.CHI_SQUARE_MIN_GROUP_SIZE,
                    run_id: str | None = None) -> str:
    """Compute and publish the report tables for ``orders`` (domestic orders with flags)."""
    run_id = run_id or new_run_id()
    orders = orders.select(*STATS_COLUMNS)
    rates = st.group_rates(orders, min_size)
    cells = st.contingency_counts(orders, chi_min_size)
    chi = st.chi_square_tests(cells)
    welch = st.welch_t_tests(orders, min_size)
    tables = {
        "group_rates": rates,
        "duration_bands": st.duration_bands(orders),
        "contingency_counts": cells,
        "chi_square_tests": chi,
        "welch_t_tests": welch,
        "report_metadata": st.report_metadata(orders, min_size, chi_min_size),
    }
    for name, df in tables.items():
        sinks.write_run_table(df, output_root, name, run_id)
    stored_chi = spark.read.parquet(sinks.run_path(output_root, "chi_square_tests", run_id))
    stored_welch = spark.read.parquet(sinks.run_path(output_root, "welch_t_tests", run_id))
    sinks.write_run_table(st.significant_relations(stored_chi, stored_welch), output_root,
                          "significant_relations", run_id)
    sinks.publish_run(spark, output_root, run_id, [*tables, "significant_relations"])
    return run_id


def statistical_report(spark: SparkSession, input_dir: str, output_root: str | None = None, check_keys: bool = True) -> DataFrame:
    """Whole statistics run from the raw inputs; returns the published significant findings.

    Fails if an order key repeats. Callers that have checked the keys already turn ``check_keys`` off.
    """
    root = output_root or default_output_root(spark, input_dir)
    run_id = new_run_id()
    # The orders feed seven result tables: write their narrow analysis columns once and read
    # them back, so the export union and return-line join run a single time.
    sinks.write_run_table(analysis_orders(spark, input_dir, check_keys).select(*STATS_COLUMNS), root,
                          "analysis_orders", run_id)
    orders = spark.read.parquet(sinks.run_path(root, "analysis_orders", run_id))
    statistical_run(spark, orders, root, run_id=run_id)
    return spark.read.parquet(sinks.run_path(root, "significant_relations", run_id))
