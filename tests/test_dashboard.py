"""The dashboard's tables in one run, and orders stored by year."""

from __future__ import annotations

import os

import pytest

from orderlens.operators import orders as ops
from orderlens.plans import dashboard, orders_by_year, reports, returns_run
from orderlens.sources import sinks


def test_dashboard_tables(spark, sf0001, out_dir):
    ranked = dashboard.dashboard_refresh(spark, sf0001, out_dir).collect()
    peaks = {tuple(r) for r in reports.peak_rate_group(spark, sf0001).select(
        "dimension", "outcome", "group_value", "event_count", "order_count", "rate").collect()}
    assert {(r.dimension, r.outcome, r.group_value, r.event_count, r.order_count, r.rate) for r in ranked if r.rank == 1} == peaks
    assert all(r.ci_low <= r.rate <= r.ci_high and r.rank <= 15 for r in ranked)
    cancelled = {(r.dimension, r.rank, r.group_value) for r in ranked if r.outcome == "cancelled"}
    assert cancelled == {tuple(r) for r in reports.top_rate_groups(spark, sf0001).select("dimension", "rank", "group_value").collect()}
    for table in ("kpi_summary", "coverage_summary", "group_rates", "duration_bands", "chi_square_tests", "welch_t_tests", "significant_relations",
                  "product_reason_matrix", returns_run.TONE_SUMMARY):
        assert sinks.read_latest(spark, out_dir, table) is not None
    for table in (returns_run.REASON_SUMMARY, returns_run.PRODUCT_SUMMARY):
        counts = [r.return_lines for r in sinks.read_latest(spark, out_dir, table).collect()]
        assert counts and counts == sorted(counts, reverse=True)
    queue = returns_run.published_queue(spark, out_dir)
    assert tuple(sinks.read_latest(spark, out_dir, returns_run.METHODS).first()) == ("rule_based", "not_trained", queue.count())


def test_dashboard_checks_order_keys_once(spark, sf0001, out_dir, monkeypatch):
    checked, check = [], ops.assert_unique_keys
    monkeypatch.setattr(ops, "assert_unique_keys", lambda rows: checked.append(1) or check(rows))
    dashboard.dashboard_refresh(spark, sf0001, out_dir)
    assert len(checked) == 1


def test_a_year_is_replaced_alone(spark, out_dir):
    def orders(*rows: tuple):
        return spark.createDataFrame(list(rows), "siparis_no string, tutar double, order_year int")

    def stored() -> list:
        return sorted(((r.siparis_no, r.tutar, r.order_year) for r in orders_by_year.stored_orders(spark, out_dir).collect()), key=str)

    assert orders_by_year.stored_orders(spark, out_dir) is None
    first = orders_by_year.store_orders(spark, out_dir, orders(("a", 1.0, 2023), ("b", 2.0, 2024), ("c", 3.0, 2024), ("d", 4.0, None)))
    files = {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(sinks.run_path(out_dir, orders_by_year.TABLE, first)) for f in names}
    correction = orders(("b", 9.0, 2024), ("e", 5.0, 2024))
    for _ in range(2):
        orders_by_year.restate_year(spark, out_dir, 2024, correction)
        assert stored() == [("a", 1.0, 2023), ("b", 9.0, 2024), ("d", 4.0, None), ("e", 5.0, 2024)]
    for year in (2023, None):
        with pytest.raises(ValueError):
            orders_by_year.restate_year(spark, out_dir, 2024, orders(("b", 1.0, 2024), ("x", 1.0, year)))
    orders_by_year.restate_year(spark, out_dir, 2024, correction.limit(0))
    assert stored() == [("a", 1.0, 2023), ("d", 4.0, None)]
    assert files == {f: os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(sinks.run_path(out_dir, orders_by_year.TABLE, first)) for f in names}
