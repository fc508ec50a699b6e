"""Shares over time and place, on hand-made rows with results worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from orderlens.plans import trends
from orderlens.sources import sinks


def test_share_changes_skip_months_without_lines(spark):
    counts = spark.createDataFrame([("2024-01", "a", 3), ("2024-01", "b", 1), ("2024-02", "a", 1), ("2024-02", "b", 1),
                                    ("2024-04", "a", 2), ("NaT", "c", 9)], "month string, primary_category string, return_lines bigint")
    got = {(r.month, r.primary_category): tuple(r)[2:] for r in trends.share_changes(counts).collect()}
    assert got == {
        ("2024-01", "a"): (3, 75.0, None, None, False), ("2024-01", "b"): (1, 25.0, None, None, False),
        ("2024-02", "a"): (1, 50.0, 75.0, -25.0, False), ("2024-02", "b"): (1, 50.0, 25.0, 25.0, True),
        ("2024-04", "a"): (2, 100.0, None, None, False), ("2024-04", "b"): (0, 0.0, None, None, False)}


def test_city_rates(spark):
    rows = [(" Ankara ", 1, 0), ("Ankara", 0, 0), ("ANKARA", 0, 1), (None, 0, 0), (" ", 0, 1)]
    got = {r.city: r for r in trends.city_rates(spark.createDataFrame(rows, "il_teslimat string, is_cancelled int, is_returned int")).collect()}
    assert {c: (r.order_count, r.cancelled_rate, r.returned_rate) for c, r in got.items()} == {
        "Ankara": (2, 0.5, 0.0), "ANKARA": (1, 0.0, 1.0), "Bilinmiyor": (2, 0.0, 0.5)}
    # Wilson 95 % interval of 1 in 2, from its closed form.
    assert got["Ankara"].cancelled_ci_low == pytest.approx(0.0945312, abs=1e-6)
    assert got["Ankara"].cancelled_ci_high == pytest.approx(0.9054688, abs=1e-6)


def test_labelled_shares(spark):
    day = datetime(2024, 1, 1)
    history = spark.createDataFrame([(day, "x", "?"), (day, " ", None), (day, None, "y"), (day, "x", "")],
                                    "refreshed_at timestamp_ntz, manual_category string, manual_sentiment string")
    assert tuple(trends.labelled_shares(history).first())[1:] == (4, 2, 2, 1, 50.0, 50.0, 25.0)


def test_runs_show_once_published_and_empty_tables_replace_old_ones(spark, out_dir):
    one = spark.range(1)
    sinks.write_run_table(one, out_dir, "rest", "run1")
    sinks.publish_run(spark, out_dir, "run1", ["rest"])
    assert sinks.read_latest(spark, out_dir, "rest").count() == 1
    sinks.write_run_table(spark.range(5), out_dir, "rest", "run1b")
    assert sinks.read_latest(spark, out_dir, "rest").count() == 1
    sinks.publish_run(spark, out_dir, "run2", ["orders"], empty=["rest"])
    assert sinks.read_latest(spark, out_dir, "rest") is None
    with pytest.raises(FileExistsError):
        sinks.publish_run(spark, out_dir, "run2", ["orders"])
