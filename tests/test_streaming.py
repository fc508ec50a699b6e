"""Streaming jobs end in the same state as the batch jobs, also across a restart."""

from __future__ import annotations

import os

from orderlens.plans import reports
from orderlens.streaming import returns as streams
from tests.helpers import normalise


def test_summary_stream_equals_batch(spark, sf001, out_dir):
    got = streams.return_summary_stream(spark, sf001, out_dir)
    cols = got.columns
    want = reports.return_summary(spark, sf001).select(*cols)
    assert normalise(got.collect()) == normalise(want.collect())


def test_monthly_stream_equals_batch(spark, sf001, out_dir):
    got = streams.monthly_reason_stream(spark, sf001, out_dir)
    want = reports.monthly_reasons(spark, sf001).select(*got.columns)
    assert normalise(got.collect()) == normalise(want.collect())


def test_scrubbed_stream_equals_batch_and_has_no_raw_text(spark, sf0001, out_dir):
    got = streams.scrubbed_reason_stream(spark, sf0001, out_dir)
    assert "iade_nedeni" not in got.columns
    from orderlens.plans.inputs import classified_lines
    want = classified_lines(spark, sf0001).select(*got.columns)
    assert normalise(got.collect()) == normalise(want.collect())


def test_restart_counts_each_line_once(spark, sf0001, out_dir):
    lines = spark.read.parquet(f"{sf0001}/return_requests.parquet")
    half = lines.count() // 2
    landing = os.path.join(out_dir, "landing")
    table, checkpoint = os.path.join(out_dir, "t"), os.path.join(out_dir, "c")
    rows = lines.collect()
    schema = lines.schema
    spark.createDataFrame(rows[:half], schema).write.parquet(os.path.join(landing, "part1"))
    q = streams.run_return_summary_stream(streams.read_line_stream(spark, landing + "/*"), table, checkpoint)
    q.awaitTermination()
    spark.createDataFrame(rows[half:], schema).write.parquet(os.path.join(landing, "part2"))
    q = streams.run_return_summary_stream(streams.read_line_stream(spark, landing + "/*"), table, checkpoint)
    q.awaitTermination()
    q = streams.run_return_summary_stream(streams.read_line_stream(spark, landing + "/*"), table, checkpoint)
    q.awaitTermination()
    got = streams.read_return_summary(spark, table)
    want = reports.return_summary(spark, sf0001).select(*got.columns)
    assert normalise(got.collect()) == normalise(want.collect())
