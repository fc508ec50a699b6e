"""Jobs that go on from their own earlier output: late orders, labelled queues; and figures over time."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlens.operators import learn
from orderlens.plans import late_orders, prepare, returns_run, training, trends
from orderlens.session import new_run_id
from orderlens.sources import sinks
from orderlens.sources.tables import POS, table_path

LINES = (f"{POS} long, siparis_no string, talep_tarihi timestamp_ntz, urun_adi string, alt_urun_adi string, iade_nedeni string, "
         "siparis_edilen_miktar double, iade_edilecek_miktar double")


def line(position: int, key: str | None, reason: str) -> tuple:
    return position, key, datetime(2024, 1, position + 1), "bot", None, reason, 1.0, 1.0


def test_late_orders_take_their_lines_out_once(spark, out_dir):
    lines = spark.createDataFrame([line(0, "7", "b"), line(1, None, "x"), line(2, "7", "a"), line(3, "8", "c"), line(4, "7", "b")], LINES)
    assert late_orders.retry_unmatched(spark, out_dir, spark.createDataFrame([("7",)], "siparis_no string")) == 0
    first_run = new_run_id()
    sinks.write_run_table(lines, out_dir, prepare.UNMATCHED_TABLE, first_run)
    sinks.publish_run(spark, out_dir, first_run, [prepare.UNMATCHED_TABLE])

    def state() -> tuple:
        rest, late = sinks.read_latest(spark, out_dir, prepare.UNMATCHED_TABLE), late_orders.late_summaries(spark, out_dir)
        return sorted(r[POS] for r in rest.collect()), sorted((r.siparis_no, r.return_line_count, r.return_reason) for r in late.collect())

    export = spark.createDataFrame([("7",), ("7",), (None,), ("99",)], "siparis_no string")
    assert late_orders.retry_unmatched(spark, out_dir, export) == 3
    assert state() == ([1, 3], [("7", 3, "b | a")])
    assert late_orders.retry_unmatched(spark, out_dir, export) == 0
    assert state() == ([1, 3], [("7", 3, "b | a")])
    # A crash between the two writes leaves the lines stored: the next retry adds the same summary again.
    again = new_run_id()
    sinks.write_run_table(lines, out_dir, prepare.UNMATCHED_TABLE, again)
    sinks.publish_run(spark, out_dir, again, [prepare.UNMATCHED_TABLE])
    assert late_orders.retry_unmatched(spark, out_dir, export) == 3
    assert state() == ([1, 3], [("7", 3, "b | a")])


def test_prepared_orders_feed_the_retry(spark, sf0001, out_dir):
    """The lines that order preparation leaves over are what the retry reads."""
    prepare.prepare_orders_run(spark, sf0001, out_dir)
    stored = sinks.read_latest(spark, out_dir, prepare.UNMATCHED_TABLE)
    key = stored.where("siparis_no is not null").first().siparis_no
    n = stored.where(F.col("siparis_no") == key).count()
    assert late_orders.retry_unmatched(spark, out_dir, stored.where(F.col("siparis_no") == key)) == n
    assert late_orders.late_summaries(spark, out_dir).first().return_line_count == n


def test_labels_survive_reruns(spark, sf0001, out_dir):
    """Labels typed into the published queue come back in every later queue."""
    source = f"{out_dir}/in"
    for name in ("return_requests", "category_rules", "product_rules"):
        spark.read.parquet(table_path(sf0001, name)).write.parquet(table_path(source, name))
    root = f"{out_dir}/out"
    returns_run.return_text_run(spark, source, root, continue_queue=True)
    queue = returns_run.published_queue(spark, root)
    assert queue.where("manual_sentiment is not null").isEmpty()
    typed = queue.withColumns({"manual_category": F.concat(F.lit("L "), "normalized_reason", "product_type"), "manual_sentiment": F.lit("Nötr talep")})
    with pytest.raises(ValueError):
        returns_run.store_labels(spark, root, typed.where("review_id > 1"))
    returns_run.store_labels(spark, root, typed)
    for _ in range(2):
        returns_run.return_text_run(spark, source, root, continue_queue=True)
        now = returns_run.published_queue(spark, root)
        assert now.count() == queue.count()
        assert now.where("not manual_category <=> concat('L ', normalized_reason, product_type) or not manual_sentiment <=> 'Nötr talep'").isEmpty()


def test_request_cohorts(spark):
    day = datetime(2024, 3, 31, 23)
    orders = spark.createDataFrame([("a", day), ("b", day), ("c", day), ("d", day), ("e", datetime(2024, 4, 1)), ("f", None), (None, day)],
                                   "siparis_no string, tarih timestamp_ntz")
    requests = spark.createDataFrame([("a", datetime(2024, 4, 2, 1)), ("b", datetime(2024, 4, 3)), ("c", None), ("d", datetime(2024, 1, 1)), ("f", day), ("z", day)],
                                     "siparis_no string, return_request_date timestamp_ntz")
    got = sorted(tuple(r) for r in trends.request_cohorts(orders, requests).collect())
    assert got == [("2024-03", 5, 2, 3, 3, 4, 0.8), ("2024-04", 1, 0, 0, 0, 0, 0.0)]


def test_unmatched_words(spark):
    rows = [("1", "too late late a", 0), ("1", "too late late a", 0), ("2", "late again", 0), (None, "late", 0), ("3", "late shoe", 1), ("4", "shoe", 2),
            ("5", None, 0), ("5", " ", 0)]
    lines = spark.createDataFrame(rows, "siparis_no string, normalized_reason string, category_count int")
    got = {r.word: tuple(r)[1:] for r in trends.unmatched_words(lines).collect()}
    assert got == {"too": (2, 2, 1), "late": (4, 5, 2), "again": (1, 1, 1)}


def test_matched_lines_share_one_row_per_word(spark):
    """However many orders they belong to, only open lines take up memory for theirs."""
    lines = spark.createDataFrame([(str(i), "late shoe", int(i > 1)) for i in range(50)], "siparis_no string, normalized_reason string, category_count int")
    got = {(r.word, r.open_order): (r.lines, r.open_lines) for r in trends.words_by_open_order(lines).collect()}
    assert got == {(w, o): n for w in ("late", "shoe") for o, n in ((None, (48, 0)), ("0", (1, 1)), ("1", (1, 1)))}


def test_period_check_uses_each_row_once(spark):
    """Invented queue copies: a row counts where its first usable label was given."""
    def row(month: int, review_id: int, text: str | None, label: str | None) -> tuple:
        return datetime(2024 + month // 12, month % 12 + 1, 1), review_id, text, "p", "geç" if text and "late" in text else "p", label, None
    rows = [row(m, i, f"came late {i}" if i % 2 else f"wrong size {i}", None if m < i % 14 else "geç" if i % 2 else "beden") for i in range(60) for m in range(14)]
    rows += [row(12, 100, "came late", " geç | x"), row(12, 100, "came late", " geç | x"), row(13, 100, "came late", "beden"), row(1, 101, " ", "beden")]
    history = spark.createDataFrame(rows, "refreshed_at timestamp_ntz, review_id long, normalized_reason string, product_type string, "
                                          "primary_category string, manual_category string, manual_sentiment string")
    first = learn.first_labelled_rows(history)
    assert first.count() == 62 and first.where("review_id = 100").select("label").distinct().first().label == "geç"
    got = {r.refreshed_at.month: tuple(r)[1:] for r in training.period_accuracy(first, "2025-01-01").collect()}
    # i % 14 = 12: 12, 26, 40, 54 and the two repeated rows; i % 14 = 13: 13, 27, 41, 55.
    assert got == {1: (6, pytest.approx(2 / 6), 1.0), 2: (4, 1.0, 1.0)}
    with pytest.raises(learn.TrainingDataError):
        training.period_accuracy(first, "2023-01-01")
