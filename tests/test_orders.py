"""Order preparation operators on hand-made rows with the dirt the exports carry."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderlens.operators import orders as ops
from orderlens.plans import prepare
from orderlens.sources import sinks
from orderlens.sources.tables import ORDER_EXPORT_SCHEMA, POS, conform

LINE_SCHEMA = ("siparis_no string, talep_tarihi string, iade_nedeni string, urun_adi string, alt_urun_adi string, "
               "siparis_edilen_miktar string, iade_edilecek_miktar string, _src_pos long")


def _orders(spark, rows):
    cols = "siparis_no string, tarih timestamp_ntz, doviz_cinsi string, siparis_sureci string, tutar double"
    return conform(spark.createDataFrame(rows, cols), ORDER_EXPORT_SCHEMA)


def test_lenient_casts(spark):
    values = ["2024-05-01 10:00:00", "2024-05-01", "30.02.2024", "2024-02-30", "2024-2-3", "-", None,
              "2024-05-01 25:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(ops.parse_request_time(F.col("v"))).collect()]
    assert got == [dt.datetime(2024, 5, 1, 10), dt.datetime(2024, 5, 1), None, None, None, None, None, None]
    nums = ["2", "2.0", "-3.5", "1,0", "abc", "2 adet", "0x1p3", "1e3", "1d", None, "+4"]
    df = spark.createDataFrame([(v,) for v in nums], "v string")
    got = [r[0] for r in df.select(ops.parse_plain_decimal(F.col("v"))).collect()]
    assert got == [2.0, 2.0, -3.5, None, None, None, None, None, None, None, 4.0]


def test_return_summary_orders_reasons_by_first_appearance(spark):
    rows = [
        ("A", "2024-01-02 00:00:00", "dar", None, None, "1", "1", 3),
        ("A", "2024-01-01 00:00:00", "renk", None, None, "x", None, 1),
        ("A", None, "dar", None, None, None, None, 2),
        (" A ", None, None, None, None, "2.0", None, 4),
        (None, None, "kayıp", None, None, "1", "1", 0),
        ("B", None, "  ", None, None, None, None, 5),
    ]
    lines = ops.typed_return_lines(spark.createDataFrame(rows, LINE_SCHEMA))
    got = {r["siparis_no"]: r for r in ops.return_summary(lines).collect()}
    assert set(got) == {"A", "B"}
    a = got["A"]
    assert (a.return_line_count, a.return_reason_row_count) == (4, 3)
    assert a.return_reason == "renk | dar"
    assert a.return_request_date == dt.datetime(2024, 1, 1)
    assert (a.return_qty_ordered, a.return_qty_requested) == (3.0, 1.0)
    b = got["B"]
    assert (b.return_line_count, b.return_reason_row_count, b.return_reason, b.return_qty_ordered) == (1, 0, None, None)


def test_domestic_keeps_null_currency_and_normalises(spark):
    df = _orders(spark, [("1", None, " usd", None, 1.0), ("2", None, None, None, 2.0), ("3", None, "Tl ", None, 3.0),
                         ("4", None, "EUR", None, 4.0), ("5", None, "TRY", None, 5.0)])
    got = sorted((r.siparis_no, r.doviz_cinsi) for r in ops.domestic_orders(ops.clean_strings(df)).collect())
    assert got == [("2", None), ("3", "TL"), ("5", "TRY")]


def test_status_flags(spark):
    df = _orders(spark, [("1", None, "TL", "TESLİM EDİLDİ", 10.0), ("2", None, "TL", "iptal edıldi", 5.0),
                         ("3", None, "TL", None, None), ("4", None, "TL", " İade Edildi ", None)])
    df = ops.clean_strings(df).withColumn("return_line_count", F.lit(None).cast("long"))
    got = {r.siparis_no: r for r in ops.with_status_flags(df).collect()}
    assert (got["1"].is_delivered, got["1"].realized_sales_amount) == (1, 10.0)
    assert (got["2"].is_cancelled, got["2"].status_norm) == (0, "iptal edıldi")
    assert (got["3"].is_delivered, got["3"].is_cancelled, got["3"].is_returned, got["3"].amount_missing) == (0, 0, 0, 1)
    assert (got["4"].is_returned, got["4"].returned_order_amount) == (1, 0.0)


def test_calendar_weekday_and_iso_week(spark):
    df = _orders(spark, [("1", dt.datetime(2024, 1, 1, 13, 5), "TL", None, 1.0),
                         ("2", dt.datetime(2021, 1, 3, 0, 0), "TL", None, 1.0),
                         ("3", None, "TL", None, 1.0)])
    df = df.withColumn("return_request_date", F.lit(None).cast("timestamp_ntz"))
    got = {r.siparis_no: r for r in ops.with_calendar_features(df).collect()}
    assert (got["1"].order_day_of_week, got["1"].order_week_of_year, got["1"].order_hour, got["1"].order_is_weekend) == (0, 1, 13, 0)
    assert (got["2"].order_day_of_week, got["2"].order_week_of_year, got["2"].order_is_weekend) == (6, 53, 1)
    assert (got["3"].order_year, got["3"].order_is_weekend, got["3"].return_request_is_weekend) == (None, 0, 0)


def test_duplicate_keys_listed_and_fail(spark):
    exports = {"teslim": _orders(spark, [("1", None, "TL", None, 1.0), (None, None, "TL", None, 1.0)]),
               "iade": _orders(spark, [(" 1", None, "TL", None, 1.0), (None, None, "TL", None, 1.0)])}
    union = ops.union_exports(exports)
    got = sorted((r.siparis_no or "", r.occurrences, r.sources) for r in ops.duplicate_keys(union).collect())
    assert got == [("", 2, "iade,teslim"), ("1", 2, "iade,teslim")]
    with pytest.raises(ops.DuplicateOrderKeyError):
        ops.assert_unique_keys(union)


def test_prepare_fails_before_writing_on_repeated_keys(spark, data_root, out_dir):
    with pytest.raises(ops.DuplicateOrderKeyError):
        prepare.prepare_orders(spark, os.path.join(data_root, "odd"), out_dir)
    assert os.listdir(out_dir) == []


def test_prepare_writes_tables_and_reruns_replace(spark, sf0001, out_dir):
    first = {r.metric: r.value for r in prepare.prepare_orders(spark, sf0001, out_dir).collect()}
    assert len(first) == 14
    assert first["core_row_count"] == first["excluded_usd_eur_count"] + first["final_tl_row_count"]
    assert first["final_tl_row_count"] == (first["unknown_status_count"] + first["cancelled_count"]
                                           + first["returned_count"] + first["delivered_count"])
    orders = sinks.read_latest(spark, out_dir, prepare.ORDERS_TABLE)
    assert orders.count() == first["final_tl_row_count"]
    assert not {"uye_adi", "e_posta_adresi", "vergi_tc_no", "genel_siparis_notu"} & set(orders.columns)
    prepare.prepare_orders(spark, sf0001, out_dir)
    assert sinks.read_latest(spark, out_dir, prepare.ORDERS_TABLE).count() == first["final_tl_row_count"]


def test_preparation_matches_lines_with_orders_once(spark, sf0001, out_dir, monkeypatch):
    matched, match = [], ops.unmatched_lines
    monkeypatch.setattr(ops, "unmatched_lines", lambda *tables: matched.append(1) or match(*tables))
    report = {r.metric: r.value for r in prepare.prepare_orders(spark, sf0001, out_dir).collect()}
    stored = sinks.read_latest(spark, out_dir, prepare.UNMATCHED_TABLE)
    assert len(matched) == 1 and report["unmatched_return_order_count"] == stored.select(F.count_distinct("siparis_no")).first()[0]


def test_position_column_follows_file_order(spark, sf0001):
    from orderlens.sources.tables import read_return_lines
    pos = [r[0] for r in read_return_lines(spark, sf0001, spread=False).select(POS).collect()]
    assert pos == sorted(pos) and len(set(pos)) == len(pos)


def test_spread_read_keeps_rows_and_positions(spark, sf0001):
    from orderlens.sources.tables import read_return_lines
    plain = read_return_lines(spark, sf0001, spread=False)
    spread = read_return_lines(spark, sf0001, spread=True)
    assert spread.rdd.getNumPartitions() >= min(spark.sparkContext.defaultParallelism,
                                                 plain.rdd.getNumPartitions())

    def by_pos(rows):
        return sorted(map(tuple, rows), key=lambda t: t[-1])

    assert by_pos(spread.collect()) == by_pos(plain.collect())


def test_date_lags_and_cyclic_features(spark):
    day = dt.datetime
    df = spark.createDataFrame(
        [(1, day(2024, 4, 1, 6), day(2024, 4, 2, 0, 5), day(2024, 3, 31, 23)), (2, None, day(2024, 4, 2), None)],
        "id int, tarih timestamp_ntz, fatura_tarihi timestamp_ntz, return_request_date timestamp_ntz")
    known, missing = ops.with_cyclic_features(ops.with_date_lags(df)).orderBy("id").collect()
    # Whole calendar days, whatever the hour; a request before the order counts backwards.
    assert (known.invoice_lag_days, known.return_lag_days) == (1, -1)
    # April is a quarter of the year on, Monday starts the week, 6:00 is a quarter of the day.
    circles = [(known[f"order_{part}_sin"], known[f"order_{part}_cos"]) for part in ("month", "day_of_week", "hour")]
    assert [v for c in circles for v in c] == pytest.approx([1, 0, 0, 1, 1, 0])
    assert missing.invoice_lag_days is missing.return_lag_days is missing.order_month_sin is None
