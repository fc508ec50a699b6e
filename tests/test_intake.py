"""CSV files keep every cell, and the intake job prepares orders from them."""

from __future__ import annotations

from datetime import datetime

import pytest

from orderlens.operators.profile import profile_columns
from orderlens.plans import intake, prepare
from orderlens.sources import csv_files, sinks
from orderlens.sources import tables as tb

# Made up for the test: cells with everything that CSV treats in a special way.
CELLS = ['a,b', 'say "yes"', '"', 'back\\slash', '\\"', "two\nlines", "with\r\nreturn", "\r", " lead", "trail ", "\t", " ", "ş ğ İ", "#no comment",
         "null", "x" * 70_000, "a;b|c", "''"]


def test_cells_survive_csv(spark, out_dir):
    when = datetime(2024, 2, 29, 23, 59, 58, 123456)
    rows = [(str(i), text, when if i % 2 else None, 0.1 + i if i % 3 else None) for i, text in enumerate(CELLS)]
    df = spark.createDataFrame(rows, "siparis_no string, genel_siparis_notu string, tarih timestamp_ntz, tutar double")
    csv_files.write_csv(df.select("tutar", "genel_siparis_notu", "tarih", "siparis_no").repartition(3), f"{out_dir}/a.csv")
    back = csv_files.read_csv(spark, f"{out_dir}/a.csv", tb.ORDER_EXPORT_SCHEMA, required=("siparis_no",))
    assert set(back.columns) == set(df.columns)
    assert sorted(map(tuple, back.select(*df.columns).collect())) == sorted(rows)
    with pytest.raises(csv_files.MissingColumnError):
        csv_files.read_csv(spark, f"{out_dir}/a.csv", tb.ORDER_EXPORT_SCHEMA, required=("banka",))


def test_headers_of_people(spark, out_dir):
    with open(f"{out_dir}/b.csv", "w", encoding="utf-8") as f:
        f.write('Tutar, Sipariş No ,Not\n"1,5",17,x\n2.5," 18",y\n')
    back = csv_files.read_csv(spark, f"{out_dir}/b.csv", tb.ORDER_EXPORT_SCHEMA, required=("siparis_no",))
    assert sorted(map(tuple, back.select("siparis_no", "tutar").collect())) == [(" 18", 2.5), ("17", None)]


def test_profile_counts(spark):
    rows = [("a", 0.0), (" a ", -0.0), ("A", float("nan")), (" ", None), (None, 2.0), ("a", 2.0), ("y" * 100, 1e300), ("y" * 101, 1e300)]
    df = spark.createDataFrame(rows, "t string, `x.y` double")
    assert {tuple(r) for r in profile_columns(df).collect()} == {("t", 8, 6, 4), ("x.y", 8, 6, 3)}
    assert {tuple(r) for r in profile_columns(df.limit(0)).collect()} == {("t", 0, 0, 0), ("x.y", 0, 0, 0)}


def test_profile_reads_text_and_numbers_once_and_cleans_each_cell_once(spark, out_dir):
    rows = [("a", 1.0, 1, datetime(2024, 1, 1), True), (None, None, None, None, None), ("a", 1.0, 2, datetime(2024, 1, 1), False)]
    path = f"{out_dir}/table"
    spark.createDataFrame(rows * 2, "t string, d double, n long, at timestamp_ntz, b boolean").write.parquet(path)
    profile = profile_columns(spark.read.parquet(path))
    assert {tuple(r) for r in profile.collect()} == {("t", 6, 4, 1), ("d", 6, 4, 1), ("n", 6, 4, 2), ("at", 6, 4, 1), ("b", 6, 4, 2)}
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2
    assert plan.count("trim(") == 1


def test_orders_from_csv_equal_those_from_tables(spark, sf0001, out_dir):
    for name in intake.CSV_TABLES:
        csv_files.write_csv(spark.read.parquet(tb.table_path(sf0001, name)), f"{out_dir}/csv/{name}.csv")
    arrived = intake.csv_intake(spark, f"{out_dir}/csv", f"{out_dir}/a")
    expected = {(name, *r) for name in intake.CSV_TABLES for r in profile_columns(spark.read.parquet(tb.table_path(sf0001, name))).collect()}
    assert {tuple(r) for r in arrived.collect()} == expected
    report = prepare.prepare_orders(spark, sf0001, f"{out_dir}/b")
    same = sinks.read_latest(spark, f"{out_dir}/a", prepare.QUALITY_TABLE)
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, report.collect()))
    orders = [sinks.read_latest(spark, f"{out_dir}/{x}", prepare.ORDERS_TABLE).drop("return_reason") for x in "ab"]
    assert orders[0].exceptAll(orders[1]).isEmpty() and orders[1].exceptAll(orders[0]).isEmpty()
